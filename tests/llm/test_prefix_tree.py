import hashlib
import random

import pytest

from kiln.llm import prefix_tree, radix_tree
from tests.llm.conftest import SPACED


def test_radix_tree_keeps_every_key_in_the_layout_that_fits():
    draw = random.Random(2)
    keys = {bytes(draw.choices(range(draw.choice([2, 20, 60, 256])), k=draw.randint(0, 5))) for _ in range(5000)}
    root = radix_tree.Node()
    for value, key in enumerate(sorted(keys, key=lambda k: draw.random())):
        radix_tree.insert(root, key, value)
    places = radix_tree.walk(root)
    assert sum(node.value is not None for node, _, _ in places) == len(keys)
    assert {type(node.children).__name__ for node, _, _ in places} == {"Sorted", "Indexed", "Direct"}
    for key in keys:
        node, at = root, len(root.path)
        while at < len(key):
            node = node.children.get(key[at])
            at += 1 + len(node.path)
        assert node.value is not None and at == len(key)
    assert all(node.value is not None or len(list(node.children.items())) > 1 for node, parent, _ in places if parent >= 0)


def brute_force(convs):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    children = {}
    for p in nodes:
        if p:
            children.setdefault(p[:-1], []).append(p)
    totals = {}
    for p in sorted(nodes, key=len, reverse=True):
        below = [totals[c] for c in children.get(p, [])]
        words = len(SPACED.findall(p[-1][1])) if p else 0
        totals[p] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(nodes[p]) - 1) * words)
        ends = sorted(c for c in nodes[p] if len(convs[c]) == len(p))
        rows.add((min(nodes[p]), len(p), min(nodes[p[:-1]]) if p else None, len(nodes[p]), len(children.get(p, [])), *totals[p], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up_conversations(n=600):
    """Invented chats: copies, shared beginnings, one chat that a third of all repeat, and odd turns."""
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice([None, "", "yes", "no  way", "tell me\tmore", "ß é"]))
    common = [turn() for _ in range(4)]
    convs = {}
    for c in range(0, 3 * n, 3):
        base = convs[draw.choice(list(convs))] if convs else common
        convs[c] = draw.choice([list(common), base[: draw.randint(0, len(base))] + [turn() for _ in range(draw.randint(0, 3))], [turn() for _ in range(draw.randint(1, 5))]])
    convs[7] = [turn() for _ in range(700)]
    convs[8] = convs[7][:650]
    return convs


@pytest.mark.parametrize("block_bytes", [1, prefix_tree.BLOCK_BYTES])
def test_tree_matches_brute_force(spark, block_bytes):
    convs = made_up_conversations()
    rows = [(c, None if d == 0 else d, r, t, "x", 1) for c, turns in convs.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)], "conv_id long, turn int, role string, text string, key string, depth int").repartition(6)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(turns, ids, block_bytes).collect()]
    expected = brute_force({c: [(r or "", t or "") for r, t in turns] for c, turns in convs.items()})
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_parts_of_blocks_add_up(size):
    """Every way to cut sorted conversations into blocks gives the same sums."""
    draw = random.Random(size)
    turn = lambda: bytes([draw.randint(0, 2)]) * prefix_tree.WIDTH
    keys = sorted(b"".join(turn() for _ in range(draw.randint(0, 4))) for _ in range(120))
    words = [[k[d * prefix_tree.WIDTH] + 1 for d in range(len(k) // prefix_tree.WIDTH)] for k in keys]
    def sums(size):
        total = {}
        for a in range(0, len(keys), size):
            b = min(a + size, len(keys))
            before = prefix_tree.shared_turns(keys[a - 1], keys[a]) if a else -1
            after = prefix_tree.shared_turns(keys[b - 1], keys[b]) if b < len(keys) else -1
            for r in prefix_tree.block_nodes(keys[a:b], list(range(a, b)), words[a:b], before, after):
                name = r["node"] or (r["conv_id"], r["depth"])
                if r["node"]:
                    whole = keys[r["conv_id"]][: r["depth"] * prefix_tree.WIDTH]
                    name = next(c for c, k in enumerate(keys) if k.startswith(whole)), r["depth"]
                old = total.get(name, (0,) * 4)
                total[name] = tuple(x + r[c] for x, c in zip(old, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
        return total
    assert sums(size) == sums(len(keys))


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
    rows = prefix_tree.prefix_tree(none, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in rows] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
