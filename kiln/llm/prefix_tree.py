"""The tree of shared beginnings of conversations, with what a cache of them would save.

Every turn gets a fixed-width id, so a conversation is a byte string and its first
d turns are a prefix of it.  Conversations are sorted by that string over the whole
cluster and cut into blocks; each block grows an adaptive radix tree and reports a
node for every prefix that ends with a whole turn.  A prefix that crosses into a
neighbouring block is counted in parts that add up: each block knows how many turns
its first and last string share with the strings next to them, so nothing counts twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import radix_tree
from kiln.llm.stored import stored

WIDTH = 16
#: Bytes of turn ids in one block.
BLOCK_BYTES = 2 << 20
BLOCK = "part int, before int, after int, first binary, last binary, rows binary"
BLOCK_TYPE = pa.schema([("part", pa.int32()), ("before", pa.int32()), ("after", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("rows", pa.binary())])
NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_tokens long, ends_sha256 string, first_end long, ends binary")
NODE_TYPE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()), ("first_end", pa.int64()), ("ends", pa.binary())])
NOTHING = hashlib.sha256().hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * WIDTH] == b[: middle * WIDTH] else (low, middle - 1)
    return low


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(key, conv_id, words): the turn ids of each conversation in order, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    whole = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(F.unhex(F.array_join("turns.id", "")).alias("key"), "conv_id", F.col("turns.words").alias("words"))


def _cut(block_bytes: int):
    """Blocks of sorted rows; ``before`` and ``after`` are only open at the two ends of a partition."""
    step = min(1000, 1 + block_bytes // WIDTH)

    def block(rows: list[pa.RecordBatch], before: int | None, after: int | None) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        first, last = (None if known is not None else table["key"][at].as_py() for known, at in ((before, 0), (after, -1)))
        values = TaskContext.get().partitionId(), before, after, first, last, sink.getvalue().to_pybytes()
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(values, BLOCK_TYPE.types)], schema=BLOCK_TYPE)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                if size >= block_bytes:
                    after = shared_turns(held[-1].column(0)[-1].as_py(), rows.column(0)[0].as_py())
                    yield block(held, before, after)
                    held, size, before = [], 0, after
                held.append(rows)
                size += rows.nbytes
        if held:
            yield block(held, before, None)
    return run


def _between_parts(blocks: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each partition's first and last conversation share with the ones next to them; -1 at the ends."""
    ends = blocks.groupBy("part").agg(F.max("first").alias("first"), F.max("last").alias("last")).orderBy("part").collect()
    shared = [-1, *[shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:])], -1]
    return {row["part"]: (shared[k], shared[k + 1]) for k, row in enumerate(ends)}


def _prefix_ids(key: bytes, depth: int) -> list[bytes]:
    """An id of each of the first ``depth`` prefixes of a conversation, the empty one included."""
    state, ids = hashlib.sha256(), []
    for d in range(depth + 1):
        ids.append(state.copy().digest()[:WIDTH])
        state.update(key[d * WIDTH : (d + 1) * WIDTH])
    return ids


def block_nodes(keys: list[bytes], convs: list[int], words: list[list[int]], before: int, after: int) -> Iterator[dict]:
    """The prefixes of a block's sorted conversations.

    Complete ones come with all their numbers.  Those that the conversations
    before or behind the block share get an id and the block's part of the sums.
    """
    root, starts = radix_tree.Node(), []
    for at, key in enumerate(keys):
        if not at or key != keys[at - 1]:
            radix_tree.insert(root, key, len(starts))
            starts.append(at)
    starts.append(len(keys))
    last = len(starts) - 2
    ids = _prefix_ids(keys[0], before), _prefix_ids(keys[-1], after)
    places = radix_tree.walk(root)
    members, lowest = [0] * len(places), [None] * len(places)
    leaves, saved, tops = [0] * len(places), [0] * len(places), [[] for _ in places]
    ranges = [(last, 0)] * len(places)
    rows = []
    for place in reversed(range(len(places))):
        node, parent, end = places[place]
        ending = []
        if node.value is not None:
            ending = convs[starts[node.value] : starts[node.value + 1]]
            members[place] += len(ending)
            lowest[place] = ending[0] if lowest[place] is None else min(lowest[place], ending[0])
            ranges[place] = min(ranges[place][0], node.value), max(ranges[place][1], node.value)
        low, high = ranges[place]
        for depth in range(end // WIDTH, (places[parent][2] // WIDTH if parent >= 0 else -1), -1):
            ends = ending if depth * WIDTH == end else []
            seen, goes_on = low == 0 and depth <= before, high == last and depth <= after
            size = words[starts[low]][depth - 1] if depth else 0
            saved[place] += (members[place] - (not seen)) * size
            leaves[place] += bool(ends) and not tops[place] and not goes_on
            row = {
                "conv_id": lowest[place], "depth": depth, "n_convs": members[place], "n_children": sum(not child["seen"] for child in tops[place]),
                "n_leaves": leaves[place], "saved_tokens": saved[place], "seen": seen, "node": None, "up": None}
            joined = ",".join(map(str, ends)).encode()
            if seen or goes_on:
                row |= {"node": ids[0][depth] if seen else ids[1][depth], "first_end": ends[0] if ends else None, "ends": joined if ends else None}
            else:
                row["ends_sha256"] = hashlib.sha256(joined).hexdigest() if ends else NOTHING
            for child in tops[place]:
                child["up"] = row
            tops[place] = [row]
            rows.append(row)
        if parent >= 0:
            members[parent] += members[place]
            lowest[parent] = lowest[place] if lowest[parent] is None else min(lowest[parent], lowest[place])
            leaves[parent] += leaves[place]
            saved[parent] += saved[place]
            tops[parent] += tops[place]
            ranges[parent] = min(ranges[parent][0], low), max(ranges[parent][1], high)
    for row in rows:
        up = row["up"]
        yield row | {"parent": up and up["node"], "parent_conv_id": up["conv_id"] if up and up["node"] is None else None}


def _grow(between: dict[int, tuple[int, int]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, after, packed in zip(*(batch.column(c).to_pylist() for c in ("part", "before", "after", "rows"))):
                table = pa.ipc.open_stream(packed).read_all()
                nodes = block_nodes(*(table[c].to_pylist() for c in ("key", "conv_id", "words")), between[part][0] if before is None else before, between[part][1] if after is None else after)
                yield from pa.Table.from_pylist(list(nodes), NODE_TYPE).to_batches(max_chunksize=10000)
    return run


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal nodes; its pieces are joined by commas and never held together."""
    now, state = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for node, ends in zip(batch.column(0).to_pylist(), batch.column(1)):
            if node != now:
                if state:
                    yield row()
                now, state = node, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_buffer())
    if state:
        yield row()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per distinct sequence of first turns: how many conversations share it, and how many words that repeats.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, null
    first; equal numbers by role and a digest of the text.  Null roles and texts
    count as empty, rows without conv_id are left out and repeated rows are turns
    of their own.  ``conversations`` may name further conv_ids that have no turn.

    conv_id is the smallest member and depth the number of turns, which together
    identify the node; parent_conv_id is that of the node one turn shorter.
    n_leaves counts the nodes below, itself included, that nothing continues.
    saved_tokens adds up, over the same nodes, the words of the last turn for
    every member but the first.  ends_sha256 digests the ids of the conversations
    that end there.  An empty table gives no rows.  The turn ids of one
    conversation (20 bytes a turn) must fit into a task.
    """
    keys = stored(_keys(turns, conversations), "conversation-keys")
    order = [F.col("key"), F.col("conv_id")]
    blocks = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut(block_bytes), BLOCK), "conversation-blocks")
    nodes = stored(blocks.mapInArrow(_grow(_between_parts(blocks)), NODE), "conversation-nodes")
    crossing = nodes.where(F.col("node").isNotNull())
    digests = crossing.where(F.col("ends").isNotNull()).select("node", "ends", "first_end").repartition("node").sortWithinPartitions("node", "first_end")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = stored(crossing.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in sums])
                    .join(digests.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string"), "node", "left")
                    .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))), "conversation-shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    complete = nodes.where(F.col("node").isNull())
    below = complete.where(F.col("parent").isNotNull()).drop("parent_conv_id").select("parent", *[c for c in columns if c != "parent_conv_id"])
    below = below.union(merged.select(below.columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return complete.where(F.col("parent").isNull()).select(columns).union(below.join(parents, "parent", "left").select(columns))
