"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The field tags words as begin, inside or outside of a secret from their shape, the
words before them and how many odd words the text has, and is decoded by Viterbi.
Words of odd shape, names such as "pwd" and assignment signs each open a chain with
the words around them; all other words are outside, so ordinary prose costs little.

It is trained on at most ``SAMPLE`` texts that hold a pattern match: the values of
the matches are the marked secrets, and the features never see the patterns
themselves.  Each match is also shown in other forms, such as with a value of letters
only or without its sign, so the field also finds secrets under names and in forms
that the patterns lack.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.session import read_table

SAMPLE = 500
SAMPLE_CHARS = 20_000
PASSES = 8
#: Patterns in the order of their kinds, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),  # shorter runs can't hold a longer one
}
KINDS = [*PATTERNS, "tagged"]
#: A word, and whether an assignment sign follows.
_WORD = re.compile(r"""([A-Za-z0-9+/_.-]+=*)(["']?\x20*[:=])?""")
_ODD = re.compile(r"[0-9]|[a-z][A-Z]")
_ODD_CHARS = 8
_PARTS = re.compile(r"[^a-z]+")
_PLAIN = re.compile(r"\b[a-z]{4,}\b", re.A)
#: A chain has so many words on either side of what opens it.
NEAR = 2
#: Names that often stand before a secret.
NAMES = {"password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer", "credential", "private", "access"}
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match that is long enough."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        if kind == 0 and ":" not in text and "=" not in text:
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _is_name(word: str) -> bool:
    word = word.lower()
    return word in NAMES or not word.isalpha() and not NAMES.isdisjoint(_PARTS.split(word))


def _kind(char: str) -> str:
    return "0" if char.isdigit() else "A" if char.isupper() else "a"


def _features(word: str, many: str, after_name: int, is_set: bool) -> tuple[str, ...]:
    kinds = "".join(c for c, p in (("a", "[a-z]"), ("A", "[A-Z]"), ("0", "[0-9]"), ("+", "[+/=]"), (".", "[_.-]")) if re.search(p, word))
    changes = sum(a != b for a, b in pairwise(map(_kind, word))) / len(word)
    named, sign = "named" if after_name == 1 else "near" if after_name <= NEAR else "unnamed", "set" if is_set else "plain"
    long = "long" if len(word) >= _ODD_CHARS else "short"
    return (
        "all", many, f"length:{min(len(word), 64) // 8}", f"kinds:{kinds}", f"changes:{int(changes * 6)}", f"kinds:{kinds}:{min(len(word), 64) // 16}",
        named, sign, f"{named}:{sign}:{long}", f"{named}:{long}:{int(changes * 6)}", *(["name"] if _is_name(word) else []))


def chains(text: str) -> list[list[tuple[int, int, tuple[str, ...]]]]:
    """Runs of words (start, end, features) around odd words, secret-like names and assignment signs."""
    odd = sum(len(m[1]) >= _ODD_CHARS and _ODD.search(m[1]) is not None for m in _WORD.finditer(text))
    many = f"odd:{min(odd, 16).bit_length()}"
    runs: list[list] = []
    waiting: list[tuple] = []  # the last words, which are in no chain yet
    left, after_name, is_set = -1, NEAR + 1, False
    for m in _WORD.finditer(text):
        word = m[1]
        name, sign = _is_name(word), m[2] is not None or word[-1] == "="
        waiting.append((m.start(), m.end(1), word, after_name, is_set))
        if name or sign or len(word) >= _ODD_CHARS and _ODD.search(word):
            if left < 0:
                runs.append([])
            left = NEAR
        elif left >= 0:
            left -= 1
        if left >= 0:
            runs[-1] += [(start, end, _features(w, many, after, there)) for start, end, w, after, there in waiting]
            waiting = []
        elif len(waiting) > NEAR:
            del waiting[0]
        after_name, is_set = 1 if name else after_name + 1, sign
    return runs


Weights = dict[str, list[float]]


def _potentials(chain: list[tuple], weights: Weights) -> tuple[list[list[float]], list[list[float]]]:
    """Scores of each token's tags, and of each tag after another; inside never follows outside."""
    own = [[sum(weights[f][k] for f in features if f in weights) for k in range(3)] for _, _, features in chain]
    steps = [list(weights.get(f"after:{k}", [0.0] * 3)) for k in range(3)]
    steps[OUTSIDE][INSIDE] = -1e9
    return own, steps


def viterbi(chain: list[tuple], weights: Weights) -> list[int]:
    """The likeliest tags of a chain, which begins after an outside."""
    own, steps = _potentials(chain, weights)
    best, back = [0.0, -1e18, -1e18], []
    for scores in own:
        come = [max(range(3), key=lambda j: best[j] + steps[j][k]) for k in range(3)]
        best = [best[j] + steps[j][k] + scores[k] for k, j in enumerate(come)]
        back.append(come)
    tags = [max(range(3), key=best.__getitem__)]
    for come in reversed(back[1:]):
        tags.append(come[tags[-1]])
    return tags[::-1]


def _pair_chances(chain: list[tuple], weights: Weights) -> list[list[list[float]]]:
    """For each token the chance of every (tag before, tag), by the forward and backward sums."""
    own, steps = _potentials(chain, weights)
    moves = []
    for scores in own:
        top = max(scores)
        moves.append([[math.exp(min(steps[j][k], 30.0) + scores[k] - top) for k in range(3)] for j in range(3)])
    ahead = [[1.0, 0.0, 0.0]]
    for move in moves:
        sums = [sum(ahead[-1][j] * move[j][k] for j in range(3)) for k in range(3)]
        ahead.append([x / sum(sums) for x in sums])
    behind = [1.0] * 3
    chances = []
    for move, before in zip(reversed(moves), reversed(ahead[:-1])):
        both = [[before[j] * move[j][k] * behind[k] for k in range(3)] for j in range(3)]
        total = sum(map(sum, both))
        chances.append([[x / total for x in row] for row in both])
        sums = [sum(move[j][k] * behind[k] for k in range(3)) for j in range(3)]
        behind = [x / max(sums) for x in sums]
    return chances[::-1]


def _values(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets in the pattern matches, without the names before them."""
    groups = [group for _, group, _ in PATTERNS.values()]
    return [(PATTERNS[KINDS[k]][0].match(text, a).start(groups[k]), k, b) for a, k, b in pattern_spans(text)]


def _forms(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """The surroundings of each assigned secret with other names, signs and values, and where the secret is then."""
    for start, kind, end in pattern_spans(text):
        if kind:
            continue
        match = PATTERNS["assign"][0].match(text, start)
        name, sign, value = match[1], text[match.end(1) : match.start(2)], match[2]
        before, after = text[max(0, start - 40) : start], text[end : end + 40]
        plain = (_PLAIN.findall(before + after) + ["other", "words", "there"])[:3]
        phrase = "".join(map(str.capitalize, plain))
        letters = "".join(chr(97 + (ord(c) * 7 + k * k) % 26) for k, c in enumerate(value))
        mixed = "".join(c.upper() if ord(c) * (k + 3) % 5 < 2 else c for k, c in enumerate(letters[:20]))
        for lead, secret in (
            (name + sign, phrase), (name + sign, mixed), (name + sign, letters[:16]), (f"{name} ", mixed), (f"{name} {plain[0]} ", mixed),
            (f"{name} {plain[0]} {plain[1]}", ""), (f"{name} {plain[2]}{plain[0]} {plain[1]}", ""), (f"{plain[0]}{sign}{plain[1]}{plain[2]}", ""), (f"{plain[0]} {phrase}", ""), (f"{plain[1]}: {phrase}", ""),
        ):
            at = len(before) + len(lead)
            yield before + lead + secret + after, [(at, kind, at + len(secret))] if secret else []


def _tags(chain: list[tuple], spans: list[tuple[int, int, int]]) -> list[int]:
    """What the marked secrets make of a chain: the first word of a secret begins it."""
    tags, last = [], None
    for start, end, _ in chain:
        span = next((s for s in spans if s[0] < end and start < s[2]), None)
        tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
        last = span
    return tags


def train(texts: list[str]) -> Weights:
    """Weights that make the tags of the pattern matches likely: ``PASSES`` passes of gradient steps."""
    marked = [example for text in texts for example in ((text, _values(text)), *_forms(text))]
    examples = [(chain, _tags(chain, spans)) for text, spans in marked for chain in chains(text)]
    weights: Weights = {}
    for number in range(PASSES):
        rate = 0.5 / (1 + number)
        for chain, tags in examples:
            for before, tag, pairs, (_, _, features) in zip([OUTSIDE, *tags], tags, _pair_chances(chain, weights), chain):
                for k in range(3):
                    gain = rate * ((k == tag) - sum(pairs[j][k] for j in range(3)))
                    for f in features:
                        weights.setdefault(f, [0.0] * 3)[k] += gain
                    for j in range(3):
                        weights.setdefault(f"after:{j}", [0.0] * 3)[k] += rate * ((j == before and k == tag) - pairs[j][k])
    return weights


def secret_spans(text: str, weights: Weights) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches and of tagged secrets that touch none of them."""
    spans = pattern_spans(text)
    tagged = []
    for chain in chains(text) if weights else ():
        for (start, end, _), tag in zip(chain, viterbi(chain, weights)):
            if tag == BEGIN:
                tagged.append([start, end])
            elif tag == INSIDE:
                tagged[-1][1] = end
    starts, reach = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
    return sorted(spans + [(a, len(PATTERNS), b) for a, b in tagged if reach[bisect_left(starts, b)] <= a])


def learn(docs: DataFrame, text_column: str = "text") -> Weights:
    """Weights from ``SAMPLE`` different texts that hold a match, drawn by a hash; none if no text does.

    Texts of more than ``SAMPLE_CHARS`` characters are not drawn; they are searched like all others.
    """
    text, draw = F.col(text_column), F.xxhash64(text_column)
    marked = (F.length(text) <= SAMPLE_CHARS) & text.rlike("[0-9a-f]{32}|AKIA[A-Z0-9]{12}|(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]")
    # The highest hash that is drawn is found first, so that no text moves but those of the sample.
    last = docs.where(marked).select(draw.alias("draw")).distinct().orderBy("draw").limit(SAMPLE).agg(F.max("draw")).first()[0]
    if last is None:
        return {}
    rows = docs.where(draw <= last).where(marked).select(draw.alias("draw"), text.alias("text")).distinct().collect()
    return train([r["text"] for r in sorted(rows)])


def find_secrets(docs: DataFrame, weights: Weights, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans) for every row; a span has kind, start and end in code points, end exclusive.

    Kinds are assign, access and hex for the patterns and tagged for what only
    the field finds.  Null and empty texts have no spans; other columns are
    ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in arrays.slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text, weights)] for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    return arrays.columns(docs, id_column, text_column).mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = read_table(spark, tables_dir, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, learn(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"), joined("spans").alias("spans"))
