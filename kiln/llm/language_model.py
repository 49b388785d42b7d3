"""Log-probabilities of texts under a smoothed n-gram model.

The model is a weighted backoff automaton.  A state is the last one or two tokens;
an arc leaves it for every n-gram seen in training, with weight
``(count + k * p) / (state's count + k)``, where p is the weight one state down.
Where no such arc leaves, the failure arc of weight ``k / (state's count + k)`` leads
to the state without its first token.  The empty state's arcs are single tokens with
absolute discounting; what the discounts free goes to tokens never seen.  A text is read
once from left to right and adds up the weights of the arcs it takes.

k is learned for each length: ``k / (c + k)`` is how often a state seen c times goes on
in a new way, so that over all states as many n-grams are expected once as were found once.

Counts cover every training text.  They stay spread over shards; each block of
texts looks up only the n-grams that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays, blocks
from kiln.llm.stored import stored
from kiln.session import read_table

#: Longest n-gram.
ORDER = 3
#: Bits of an n-gram's key beside its shard; a mistaken match has a chance of about one in a million.
_BITS = 40
_START, _END = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
#: Powers of two that group counts when the weights are learned.
_SIZES = 48


def _grams(block: blocks.Block) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1 to ``ORDER`` tokens that end at each token, and the start of each text, which has one end."""
    words, counts = [], []
    for _, data, bounds in block.pieces():
        data = arrays.lower(data)
        starts, ends, first = arrays.word_bounds(data, bounds)
        words.append(arrays.Hashes(data).of(starts, ends))
        counts.append(np.diff(first))
    counts = np.concatenate(counts) + 1
    last = np.cumsum(counts)
    tokens = np.full(last[-1], _END)
    inner = np.ones(last[-1], bool)
    inner[last - 1] = False
    tokens[inner] = np.concatenate(words)
    grams = [tokens]
    for _ in range(ORDER - 1):
        before = np.roll(grams[-1], 1)
        before[last - counts] = _START
        grams.append(arrays.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens))
    return grams, last - counts


def _by_key(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by shard and key, and the shards and the keys within them in that order."""
    shard = (keys >> np.uint64(_BITS)) % np.uint64(n_shards)
    placed = (shard << np.uint64(_BITS)) | (keys & np.uint64((1 << _BITS) - 1))
    order = np.argsort(placed)
    return order, shard[order].astype(np.int64), keys[order] & np.uint64((1 << _BITS) - 1)


def _gaps(keys: np.ndarray) -> bytes:
    """Ascending keys as the gaps between them, in as few bytes each as the widest needs."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    return blocks.freeze(gaps, max(1, -(-int(gaps.max(initial=0)).bit_length() // 8)))


def _keys(gaps: bytes, n: int) -> np.ndarray:
    return np.cumsum(blocks.thaw(gaps, np.uint64, len(gaps) // n), dtype=np.uint64) if n else np.zeros(0, np.uint64)


def _small(counts: np.ndarray) -> list[bytes]:
    """Counts in a byte each; those of 255 and more follow in full."""
    return [np.minimum(counts, 255).astype(np.uint8).tobytes(), blocks.freeze(counts[counts >= 255].astype(np.int64))]


def _large(small: bytes, rest: bytes) -> np.ndarray:
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = blocks.thaw(rest, np.int64)
    return counts


def _send(n_shards: int):
    def run(number: int, block: blocks.Block) -> Iterator[tuple[int, int, list[bytes]]]:
        grams, start = _grams(block)
        learning = np.repeat(block.marks, np.diff(np.append(start, len(grams[0]))))
        parts = []
        for hashes in grams:
            distinct, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place[learning], minlength=len(distinct))
            order, shards, keys = _by_key(distinct, n_shards)
            parts.append((keys, counts[order], shards))
        for shard, places in blocks.by_shard(*(p[2] for p in parts)):
            yield shard, number, [x for (keys, counts, _), at in zip(parts, places) for x in (_gaps(keys[at]), *_small(counts[at]))]
    return run


def _facts(totals: np.ndarray) -> np.ndarray:
    """Of one length: n-grams found once and twice, then how many have a count of each size, and the sums of these counts."""
    totals = totals[totals > 0]
    size = np.log2(totals).astype(int)
    return np.concatenate([[(totals == 1).sum(), (totals == 2).sum()], np.bincount(size, minlength=_SIZES), np.bincount(size, totals, _SIZES)]).astype(np.int64)


def _add_up(rows: pa.Table) -> pa.Table:
    """Answers a shard's messages with the sums over all blocks, in the order of the keys sent."""
    sent = rows["payload"].to_pylist()
    answers: list[list[bytes]] = [[] for _ in sent]
    facts = []
    for at in range(0, 3 * ORDER, 3):
        keys = [_keys(p[at], len(p[at + 1])) for p in sent]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_large(p[at + 1], p[at + 2]) for p in sent]), len(distinct)).astype(np.int64)
        facts.append(_facts(totals))
        for answer, part in zip(answers, np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])):
            answer += _small(part)
    table = pa.Table.from_batches([blocks.message(list(zip(rows["shard"].to_pylist(), rows["block"].to_pylist(), answers)))])
    return table.append_column("facts", pa.array([np.concatenate(facts)] + [None] * (len(sent) - 1), pa.list_(pa.int64())))


def new_ways(once: int, how_many: np.ndarray, sums: np.ndarray) -> float:
    """The k for which states with these counts are expected to go on in ``once`` new ways."""
    used = how_many > 0
    sums, mean = sums[used], sums[used] / how_many[used]
    low, high = 1e-3, 1e6
    for _ in range(60):
        k = (low * high) ** 0.5
        low, high = (k, high) if (sums * k / (mean + k)).sum() < once else (low, k)
    return low


@dataclass(frozen=True)
class Weights:
    """What the arcs share: training tokens, distinct ones, their discount, and k for each longer n-gram."""

    tokens: int
    seen: int
    discount: float
    backoff: tuple[float, ...]


def learn_weights(facts: np.ndarray) -> Weights:
    """Weights from the ``_facts`` of each length, added up over all shards."""
    (once, twice), how_many, sums = facts[0, :2], facts[:, 2 : 2 + _SIZES], facts[:, 2 + _SIZES :]
    backoff = tuple(new_ways(facts[n, 0], how_many[n - 1], sums[n - 1]) for n in range(1, len(facts)))
    return Weights(int(sums[0].sum()), int(how_many[0].sum()), min(max(once / max(once + 2 * twice, 1), 0.1), 0.9), backoff)


def arc_weights(counts: list[np.ndarray], start: np.ndarray, model: Weights) -> np.ndarray:
    """Probability of each token after those before it; ``counts`` holds those of the n-grams ending there, shortest first."""
    own = counts[0]
    texts = own[np.append(start[1:], len(own)) - 1]  # a text begins as often as one ends
    weight = np.where(own > 0, own - model.discount, model.discount * model.seen) / model.tokens
    for shorter, count, k in zip(counts, counts[1:], model.backoff):
        state = np.roll(shorter, 1)
        state[start] = texts
        weight = (count + k * weight) / (state + k)
    return weight


def _score(n_shards: int, model: Weights):
    def run(_: int, block: blocks.Block, answers: dict[int, list[bytes]]) -> pa.Table:
        grams, start = _grams(block)
        counts = []
        for at, hashes in enumerate(grams):
            distinct, place = np.unique(hashes, return_inverse=True)
            total = np.empty(len(distinct), np.int64)
            total[_by_key(distinct, n_shards)[0]] = np.concatenate([_large(*answers[shard][2 * at : 2 * at + 2]) for shard in sorted(answers)])
            counts.append(total[place])
        own, n = counts[0], model.tokens
        score = np.log10(arc_weights(counts, start, model)) if n else np.zeros(len(own))
        base = np.log10((own + 0.5) / (n + 0.5 * (model.seen + 1)))
        return pa.table({
            "doc_id": block.ids, "learned": block.marks, "n_tokens": np.diff(np.append(start, len(own))), "n_known": np.add.reduceat((own > 0).astype(np.int64), start),
            "train_tokens": np.full(len(start), n), "base_score": np.add.reduceat(base, start), "score": np.add.reduceat(score, start)})
    return run


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows where ``learned`` holds.  score is the log10
    probability of the text, base_score that under single tokens with half a
    count added to each.  Tokens are words split at white space, A-Z in lower
    case, and one end, so a null or empty text has one token.  Without training
    texts every score is 0.  Repeated rows count each time.
    """
    packed, n_shards = blocks.pack(docs, learned, id_column, text_column)
    sums = blocks.ask(packed, _send(n_shards)).groupBy("shard").applyInArrow(_add_up, f"{blocks.MESSAGE}, facts array<long>")
    answers = stored(sums, "counts")
    facts = np.zeros(ORDER * (2 + 2 * _SIZES), np.int64)
    for place, total in answers.select(F.posexplode("facts")).groupBy("pos").agg(F.sum("col")).collect():
        facts[place] = total
    model = learn_weights(facts.reshape(ORDER, -1))
    return blocks.with_answers(packed, answers, _score(n_shards, model), "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
