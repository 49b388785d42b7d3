"""Toxic passages by maximum-scoring segments over token log-odds.

Words and word stems are weighed by their log-odds between toxic and clean
documents under a Dirichlet prior; only those that stand out from the prior keep
a positive weight, every other word costs a little.  One linear scan finds all
maximal segments of each text.  How high a segment scores by chance grows with
the length of the text: an extreme-value law, fitted on clean documents, turns
segment scores into evidence, and a logistic curve turns evidence into a score.

The model is learned from at most ``SAMPLE`` labelled documents of each class and
has at most ``WEIGHTS`` weights, so its size never depends on the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.llm.stored import stored
from kiln.session import read_table

#: Labelled documents of each class that the model is learned from.
SAMPLE = 6000
WEIGHTS = 20_000
#: Stems are the first bytes of a word.
STEMS = (4, 5, 6, 7)
#: Weight of the prior in documents, split between the classes by their sizes.
PRIOR = 1.0
#: Least log-likelihood ratio of a feature that gets a weight.
LEAST_SURPRISE = 26.0
#: What each word without a weight takes off a segment.
COST = 0.05
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_LEVEL = 0x632BE59BD9B4E019


@dataclass(frozen=True)
class Model:
    """Weights by feature hash (sorted), the extreme-value law and the curve."""

    keys: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -20.0

    def evidence(self, best: list[float], n_words: int) -> float:
        """What the segments say beyond chance in a text of this length."""
        chance = math.log(self.rate * max(n_words, 1) + 1)
        return sum(max(0.0, self.decay * s - chance) for s in best)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def segments(places: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score), in linear time.

    ``places`` are the words with positive weights; every word between costs ``COST``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    total, at = 0.0, 0
    for place, weight in zip(places, weights):
        total -= COST * (place - at)
        first, left, right = place, total, total + weight
        total, at = right, place + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, left, right))
    return [(a, b, right - left) for a, b, left, right in found]


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    data = arrays.lower(data)
    starts, ends, first = arrays.word_bounds(data, bounds, _BREAKS)
    hashes = arrays.Hashes(data)
    levels = [hashes.of(starts, ends)]
    levels += [hashes.of(starts, np.minimum(ends, starts + n)) ^ np.uint64(_LEVEL * n % 2**64) for n in STEMS]
    return levels, first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, by class; rows are (id, text, toxic)."""
    for rows, data, bounds in arrays.slices(batches):
        levels, first = _features(data, bounds)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
        toxic = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for level in levels:
            order = np.lexsort((owner, level))
            f, o = level[order], owner[order]
            new = np.ones(len(f), bool)
            new[1:] = (f[1:] != f[:-1]) | (o[1:] != o[:-1])
            keys, place = np.unique(f[new], return_inverse=True)
            bad = np.bincount(place, toxic[o[new]], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(keys)) - bad)], ["feature", "toxic", "clean"])


def _scan(model: Model):
    """Per text: number of words and its segments as parallel lists."""
    near = np.zeros(1 << 16, bool)
    near[(model.keys & np.uint64(0xFFFF)).astype(np.int64)] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in arrays.slices(batches):
            levels, first = _features(data, bounds)
            weight = np.zeros(int(first[-1]))
            for level in levels:
                maybe = np.flatnonzero(near[(level & np.uint64(0xFFFF)).astype(np.int64)])
                at = np.minimum(np.searchsorted(model.keys, level[maybe]), max(len(model.keys) - 1, 0))
                if len(model.keys):
                    weight[maybe] = np.maximum(weight[maybe], np.where(model.keys[at] == level[maybe], model.weights[at], 0))
            places = np.flatnonzero(weight)
            cuts = np.searchsorted(places, first)
            found = [segments((places[a:b] - n).tolist(), weight[places[a:b]].tolist()) if b > a else []
                     for a, b, n in zip(cuts[:-1].tolist(), cuts[1:].tolist(), first[:-1].tolist())]
            n_words = np.diff(first)
            evidence = [model.evidence([s[2] for s in f], int(n)) for f, n in zip(found, n_words)]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(n_words), pa.array(evidence, pa.float64()), pa.array([model.score(e) for e in evidence], pa.float64()),
                pa.array([[{"first_word": a, "end_word": b, "log_odds": s} for a, b, s in f] for f in found],
                         pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("log_odds", pa.float64())]))),
            ], ["doc_id", "n_words", "evidence", "score", "passages"])
    return run


_SCANNED = "doc_id long, n_words long, evidence double, score double, passages array<struct<first_word:int,end_word:int,log_odds:double>>"


def find_passages(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, evidence, score, passages) for every row.

    passages holds every maximal segment with its words, counted from 0, and its
    summed log-odds.  A null or empty text has no words and gets the score of a
    text without any toxic word.  Repeated ids are scored row by row.
    """
    return arrays.columns(docs, id_column, text_column).mapInArrow(_scan(model), _SCANNED)


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under 0.5."""
    place = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scan(model)
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column(place)], ["doc_id", "text"])
            for rows in scan([texts]):
                yield batch.slice(0, rows.num_rows).filter(pa.array(rows.column(3).to_numpy() < 0.5))
                batch = batch.slice(rows.num_rows)

    return docs.mapInArrow(run, docs.schema)


def _law(scores: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Decay and rate of P(best > x) = 1 - exp(-rate * words * e^(-decay * x)) on clean texts."""
    high = scores[scores > 0]
    decay = 1 / max(float(np.mean(high)), 0.5) if len(high) else 1.0
    return decay, len(scores) / max(float(np.sum(n_words * np.exp(-decay * scores))), 1.0)


def _curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method, with a little shrinkage."""
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.array([0.01, 0.001])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (toxic - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """A model from the labelled documents whose ``doc_id`` meets ``usable``.

    ``labels`` has doc_id and toxic (0 or 1; null: not labelled).  Two thirds of
    the sample give the weights, the rest the law and the curve.  Without
    documents of both classes every text gets a score near 0.
    """
    spark = docs.sparkSession
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & usable).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    empty = Model(np.zeros(0, np.uint64), np.zeros(0))
    if len(totals) < 2:
        return empty
    by_chance = marked.withColumn("draw", F.xxhash64("doc_id"))
    drawn = [by_chance.where(F.col("toxic") == kind).orderBy("draw", "doc_id").limit(SAMPLE) for kind in (True, False)]
    # Bounded by 2 * SAMPLE ids.
    chosen = spark.createDataFrame(drawn[0].union(drawn[1]).collect(), "doc_id long, toxic boolean, draw long")
    sample = stored(arrays.columns(docs).join(F.broadcast(chosen), "doc_id"), "labelled")
    tests = F.pmod("draw", F.lit(3)) == 0

    learning = sample.where(~tests)
    sizes = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    bad, good = float(sizes.get(True, 0)), float(sizes.get(False, 0))
    if not bad or not good:
        return empty
    counted = learning.select("doc_id", "text", "toxic").mapInArrow(_count, "feature long, toxic long, clean long")
    share = bad / (bad + good)
    seen = F.col("toxic") + F.col("clean")
    surprise = lambda n, expected: F.when(n > 0, 2 * n * F.log(n / expected)).otherwise(0.0)
    rows = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") > share * seen).select(
        "feature", (F.log((F.col("toxic") + PRIOR * share) / (bad + PRIOR)) - F.log((F.col("clean") + PRIOR * (1 - share)) / (good + PRIOR))).alias("weight"),
        (surprise(F.col("toxic"), share * seen) + surprise(F.col("clean"), (1 - share) * seen)).alias("surprise"),
    ).where(F.col("surprise") > LEAST_SURPRISE).orderBy(F.desc("surprise"), "feature").limit(WEIGHTS).collect()
    if not rows:
        return empty
    keys = np.array([r["feature"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = Model(keys[order], np.array([r["weight"] for r in rows])[order])

    found = find_passages(sample.where(tests), model).join(F.broadcast(chosen), "doc_id").select(
        "n_words", "toxic", F.col("passages.log_odds").alias("scores")).collect()
    toxic = np.array([r["toxic"] for r in found], float)
    if not 0 < toxic.sum() < len(toxic):
        return empty
    best = np.array([max(r["scores"], default=0.0) for r in found])
    n_words = np.array([r["n_words"] for r in found], float)
    decay, rate = _law(best[toxic == 0], n_words[toxic == 0])
    model = Model(model.keys, model.weights, decay, rate)
    evidence = np.array([model.evidence(r["scores"], r["n_words"]) for r in found])
    weight = np.where(toxic > 0, totals[True] / toxic.sum(), totals[False] / (1 - toxic).sum())
    return Model(model.keys, model.weights, decay, rate, *_curve(evidence, toxic, weight * len(toxic) / weight.sum()))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return find_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
