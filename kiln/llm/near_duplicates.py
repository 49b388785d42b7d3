"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Each document is the set of its word shingles.  One fixed permutation scrambles
the shingles and a second one, applied after a circular shift, gives every
coordinate of the signature: coordinate k is the least ``second(first(x) + k * step)``.
Documents that agree on all coordinates of a band belong to one family.  Inside
a family full sets are compared block by block, so a link is only reported, and
only missed, by exact counts; what banding itself can miss is bounded by ``MISS``.

Copies with equal sets are folded into one document before anything is compared.
Large families are cut into blocks whose pairs are compared in separate tasks;
a pair of blocks returns a spanning forest of its links, not all of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import arrays
from kiln.llm.components import components
from kiln.llm.stored import stored
from kiln.session import read_table

ROWS = 6
#: Highest chance that a pair exactly at the threshold shares no band.
MISS = 1e-5
#: Documents compared with each other at a time.
BLOCK = 256
_STEP = 0x9E3779B9


def band_count(percent: int) -> int:
    """Bands of ``ROWS`` coordinates that keep the chance of a miss under ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def _second(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(shingles: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """Band keys, one row per set; set i begins at ``starts[i]`` and none is empty."""
    first = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for k in range(band * ROWS, (band + 1) * ROWS):
            least = np.minimum.reduceat(_second(first + np.uint32(k * _STEP & 0xFFFFFFFF)), starts)
            keys[:, band] = arrays.mix(keys[:, band] + least)
    return keys


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Per row the sorted distinct shingle hashes; a text of fewer words is one shingle."""
    for rows, data, bounds in arrays.slices(batches):
        data = arrays.lower(data)
        starts, ends, first = arrays.word_bounds(data, bounds)
        words = arrays.Hashes(data).of(starts, ends)
        runs = arrays.shingles(words, size)
        found = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            found.append(np.unique(runs[a : b - size + 1]) if b - a >= size else arrays.shingles(words[a:b], b - a) if b > a else words[:0])
        yield rows, found


def _describe(size: int, bands: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, size):
            counts = np.array([len(s) for s in sets])
            full = counts > 0
            joined = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
            keys = signatures(joined, (np.cumsum(counts) - counts)[full], bands) if full.any() else np.zeros((0, bands), np.uint64)
            ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(counts, pa.int64()),
                pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
            ], ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "family", "shingles"])
    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every left set with every right one."""
    everything = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    _, column, times = np.unique(everything, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    often = times[column] > 1
    column, owner = rank[column[often]], owner[often]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)))
    for at in range(0, int(rank[-1]) + 1 if len(rank) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        table = np.zeros((len(left) + len(right), width), np.float32)
        table[owner[a:b], column[a:b] - at] = 1
        total += table[: len(left)] @ table[len(left) :].T
    return total.astype(np.int64)


def _forest(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def _links(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between the two sides of one pair of blocks, or inside one block."""
    ids, sides, sets = [r[0] for r in rows], [r[1] for r in rows], [np.frombuffer(r[2], np.uint64) for r in rows]
    a = [i for i, s in enumerate(sides) if s == 0]
    b = [i for i, s in enumerate(sides) if s == 1] or a
    if not a or len(rows) < 2:
        return []
    if len(rows) == 2:
        shared = np.array([[len(np.intersect1d(sets[a[0]], sets[b[-1]], assume_unique=True))]])
        a, b = a[:1], b[-1:]
    else:
        shared = shared_counts([sets[i] for i in a], [sets[i] for i in b])
    sizes = np.array([len(s) for s in sets])
    close = np.argwhere(100 * shared >= percent * (sizes[a][:, None] + sizes[b][None, :] - shared))
    pairs = np.stack([np.array(a)[close[:, 0]], np.array(b)[close[:, 1]]], 1)
    return [(ids[x], ids[y]) for x, y in _forest(pairs[pairs[:, 0] != pairs[:, 1]], len(rows))]


def _compare(percent: int):
    """Streams rows sorted by (family, pair of blocks); holds one pair of blocks at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def links(rows):
            found = _links(rows, percent)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for family, cell, side, doc, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, cell) != key:
                    if len(held) > 1:
                        yield links(held)
                    key, held = (family, cell), []
                held.append((doc, side, shingles))
        if len(held) > 1:
            yield links(held)
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Documents are linked if 100 * shared >= percent * all distinct shingles of
    ``size`` words (A-Z lower-cased, words split at white space).  A shorter
    text is a single shingle; one without words has none and no links.
    component_id is the smallest id reachable over links, the document's own
    included; kept marks it.  Rows that share an id count as one document per
    distinct text and answer with the id's smallest component; a null id stands
    alone, with a null component, and is kept.  Other columns are ignored.
    """
    texts = arrays.columns(docs, id_column, text_column)
    found = stored(texts.mapInArrow(_describe(size, band_count(percent)), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")

    classes = found.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    members = classes.select("rep", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    candidates = members.join(buckets, ["band", "value"]).where("rep != low").select(F.col("rep").alias("a"), F.col("low").alias("b"))
    families = stored(components(candidates).withColumnsRenamed({"node": "doc_id", "component": "family"}), "families")

    sets = texts.join(families.hint("merge"), "doc_id").mapInArrow(_shingle_sets(size), "doc_id long, family long, shingles binary")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    placed = stored(sets, "sets").join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    cells = placed.select("family", "block", "doc_id", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "family", (F.least("block", "other").cast("long") * (1 << 31) + F.greatest("block", "other")).alias("cell"),
        F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"), "doc_id", "shingles")
    links = cells.repartition("family", "cell").sortWithinPartitions("family", "cell").mapInArrow(_compare(percent), "a long, b long")

    groups = components(links).withColumnsRenamed({"node": "rep", "component": "linked"})
    named = classes.select("set_key", "rep").join(groups, "rep", "left").select("set_key", F.coalesce("linked", "rep").alias("component"))
    return found.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)
