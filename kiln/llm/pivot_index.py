"""The rows with the largest inner products, found through an index by pivot and distance.

Every vector belongs to its nearest pivot.  Sorted by pivot and distance over the
cluster, vectors form thin rings (annuli) around the pivots.  By the triangle
inequality, a ring between two distances holds nothing closer to a query than the
gap between the ring and the query's own distance to the pivot, which bounds the
inner products in it.  A query starts in its own ring, then takes the others by
falling bound and stops where no bound reaches the best scores it has.

Vectors are whole numbers, so scores and their order are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.llm.stored import stored
from kiln.session import read_table

#: Vectors that the pivots are chosen from, and how many are chosen for each length.
SAMPLE = 2000
PIVOTS = 32
#: Vectors in a ring are at most this many bytes.
RING_BYTES = 1 << 19
#: Parts of the index are searched by tasks of their own.
PART_BYTES = 64 << 20
LEAST_PARTS = 48
#: Queries that meet a part of the index at once.
GROUP_BYTES = 16 << 20

WHOLE = "dims int, vec_id long, squares long, query boolean, vector binary"
KEYED = "dims int, pivot int, distance double, vec_id long, query boolean, vector binary"
RING = "part int, dims int, pivot int, low double, high double, squares long, n_queries int, ids binary, vectors binary, queries binary, least binary"
GROUP = "part int, slot int, dims int, ids binary, vectors binary, least binary"
FOUND = "query_id long, vec_id long, score long"
NONE = np.iinfo(np.int64).min


def _whole(scale: float):
    """Usable vectors as whole numbers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == dims)
                with np.errstate(invalid="ignore", over="ignore"):
                    table = np.floor(scale * values[starts[rows][:, None] + np.arange(dims)])
                    fits = (table * table).sum(1) < 2.0**62
                rows, table = rows[fits], table[fits].astype(np.int64)
                vectors = pa.array([x.tobytes() for x in table], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), dims), pa.int32()), batch.column(0).take(pa.array(rows)), pa.array((table * table).sum(1)), batch.column(2).take(pa.array(rows)), vectors],
                    ["dims", "vec_id", "squares", "query", "vector"])
    return run


def _table(vectors: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(-1, dims)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of the sample that lie far from each other."""
    chosen = [0]
    gaps = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots], axis=1)


def _key(pivots: dict[int, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(0).to_numpy()
            for dims in np.unique(kinds).tolist():
                rows = batch.filter(pa.array(kinds == dims))
                away = distances(_table(rows.column(4), dims).astype(float), pivots.get(dims, np.zeros((1, dims))))
                nearest = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest]), rows.column(1), rows.column(3), rows.column(4)],
                    ["dims", "pivot", "distance", "vec_id", "query", "vector"])
    return run


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them, and all sums on the way, up to 2^53."""
    longest = np.sqrt((queries.astype(float) ** 2).sum(1).max() * (vectors.astype(float) ** 2).sum(1).max())
    if longest < 2.0**52:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class Best:
    """The ``k`` best rows of each query so far; ``least`` is the score that a row must reach."""

    def __init__(self, ids: np.ndarray, k: int, least: np.ndarray) -> None:
        self.ids, self.k, self.least = ids, k, least.copy()
        self.query = self.vector = self.score = np.zeros(0, np.int64)

    def add(self, some: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes in the scores of the queries numbered ``some`` with vectors ``ids``."""
        scores = np.where(self.ids[some][:, None] == ids, NONE, scores)
        if len(ids) > self.k:
            self.least[some] = np.maximum(self.least[some], np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, vector = np.nonzero((scores >= self.least[some][:, None]) & (scores > NONE))
        query, vector, score = (np.concatenate(x) for x in ((self.query, some[query]), (self.vector, ids[vector]), (self.score, scores[query, vector])))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        keep = rank < self.k
        self.query, self.vector, self.score = query[keep], vector[keep], score[keep]


def _once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows without those that repeat the id and vector of the one before."""
    last = None
    for batch in batches:
        rows = list(zip(batch.column(3).to_pylist(), batch.column(5).to_pylist()))
        new = [row != before for before, row in zip([last, *rows], rows)]
        last = rows[-1] if rows else last
        if any(new):
            yield batch if all(new) else batch.filter(pa.array(new))


def _rings(k: int):
    """Packs sorted vectors into rings and starts each query in its own."""
    def ring(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        dims, pivot = table["dims"][0].as_py(), table["pivot"][0].as_py()
        ids, vectors = table["vec_id"].to_numpy(), _table(table["vector"], dims)
        at = np.flatnonzero(table["query"].to_numpy())
        best = Best(ids[at], k, np.full(len(at), NONE))
        if len(at):
            best.add(np.arange(len(at)), ids, products(vectors[at], vectors))
        values = [TaskContext.get().partitionId(), dims, pivot, table["distance"][0].as_py(), table["distance"][-1].as_py(), int((vectors * vectors).sum(1).max()),
                  len(at), ids.tobytes(), vectors.tobytes(), at.tobytes(), best.least.tobytes()]
        return pa.RecordBatch.from_pylist([dict(zip(RING_TYPE.names, values))], RING_TYPE)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, now = [], 0, None
        for batch in _once(batches):
            kind = batch.column(0).to_numpy() * np.int64(PIVOTS) + batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(kind[1:] != kind[:-1]) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                step = max(1, RING_BYTES // (8 * batch.column(0)[a].as_py()))
                while a < b:
                    if held and (kind[a] != now or size >= step):
                        yield ring(held)
                        held, size = [], 0
                    now = kind[a]
                    take = min(b - a, step - size)
                    held.append(batch.slice(a, take))
                    size, a = size + take, a + take
        if held:
            yield ring(held)
    return run


RING_TYPE = pa.schema([
    ("part", pa.int32()), ("dims", pa.int32()), ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("squares", pa.int64()),
    ("n_queries", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("queries", pa.binary()), ("least", pa.binary())])


def bounds(queries: np.ndarray, away: np.ndarray, pivot: np.ndarray, low: np.ndarray, high: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The most that each query's product with a vector of each ring can be.

    2 q.x = |q|^2 + |x|^2 - |q - x|^2, and |q - x| is at least the gap between
    the ring and the query's distance to the pivot.  The product of the lengths
    is a bound as well.
    """
    own = (queries.astype(float) ** 2).sum(1)[:, None]
    gap = np.maximum(0, np.maximum(low - away[:, pivot], away[:, pivot] - high))
    gap = np.maximum(0, gap - 1e-9 * (away[:, pivot] + high))
    return np.minimum((own + squares - gap * gap) / 2, np.sqrt(own * squares)) * (1 + 1e-12) + 1 + 1e-12 * (own + squares)


def _send(parts: dict[int, tuple[np.ndarray, ...]], pivots: dict[int, np.ndarray], slots: int):
    """Every query to the parts of the index whose bounds reach its best scores."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, vectors, at, least in zip(*(batch.column(c).to_pylist() for c in ("dims", "ids", "vectors", "queries", "least"))):
                at, least = np.frombuffer(at, np.int64), np.frombuffer(least, np.int64)
                ids, vectors = np.frombuffer(ids, np.int64)[at], np.frombuffer(vectors, np.int64).reshape(-1, dims)[at]
                part, *shape = parts[dims]
                reach = bounds(vectors, distances(vectors.astype(float), pivots.get(dims, np.zeros((1, dims)))), *shape) >= least[:, None]
                slot = int(ids[0] % slots)
                rows = []
                for p in np.unique(part).tolist():
                    some = reach[:, part == p].any(1)
                    if some.any():
                        rows.append((p, slot, dims, ids[some].tobytes(), vectors[some].tobytes(), least[some].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] * 3 + [pa.binary()] * 3)], ["part", "slot", "dims", "ids", "vectors", "least"])
    return run


def _expand(pivots: dict[int, np.ndarray], k: int):
    """The ``k`` best rows of one part of the index for one group of queries."""
    def search(rings: pa.Table, groups: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        for dims in set(groups["dims"].to_pylist()) & set(rings["dims"].to_pylist()):
            asked, there = (t.filter(pc.equal(t["dims"], dims)) for t in (groups, rings))
            ids, least = (np.frombuffer(b"".join(asked[c].to_pylist()), np.int64) for c in ("ids", "least"))
            queries = _table(asked["vectors"], dims)
            shape = [there[c].to_numpy() for c in ("pivot", "low", "high", "squares")]
            reach = bounds(queries, distances(queries.astype(float), pivots.get(dims, np.zeros((1, dims)))), *shape)
            best = Best(ids, k, least)
            for ring in np.argsort(-reach.max(0)).tolist():
                some = np.flatnonzero(reach[:, ring] >= best.least)
                if len(some):
                    best.add(some, np.frombuffer(there["ids"][ring].as_buffer(), np.int64), products(queries[some], np.frombuffer(there["vectors"][ring].as_buffer(), np.int64).reshape(-1, dims)))
            found.append(np.stack([ids[best.query], best.vector, best.score]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))
    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product with each query row.

    Components are multiplied by ``scale`` and rounded down to whole numbers.
    Ties go to the smaller id; a query with fewer candidates gets all of them.
    Left out are null ids and vectors that are null, empty, hold a null or
    non-finite component, or are too long for scores to fit into 62 bits.  Only
    vectors of one length are compared.  Rows that come twice count once; an id
    with several vectors counts once for each.

    Pivots come from a sample of 2000 vectors and only steer the search: every
    row is indexed and the result is exact.
    """
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    usable = usable.select(F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>"), F.coalesce(is_query, F.lit(False)))
    whole = stored(usable.mapInArrow(_whole(scale), WHOLE), "whole-vectors")
    size = whole.agg(F.coalesce(F.sum(F.col("dims").cast("long") * 8), F.lit(0)).alias("all"), F.coalesce(F.sum(F.when(F.col("query"), F.col("dims").cast("long") * 8)), F.lit(0)).alias("asked")).first()
    sample = {}
    for row in whole.orderBy(F.xxhash64("vec_id"), "vec_id").select("dims", "vector").limit(SAMPLE).collect():
        sample.setdefault(row["dims"], []).append(np.frombuffer(row["vector"], np.int64))
    pivots = {dims: choose_pivots(np.array(rows, float), PIVOTS) for dims, rows in sample.items()}
    n_parts = max(LEAST_PARTS, -(-size["all"] // PART_BYTES))
    order = ["dims", "pivot", "distance", "vec_id", "vector"]
    rings = stored(whole.mapInArrow(_key(pivots), KEYED).repartitionByRange(n_parts, *order).sortWithinPartitions(*order).mapInArrow(_rings(k), RING), "rings")
    parts = {}
    for row in rings.groupBy("dims", "part", "pivot").agg(F.min("low"), F.max("high"), F.max("squares")).collect():
        parts.setdefault(row["dims"], []).append(tuple(row)[1:])
    parts = {dims: tuple(np.array(x) for x in zip(*rows)) for dims, rows in parts.items()}
    slots = max(1, -(-size["asked"] // GROUP_BYTES))
    queries = rings.where("n_queries > 0").select("dims", "ids", "vectors", "queries", "least").mapInArrow(_send(parts, pivots, slots), GROUP)
    tiles = rings.select("part", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), "dims", "pivot", "low", "high", "squares", "ids", "vectors")
    found = tiles.groupBy("part", "slot").cogroup(queries.groupBy("part", "slot")).applyInArrow(_expand(pivots, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth embedding, in steps of 1/64."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, scale=64)
