"""Nearest vectors by cosine, as a join of blocks of the product matrix.

Queries and candidates are packed into blocks that meet in the cells of a grid,
each cell a task of its own.  In a tile, vectors scaled to 8-bit integers give
every cosine with a bound on its error; only pairs that can still be among the
nearest are computed in double precision.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import read_table

BLOCK_BYTES = 1 << 19
#: Cells of the grid: parts of the candidates by parts of the queries.
GRID = (48, 4)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks (dims, ids, vectors) of the usable vectors of one length."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        lists = batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten() if lists.null_count == 0 else lists.fill_null([]).flatten()
        values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
        starts = np.cumsum(sizes) - sizes
        for dims in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == dims)
            table = values[starts[rows][:, None] + np.arange(dims)]
            usable = np.isfinite(table).all(1) & (table != 0).any(1)
            rows, table = rows[usable], table[usable]
            step = max(1, BLOCK_BYTES // (8 * dims))
            for a in range(0, len(rows), step):
                yield pa.RecordBatch.from_arrays([
                    pa.array([dims], pa.int32()), pa.array([ids[rows[a : a + step]].astype(np.int64).tobytes()], pa.binary()),
                    pa.array([table[a : a + step].tobytes()], pa.binary())], ["dims", "ids", "vectors"])


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scales and the length of what rounding took off."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1) + 1e-12


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, cosines) of the ``k`` nearest of a tile; ties go to the smaller id."""
    # Dividing by the largest component first keeps the squares in range.
    queries, vectors = (x / np.abs(x).max(1, keepdims=True) for x in (queries, vectors))
    norms = [np.sqrt((x * x).sum(1)) for x in (queries, vectors)]
    a, a_scale, a_lost = _rounded(queries / norms[0][:, None])
    b, b_scale, b_lost = _rounded(vectors / norms[1][:, None])
    exact = np.float32 if a.shape[1] <= 1040 else np.float64  # sums of products stay whole numbers
    product = (a.astype(exact) @ b.astype(exact).T) * a_scale[:, None] * b_scale
    error = a_lost[:, None] + (1 + a_lost[:, None]) * b_lost
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, product - error)
    least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    left = ~own & (product + error >= least[:, None])
    for i, query in enumerate(query_ids):
        at = np.flatnonzero(left[i])
        cosine = (vectors[at] * queries[i]).sum(1) / (norms[1][at] * norms[0][i])
        best = np.lexsort((ids[at], -cosine))[:k]
        yield int(query), ids[at][best], cosine[best]


def _tiles(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, q_ids, q, c_ids, c in zip(*(x.to_pylist() for x in batch.columns)):
                found = list(nearest_in_tile(np.frombuffer(q_ids, np.int64), np.frombuffer(q).reshape(-1, dims), np.frombuffer(c_ids, np.int64), np.frombuffer(c).reshape(-1, dims), k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)),
                    pa.array(np.concatenate([x[1] for x in found])), pa.array(np.concatenate([x[2] for x in found]))], ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each query row.

    score is the cosine in double precision; ties go to the smaller id, and a
    query with fewer candidates gets all of them.  Left out are null ids and
    vectors that are null, empty, all zero or hold a null or non-finite
    component.  Only vectors of one length are compared.  Rows that repeat an
    id answer once, with the best score.
    """
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    shape = F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")
    blocks, schema = (lambda rows: rows.select(*shape).mapInArrow(_pack, schema)), "dims int, ids binary, vectors binary"
    place = lambda parts: F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = blocks(usable.where(is_query)).select("dims", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), place(GRID[1]).alias("q_part"), every(GRID[0]).alias("part"))
    others = blocks(usable).select("dims", "ids", "vectors", place(GRID[0]).alias("part"), every(GRID[1]).alias("q_part"))
    tiles = others.join(queries.hint("merge"), ["dims", "part", "q_part"]).select("dims", "q_ids", "q", "ids", "vectors")
    found = tiles.mapInArrow(_tiles(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
