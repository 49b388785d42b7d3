"""Connected components of a graph given as edges.

Tasks first replace each bounded run of edges by stars, node to smallest node, in
memory; star contraction over the whole graph then joins what lies in different
runs.  Both repeat until nothing changes.  A graph that fits in one run needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.stored import stored

#: Edges that a task holds at a time.
RUN = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, the smallest node that each can reach) over the edges a[i] - b[i]."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(low, low[low]):
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[low]


def _stars_of_runs(run: int):
    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars() -> pa.RecordBatch:
            nodes, low = smallest_reachable(*(np.concatenate(side) for side in zip(*held)))
            hung = nodes != low
            return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(low[hung])], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            rows += batch.num_rows
            if rows >= run:
                yield stars()
                held, rows = [], 0
        if rows:
            yield stars()
    return contract


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node it knows of.

    With ``larger_only`` every node re-hangs its larger neighbours, otherwise
    its smaller ones and itself.  Neither step joins or splits a component.
    """
    both = edges.select(F.col("a").alias("n"), F.col("b").alias("m"))
    if larger_only:
        both = both.union(edges.select(F.col("b").alias("n"), F.col("a").alias("m")))
    least = both.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("low"))
    hung = both.join(least, "n")
    if larger_only:
        hung = hung.where("m > n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("m").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("n").alias("a"), F.col("low").alias("b")))
    return hung.where("a != b").distinct()


def components(edges: DataFrame, run: int = RUN) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest reachable node.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops don't matter.  A task holds ``run`` edges at a time, and no list of
    neighbours is ever gathered.
    """
    now = stored(edges.where("a != b").select("a", "b"), "edges")
    before = None
    while True:
        rows = now.count()
        now = stored(now.coalesce(max(1, -(-rows // run))).mapInArrow(_stars_of_runs(run), "a long, b long"), "edges")
        if rows <= run:
            break
        now = stored(_stars(_stars(now, True), False), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())
