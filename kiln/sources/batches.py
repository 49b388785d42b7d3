"""A table that grows by batches, each written once, and stays quick to read.

Every batch becomes a folder of its own, renamed into place in one step, below a
folder for the stream that delivers it.  Folder names tell which deliveries have
arrived, so one that is repeated after a restart is recognised, and streams that
share a table don't get in each other's way.  Whenever sixteen folders have
gathered they are merged, then sixteen merged ones, and so on: a read opens a few
folders per factor of sixteen, and a row is written once for each.  Batches that
wait together are written by one job, and then still arrive one by one.  Merged folders
stay behind; the library doesn't delete what readers may have open.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import fs

MERGED_AT_ONCE = 16
_NAME = re.compile(r"^b(\d+)-(\d+)\.(\d+)\.(\d*)$")


@dataclass(frozen=True)
class Batch:
    """Batches ``first`` to ``last`` of a stream, with the time of the last one and its number there."""

    first: int
    last: int
    stamp: int
    delivery: int
    path: str


def current(batches: list[Batch]) -> list[Batch]:
    """The folders that a read opens: the widest ones, each batch once."""
    chosen: list[Batch] = []
    for batch in sorted(batches, key=lambda b: (b.first, -b.last)):
        if not chosen or batch.first > chosen[-1].last:
            chosen.append(batch)
    return chosen


def latest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Combines rows by taking, per key, the one that was delivered last."""
    def combine(rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in keys and c != "_seq"])
        newest = F.max(F.struct("_seq", values.alias("values"))).alias("_newest")
        return rows.groupBy(*keys).agg(newest).select(*[c if c in keys else F.col("_newest._seq" if c == "_seq" else f"_newest.values.{c}").alias(c) for c in rows.columns])
    return combine


class BatchTable:
    """``combine`` turns the rows of several batches into those that they stand for.

    ``_seq`` rises with the time that a row was delivered; ``combine`` keeps it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.combine = spark, root.rstrip("/"), f"{schema}, _seq bigint", combine

    def batches(self, stream: str) -> list[Batch]:
        names = fs.list_names(self.spark, f"{self.root}/{stream}")
        return [Batch(*(int(x or -1) for x in m.groups()), f"{self.root}/{stream}/{m[0]}") for m in map(_NAME.match, names) if m]

    def _load(self, batches: list[Batch]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[b.path for b in batches])

    def read(self, where: Column | None = None) -> DataFrame:
        """The table's rows; ``where`` limits what is read and must treat all rows that are combined alike."""
        found = [b for stream in fs.list_names(self.spark, self.root) for b in current(self.batches(stream))]
        rows = self._load(found)
        return self.combine(rows if where is None else rows.where(where)).drop("_seq")

    def _write(self, rows: DataFrame, stream: str, first: int, last: int, stamp: int, delivery: int) -> None:
        staging = f"{self.root}/{stream}/_staging-{uuid.uuid4().hex}"
        try:
            rows.write.parquet(staging)
            fs.rename(self.spark, staging, f"{self.root}/{stream}/b{first}-{last}.{stamp}.{delivery if delivery >= 0 else ''}")
        finally:
            fs.remove_created(self.spark, staging)

    def add(self, rows: DataFrame, stream: str = "main", delivery: int | None = None, keep: Column | None = None) -> bool:
        """Adds a batch, unless its stream has delivered it or a later one before.

        Deliveries of a stream are numbered upwards from 0, and one job at a time
        writes for it.  Rows for which ``keep`` isn't true may go when folders are merged.
        """
        before = self.batches(stream)
        arrived = max((b.delivery for b in before), default=-1)
        if delivery is not None and delivery <= arrived:
            return False
        delivery = arrived if delivery is None else delivery
        number = max((b.last for b in before), default=0) + 1
        stamp = max(time.time_ns() // 1000, *(b.stamp + 1 for b in before), 0)
        shape = self._load([]).drop("_seq").dtypes
        self._write(rows.select(*[F.col(c).cast(t).alias(c) for c, t in shape], F.lit(stamp).alias("_seq")), stream, number, number, stamp, delivery)
        self._merge(stream, number, number, keep)
        return True

    def add_waiting(self, rows: DataFrame, order: str, stream: str = "main") -> int:
        """Adds many batches, each in a step of its own, by ascending values of the whole-number column ``order``.

        One job writes them all.  If it stops, the batches up to some point have arrived.
        Returns how many there were.
        """
        before = self.batches(stream)
        arrived = max((b.delivery for b in before), default=-1)
        first = max((b.last for b in before), default=0) + 1
        stamp = max(time.time_ns() // 1000, *(b.stamp + 1 for b in before), 0)
        columns = [F.col(c).cast(t).alias(c) for c, t in self._load([]).drop("_seq").dtypes]
        staging = f"{self.root}/{stream}/_staging-{uuid.uuid4().hex}"
        try:
            numbered = rows.select(*columns, (F.lit(stamp) + F.col(order)).cast("long").alias("_seq"), F.col(order).cast("long").alias("_order"))
            numbered.repartition("_order").write.partitionBy("_order").parquet(staging)
            found = sorted(int(n.split("=")[1]) for n in fs.list_names(self.spark, staging) if n.startswith("_order="))
            names = [f"b{k}-{k}.{stamp + value}.{arrived if arrived >= 0 else ''}" for k, value in enumerate(found, first)]
            fs.rename_many(self.spark, [(f"{staging}/_order={value}", f"{self.root}/{stream}/{name}") for value, name in zip(found, names)])
        finally:
            fs.remove_created(self.spark, staging)
        self._merge(stream, first, first + len(found) - 1)
        return len(found)

    def _merge(self, stream: str, first: int, last: int, keep: Column | None = None) -> None:
        """Merges the runs of batches that became complete with batches ``first`` to ``last``."""
        width = MERGED_AT_ONCE
        while last // width > (first - 1) // width:
            for end in range(((first - 1) // width + 1) * width, last + 1, width):
                wider = -(-end // (width * MERGED_AT_ONCE)) * width * MERGED_AT_ONCE
                if width == MERGED_AT_ONCE and first < last and wider <= last:
                    continue  # goes into the wider run at once
                parts = current([b for b in self.batches(stream) if end - width < b.first and b.last <= end])
                merged = self.combine(self._load(parts))
                self._write(merged if keep is None else merged.where(keep), stream, end - width + 1, end, parts[-1].stamp, parts[-1].delivery)
            width *= MERGED_AT_ONCE
