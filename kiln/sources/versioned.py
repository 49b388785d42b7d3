"""A folder of immutable table versions with an atomic switch to the next one.

Each version is a complete directory ``v00000001``, ``v00000002``, ...; a new
version is written to a staging directory, optionally verified, and renamed
into place, so a reader sees either the old or the new version, never a
mixture.  One writer at a time is assumed, and the rename must be atomic (as
on HDFS or a local disk).  Earlier versions stay readable; pruning them is an
operational choice left to the owner of the folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from kiln.sources import fs

_VERSION = re.compile(r"^v(\d{8})$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt
        self._latest: int | None = None

    def versions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in fs.list_names(self.spark, self.root)
                      if (m := _VERSION.match(n)))

    def current(self) -> int | None:
        """The newest version.  The folder is listed once per instance; after
        that only the next version number is probed (one writer at a time)."""
        if self._latest is None:
            v = self.versions()
            self._latest = v[-1] if v else 0
        while fs.exists(self.spark, f"{self.root}/v{self._latest + 1:08d}"):
            self._latest += 1
        return self._latest or None

    def path(self, version: int, part: str = "data") -> str:
        return f"{self.root}/v{version:08d}/{part}"

    def read(self, part: str = "data", schema: str | None = None) -> DataFrame | None:
        v = self.current()
        if v is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if schema:
            reader = reader.schema(schema)
        return reader.load(self.path(v, part))

    def commit(self, parts: dict[str, DataFrame], verify: bool = False) -> int:
        """Write ``parts`` as the next version and switch to it atomically."""
        nxt = (self.current() or 0) + 1
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        try:
            for name, df in parts.items():
                if verify:
                    expected = df.count()
                df.write.format(self.fmt).save(f"{staging}/{name}")
                if verify:
                    got = self.spark.read.format(self.fmt).load(f"{staging}/{name}").count()
                    if got != expected:
                        raise RuntimeError(f"staged {name} holds {got} rows, expected {expected}")
            fs.rename(self.spark, staging, f"{self.root}/v{nxt:08d}")
            self._latest = nxt
        finally:
            fs.remove_created(self.spark, staging)
        return nxt
