"""Keyed upsert sinks for windowed results.

``UpsertTable`` is a Parquet table that grows by batches (``batches``): a batch
costs work in proportion to its own size, and a reader takes each key's row from
the latest batch that has it.  Several jobs can write to one table.

``DatabaseTable`` does the same against a database table through a staging table
and one MERGE statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kiln.sources.batches import BatchTable, latest


class UpsertTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.table = BatchTable(spark, root, schema, latest(keys))

    def read(self) -> DataFrame:
        """The table: per key, the row that was delivered last."""
        return self.table.read()

    def upsert(self, rows: DataFrame, stream: str = "main", delivery: int | None = None) -> bool:
        """Replace or insert ``rows``, which are unique by key, in one step.

        A job that may repeat deliveries after a restart gives each a number, and a
        ``stream`` of its own.  Returns whether the rows were new.
        """
        return self.table.add(rows, stream, delivery)

    def upsert_waiting(self, rows: DataFrame, order: str, stream: str = "main") -> int:
        """``upsert`` for many batches that wait: one for each value of the column ``order``, in that order.

        Every batch is still one step of its own, but one job writes them all, so
        that a long queue of small batches doesn't cost a job for each.
        """
        return self.table.add_waiting(rows, order, stream)


@dataclass(frozen=True)
class DatabaseTable:
    """A keyed database table as the target of a stream; replays write the same rows again."""

    url: str
    table: str
    keys: Sequence[str]
    properties: dict[str, str]

    def upsert(self, rows: DataFrame, stream: str = "main", delivery: int | None = None) -> None:
        jdbc_upsert(rows, self.url, self.table, self.keys, self.properties)


def jdbc_upsert(rows: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict[str, str]) -> None:
    """Upsert ``rows`` into a database table keyed by ``keys``.

    The rows go to a staging table with Spark's JDBC writer (parallel, one
    connection per task); then one MERGE statement runs in a single database
    transaction.  The MERGE syntax is standard SQL (as in Derby, PostgreSQL 15+
    and others).
    """
    spark = rows.sparkSession
    staging = f"{table}_staging"
    rows.write.mode("overwrite").jdbc(url, staging, properties=properties)
    cols = rows.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
