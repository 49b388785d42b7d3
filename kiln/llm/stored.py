"""Intermediate tables in the shared scratch folder, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kiln.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
