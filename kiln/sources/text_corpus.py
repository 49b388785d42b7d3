"""Numbered text files (``<digits>.txt``) read as document lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import numbered_doc_id
from kiln.sources.text_lines import read_numbered_lines


def read_corpus(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, doc_id, line_no, line`` for every line of every file below ``paths``.

    ``doc_id`` is null for files that are not numbered; callers skip them.
    Lines end at LF, CR LF or CR.
    """
    lines = read_numbered_lines(spark, paths, recursive=True)
    return lines.select("path", numbered_doc_id(F.col("path")).alias("doc_id"), "line_no",
                        F.col("value").alias("line"))


def list_corpus_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, length, doc_id`` of the files below ``paths`` (contents are not read)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return listing.select("path", "length", numbered_doc_id(F.col("path")).alias("doc_id"))
