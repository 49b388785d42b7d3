"""Marker-format text files: write with filler tokens, read them back clean.

A marker file is ordinary UTF-8 text, one record per line; a writer inserts
filler tokens (see ``kiln.functions.markers``) and a reader strips them.  When
records have several columns they are first serialised into one line with a
field separator (``\\x01`` by default, as in Hive text tables); tokens then go
into the serialised line and the reader splits it after stripping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.markers import strip_markers, with_markers
from kiln.sources import fs
from kiln.sources.text_lines import read_numbered_lines

FIELD_SEP = "\x01"


def write_marker_text(df: DataFrame, path: str, columns: Sequence[str], seed: int,
                      key: Sequence[str], compression: str | None = None, sep: str = FIELD_SEP) -> None:
    """Write ``columns`` of ``df`` as marker text at ``path``.

    ``key`` columns identify a record and fix the random run lengths together
    with ``seed``, so a retried task writes the same bytes.  ``compression``
    is any Hadoop codec name Spark knows (gzip, bzip2, zstd, ...).
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]) if len(columns) > 1 \
        else F.col(columns[0]).cast("string")
    lines = df.select(*[F.col(k) for k in key], line.alias("_line"))
    marked = with_markers(lines, "_line", seed, list(key), out="value").select("value")
    writer = marked.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_marker_records(spark: SparkSession, path: str, schema: str, sep: str = FIELD_SEP) -> DataFrame:
    """Read marker text written with several columns back into typed columns."""
    clean = spark.read.text(path).select(strip_markers(F.col("value")).alias("value"))
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    parts = F.split(F.col("value"), sep, len(fields))
    return clean.select(*[parts[i].cast(t).alias(n) for i, (n, t) in enumerate(fields)])


def read_marker_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root`` as ``path, line_no, value``, tokens removed.

    ``path`` is relative to ``root``; large files are split across tasks
    without losing or cutting lines.
    """
    base = fs.qualify(spark, root).rstrip("/") + "/"
    lines = read_numbered_lines(spark, root, recursive=True)
    rel = F.when(F.col("path").startswith(base), F.substr(F.col("path"), F.lit(len(base) + 1))) \
        .otherwise(F.col("path"))
    return lines.select(rel.alias("path"), "line_no", strip_markers(F.col("value")).alias("value"))
