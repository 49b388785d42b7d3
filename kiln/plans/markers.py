"""Marker text jobs over a folder holding ``marker_lines`` and ``corpus_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.markers import strip_markers, with_markers
from kiln.operators.index import corpus_lines
from kiln.session import read_table, scratch_dir
from kiln.sources.marker_text import read_marker_records, write_marker_text

DEFAULT_SEED = 20240101


def strip_marker_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "marker_lines")
    return lines.select("path", "line_no", strip_markers(F.col("value")).alias("value"))


def insert_marker_lines(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = corpus_lines(read_table(spark, tables_dir, "corpus_files"))
    return with_markers(lines, "line", seed, ["doc_id", "line_no"]).select("doc_id", "line_no", "value")


def export_corpus(spark: SparkSession, tables_dir: str, out_path: str, seed: int = DEFAULT_SEED,
                  compression: str | None = "gzip") -> None:
    """Write every corpus line as marker text, keyed by document and line."""
    lines = corpus_lines(read_table(spark, tables_dir, "corpus_files"))
    write_marker_text(lines, out_path, ["doc_id", "line_no", "line"], seed, ["doc_id", "line_no"], compression)


def sink_marker_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the corpus as gzip-compressed marker text and read it back clean."""
    out = f"{scratch_dir(spark, 'marker-export')}/corpus"
    export_corpus(spark, tables_dir, out)
    back = read_marker_records(spark, out, "doc_id bigint, line_no bigint, value string")
    return back


# Reference SQL (DuckDB) over the same tables, used by the tests.
STRIP_MARKERS_SQL = """
SELECT path, line_no, regexp_replace(value, ' ge{2,256}k', '', 'g') AS value FROM marker_lines
"""
