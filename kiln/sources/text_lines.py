"""Text files read as numbered lines, in parallel.

A large file is split across tasks.  Each split knows its start offset, and
rows inside a split keep file order, so a line's number is the count of lines
in earlier splits of its file plus its index inside its own split.  Only one
small row per split is aggregated to find those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.paths import from_uri


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None,
                        recursive: bool = False) -> DataFrame:
    """Rows ``path, line_no, value`` for every line of the given files or folders.

    ``path`` is the qualified file path; ``line_no`` is 0-based within the file.
    Lines end at LF, CR LF or CR unless ``line_sep`` is given.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(dict.fromkeys(paths))
    reader = spark.read.format("text").option("recursiveFileLookup", str(recursive).lower())
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(paths).select(
        from_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        "value")
    blocks = raw.groupBy("path", "block").agg(F.min("mid").alias("first_mid"), F.count("*").alias("n"))
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    return (raw.join(blocks, ["path", "block"])
            .select("path", (F.col("before") + F.col("mid") - F.col("first_mid")).alias("line_no"), "value"))
