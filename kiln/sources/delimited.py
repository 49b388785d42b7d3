"""Delimited text: headerless tab-separated logs in, single-file reports and
directory replacement out."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import fs
from kiln.sources.file_tree import filesystem_for
from kiln.sources.text_lines import read_numbered_lines


def read_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw log lines ``file_name, line_no, line`` from headerless text files.

    A line is identified by its file and 0-based position; a path listed twice
    is read once.
    """
    lines = read_numbered_lines(spark, paths)
    return lines.select(F.col("path").alias("file_name"), "line_no", F.col("value").alias("line"))


def write_single_tsv(df: DataFrame, columns: Sequence[str], path: str, order_by: Sequence[str]) -> str:
    """Write ``columns`` of ``df`` as exactly one tab-separated text file at ``path``.

    Rows are sorted and written as parts in parallel; one task then copies the
    bytes of the parts, in order, into the file.  That happens in a staging folder
    beside the target, which is renamed into place, so a failed job leaves no
    output.  An existing ``path`` is refused.  Returns ``path``.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")
    staging, parts = (f"{path.rstrip('/')}.{what}-{uuid.uuid4().hex[:12]}" for what in ("staging", "parts"))
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    try:
        df.orderBy(*order_by).select(line).write.text(parts)
        spark.createDataFrame([(parts, f"{staging}/part-00000.txt")], "parts string, target string").coalesce(1).mapInPandas(_join_parts, "n_bytes long").collect()
        fs.rename(spark, staging, path)
    finally:
        fs.remove_created(spark, parts)
        fs.remove_created(spark, staging)
    return path


def _join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for parts, target in zip(batch["parts"], batch["target"]):
            source, folder, _ = filesystem_for(parts)
            sink, path, _ = filesystem_for(target)
            sink.create_dir(path.rsplit("/", 1)[0], recursive=True)
            found = [f.path for f in source.get_file_info(pafs.FileSelector(folder)) if f.base_name.startswith("part-")]
            with sink.open_output_stream(path) as out:
                for part in sorted(found, key=lambda p: int(p.rsplit("/", 1)[1].split("-")[1])):
                    with source.open_input_stream(part) as lines:
                        while chunk := lines.read(4 << 20):
                            out.write(chunk)
                yield pd.DataFrame({"n_bytes": [out.tell()]})


def overwrite_directory(df: DataFrame, path: str, fmt: str = "csv", **options: str) -> None:
    """Replace everything in directory ``path`` by the rows of ``df``.

    ``fmt`` is any Spark file format; for delimited text use ``csv`` with a
    ``sep`` option.  The query must not read from ``path`` itself.
    """
    df.write.mode("overwrite").format(fmt).options(**_exact(fmt, options)).save(path)


def read_directory(spark: SparkSession, path: str, schema: str, fmt: str = "csv", **options: str) -> DataFrame:
    """What ``overwrite_directory`` wrote with the same ``fmt`` and ``options``."""
    return spark.read.schema(schema).format(fmt).options(**_exact(fmt, options)).load(path)


def _exact(fmt: str, options: dict[str, str]) -> dict[str, str]:
    """Delimited text keeps spaces at the ends of values and tells null from empty."""
    kept = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}
    return kept | options if fmt == "csv" else options
