"""Per-phone traffic totals from tab-separated log lines.

A log line is identified by (file, position in file); rows repeating that
identity are the same line read twice and count once, while equal text at
another position is a separate line.  Zero-based field 1 is the phone (text,
byte for byte), fields 8 and 9 are up and down bytes, which must be plain
signed 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.numbers import strict_long
from kiln.functions.text import split_tabs
from kiln.operators.ordering import with_position
from kiln.operators.select import select_where

LINE_ID = ("file_name", "byte_offset")
PHONE_FIELD, UP_FIELD, DOWN_FIELD, MIN_FIELDS = 1, 8, 9, 10


def scan_fields(lines: DataFrame, line_id: Sequence[str] = LINE_ID) -> DataFrame:
    """One row per distinct line with its tab-split ``fields`` and ``n_fields``."""
    fields = split_tabs(F.col("line"))
    return (lines.dropDuplicates(list(line_id))
            .select(*line_id, fields.alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def classify_lines(lines: DataFrame, phone_field: int = PHONE_FIELD, up_field: int = UP_FIELD,
                   down_field: int = DOWN_FIELD, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Add ``phone``, ``up_flow``, ``down_flow`` and ``reason`` (null when valid).

    ``reason`` is the first failing rule: too_few_fields, bad_up, bad_down.
    The line is split once; later steps read the split fields by name.
    """
    split = lines.select("*", split_tabs(F.col("line")).alias("_fields"))
    picked = split.select(*lines.columns, F.size("_fields").alias("_n"),
                          F.get("_fields", phone_field).alias("phone"),
                          F.get("_fields", up_field).alias("_up"), F.get("_fields", down_field).alias("_down"))
    typed = picked.select(*lines.columns, "_n", "phone", strict_long(F.col("_up")).alias("up_flow"),
                          strict_long(F.col("_down")).alias("down_flow"))
    reason = (F.when(F.col("_n") < min_fields, F.lit("too_few_fields"))
              .when(F.col("up_flow").isNull(), F.lit("bad_up"))
              .when(F.col("down_flow").isNull(), F.lit("bad_down")))
    return typed.select(*lines.columns, "phone", "up_flow", "down_flow", reason.alias("reason"))


def project_flow_fields(lines: DataFrame, line_id: Sequence[str] = LINE_ID, **positions: int) -> DataFrame:
    """One row per distinct valid line: id, phone, up_flow, down_flow, sum_flow.

    Fields are projected before the de-duplicating shuffle, so long raw lines
    never cross the network.
    """
    classified = classify_lines(lines, **positions)
    valid = select_where(classified, F.col("reason").isNull(), *line_id, "phone", "up_flow", "down_flow")
    return valid.dropDuplicates(list(line_id)).withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def flow_bad_lines(lines: DataFrame, line_id: Sequence[str] = LINE_ID, **positions: int) -> DataFrame:
    """One row per distinct invalid line with the line and the first rule it breaks."""
    classified = classify_lines(lines, **positions)
    bad = select_where(classified, F.col("reason").isNotNull(), *line_id, "line", "reason")
    return bad.dropDuplicates(list(line_id))


def totals_by_phone(valid: DataFrame) -> DataFrame:
    """Sum up and down per phone; sum_flow is their sum.  Partial aggregation
    runs before the shuffle, so a phone holding a large share of lines costs
    one partial row per task."""
    return (valid.groupBy("phone")
            .agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
            .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow")))


def flow_totals(lines: DataFrame, line_id: Sequence[str] = LINE_ID, **positions: int) -> DataFrame:
    """Total traffic per phone over all distinct valid lines."""
    return totals_by_phone(project_flow_fields(lines, line_id, **positions))


def sort_by_key(totals: DataFrame) -> DataFrame:
    """Totals in ascending byte order of phone, numbered from 1."""
    ranked = with_position(totals, "phone")
    return ranked.select("position", "phone", "up_flow", "down_flow", "sum_flow")


def approx_distinct_phones(lines: DataFrame, rsd: float = 0.01, **positions: int) -> DataFrame:
    """HyperLogLog++ estimate of the distinct phones over valid lines."""
    valid = select_where(classify_lines(lines, **positions), F.col("reason").isNull(), "phone")
    return valid.agg(F.approx_count_distinct("phone", rsd).cast("double").alias("distinct_phones"))


def approx_flow_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of per-phone sum_flow.

    The rank error is at most n / accuracy.
    """
    q = F.percentile_approx("sum_flow", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def add_totals(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two per-phone totals tables additively."""
    both = current.select("phone", "up_flow", "down_flow").unionByName(delta.select("phone", "up_flow", "down_flow"))
    return totals_by_phone(both)
