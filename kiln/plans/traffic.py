"""Traffic report jobs over a folder of tables holding ``flow_log``.

``flow_log`` has one raw line per row with its file name and byte offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import flows
from kiln.operators.select import select_where
from kiln.session import read_table, scratch_dir
from kiln.sources import fs
from kiln.sources.delimited import write_single_tsv
from kiln.sources.text_lines import read_numbered_lines
from kiln.sources.versioned import VersionedTable

REPORT_COLUMNS = ("phone", "up_flow", "down_flow", "sum_flow")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_log")


def scan_tsv_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.scan_fields(_log(spark, tables_dir))


def project_flow_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.project_flow_fields(_log(spark, tables_dir))


def flow_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_bad_lines(_log(spark, tables_dir))


def flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_totals(_log(spark, tables_dir))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.sort_by_key(flows.flow_totals(_log(spark, tables_dir)))


def approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.approx_distinct_phones(_log(spark, tables_dir))


def approx_flow_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.approx_flow_percentiles(flows.flow_totals(_log(spark, tables_dir)))


def run_flow_report(spark: SparkSession, lines: DataFrame, output_path: str, mode: str = "fail",
                    line_id=flows.LINE_ID, quarantine_path: str | None = None) -> str:
    """The whole report job: validate, total per phone, write one sorted TSV file.

    ``mode='fail'`` stops the job at the first invalid line, before anything is
    written; ``mode='drop'`` leaves invalid lines out and, when
    ``quarantine_path`` is given, writes them there with their reason.
    Refuses an existing ``output_path``; raises on any failure.
    """
    if mode not in ("fail", "drop"):
        raise ValueError("mode must be 'fail' or 'drop'")
    if fs.exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    classified = flows.classify_lines(lines)
    if mode == "fail":
        check = F.when(F.col("reason").isNotNull(),
                       F.raise_error(F.concat(F.lit("invalid log line ("), F.col("reason"), F.lit("): "),
                                              F.substring("line", 1, 200))))
        keep = F.coalesce(check, F.lit(True))
    else:
        keep = F.col("reason").isNull()
        if quarantine_path:
            bad = select_where(classified, F.col("reason").isNotNull(), *line_id, "line", "reason")
            bad.dropDuplicates(list(line_id)).write.mode("errorifexists").parquet(quarantine_path)
    valid = select_where(classified, keep, *line_id, "phone", "up_flow", "down_flow")
    deduped = valid.dropDuplicates(list(line_id))
    totals = flows.totals_by_phone(deduped)
    return write_single_tsv(totals, REPORT_COLUMNS, output_path, order_by=["phone"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as ``line_no, line``."""
    return read_numbered_lines(spark, path).select("line_no", F.col("value").alias("line"))


def parse_report(report_lines: DataFrame) -> DataFrame:
    f = F.split("line", "\t", -1)
    return report_lines.orderBy("line_no").select(
        f[0].alias("phone"), f[1].cast("bigint").alias("up_flow"),
        f[2].cast("bigint").alias("down_flow"), f[3].cast("bigint").alias("sum_flow"))


def sink_tsv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_dir(spark, 'flow-report')}/report"
    totals = flows.flow_totals(_log(spark, tables_dir))
    write_single_tsv(totals, REPORT_COLUMNS, out, order_by=["phone"])
    return read_report(spark, out).orderBy("line_no")


def flow_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_dir(spark, 'flow-report')}/report"
    run_flow_report(spark, _log(spark, tables_dir), out, mode="drop")
    return parse_report(read_report(spark, out))


def flow_report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that the report job leaves out, with their reasons, as it stored them."""
    root = scratch_dir(spark, "flow-report")
    run_flow_report(spark, _log(spark, tables_dir), f"{root}/report", mode="drop", quarantine_path=f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def merge_log_files(spark: SparkSession, store_root: str, lines: DataFrame,
                    line_id=flows.LINE_ID) -> int:
    """Add the traffic of new log files into the totals kept at ``store_root``.

    The store keeps, per version, the totals and the names of merged files.
    Lines of files merged before are skipped, so re-merging changes nothing;
    the new totals and file list become visible together in one atomic switch.
    Returns the version written (or the current one when nothing is new).
    """
    store = VersionedTable(spark, store_root)
    totals = store.read("totals")
    merged = store.read("files")
    fresh = lines
    if merged is not None:
        fresh = lines.join(merged, "file_name", "left_anti")
    new_files = fresh.select("file_name").distinct()
    if store.current() is not None and new_files.isEmpty():
        return store.current()
    delta = flows.flow_totals(fresh, line_id)
    combined = delta if totals is None else flows.add_totals(totals, delta)
    files = new_files if merged is None else merged.unionByName(new_files)
    return store.commit({"totals": combined, "files": files})


def read_merged_totals(spark: SparkSession, store_root: str) -> DataFrame:
    return VersionedTable(spark, store_root).read("totals")




# Reference SQL (DuckDB) over the same tables, used by the tests.
DISTINCT_VALID_FLOW_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (file_name, byte_offset) file_name, byte_offset, line FROM flow_log),
f AS (SELECT file_name, byte_offset, line, string_split(line, chr(9)) AS fs FROM l),
c AS (
  SELECT file_name, byte_offset, line, fs[2] AS phone,
         CASE WHEN regexp_full_match(coalesce(fs[9], ''), '[+-]?[0-9]+') THEN TRY_CAST(fs[9] AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(coalesce(fs[10], ''), '[+-]?[0-9]+') THEN TRY_CAST(fs[10] AS BIGINT) END AS down,
         len(fs) AS n
  FROM f)
SELECT *, CASE WHEN n < 10 THEN 'too_few_fields' WHEN up IS NULL THEN 'bad_up'
               WHEN down IS NULL THEN 'bad_down' END AS reason
FROM c
"""

PROJECT_FLOW_FIELDS_SQL = f"""
SELECT file_name, byte_offset, phone, up AS up_flow, down AS down_flow, up + down AS sum_flow
FROM ({DISTINCT_VALID_FLOW_LINES_SQL}) WHERE reason IS NULL
"""

FLOW_BAD_LINES_SQL = f"""
SELECT file_name, byte_offset, line, reason FROM ({DISTINCT_VALID_FLOW_LINES_SQL}) WHERE reason IS NOT NULL
"""

FLOW_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM ({PROJECT_FLOW_FIELDS_SQL}) GROUP BY phone
"""

SORTED_FLOW_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY phone COLLATE "binary") AS BIGINT) AS position, *
FROM ({FLOW_TOTALS_SQL}) ORDER BY position
"""

TSV_REPORT_LINES_SQL = f"""
SELECT position - 1 AS line_no,
       phone || chr(9) || up_flow || chr(9) || down_flow || chr(9) || sum_flow AS line
FROM ({SORTED_FLOW_TOTALS_SQL})
"""

TSV_FIELDS_SQL = """
SELECT DISTINCT ON (file_name, byte_offset) file_name, byte_offset,
       string_split(line, chr(9)) AS fields, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields
FROM flow_log
"""
