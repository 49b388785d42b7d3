"""Spend report queries over a folder holding ``txn_messages`` (the topic's
messages with partition, offset, broker time, key and CSV payload)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.session import read_table, use_utc
from kiln.streaming import transactions, windows


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "txn_messages")


def stream_csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.valid_transactions(_messages(spark, tables_dir))


def txn_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.parse_errors(_messages(spark, tables_dir))


def stream_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = transactions.valid_transactions(_messages(spark, tables_dir))
    counted = windows.windows_counted(windows.with_watermark_before(txns))
    return counted.select("topic_partition", "msg_offset", "windows_counted")


def sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.sliding_avg(transactions.valid_transactions(_messages(spark, tables_dir)))


def hourly_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.hourly_totals(transactions.valid_transactions(_messages(spark, tables_dir)))


def late_aware_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming report's result computed in one batch: per-message
    watermarks in arrival order, late (message, window) pairs dropped."""
    txns = transactions.valid_transactions(_messages(spark, tables_dir))
    pairs = windows.counted_windows(windows.with_watermark_before(txns))
    return windows.finish_windows(windows.window_partials(pairs))


def spend_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late transactions change in the streaming report, for a later upsert."""
    return windows.late_corrections(windows.with_watermark_before(transactions.valid_transactions(_messages(spark, tables_dir))))


# Reference SQL (DuckDB) over the same tables, used by the tests.
VALID_TRANSACTIONS_SQL = r"""
WITH m AS (
  SELECT *, regexp_extract(payload, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                           ['a', 'b', 'c']) AS f,
         regexp_full_match(payload, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') AS shaped
  FROM txn_messages),
u AS (
  SELECT *, list_transform([f.a, f.b, f.c], lambda x: CASE WHEN starts_with(x, '"')
              THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v FROM m),
p AS (
  SELECT topic_partition, msg_offset, broker_ts, payload, shaped,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS account_id,
         v[2] AS amount_text,
         CASE WHEN regexp_full_match(v[2], '-?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS amount,
         CASE WHEN regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
              THEN TRY_CAST(try_strptime(v[3], ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) END
              AS transaction_time
  FROM u)
SELECT *, coalesce(shaped AND account_id IS NOT NULL AND (amount_text = '' OR amount IS NOT NULL)
                   AND transaction_time IS NOT NULL, false) AS valid
FROM p
"""

STREAM_CSV_SOURCE_SQL = f"""
SELECT topic_partition, msg_offset, broker_ts, account_id, amount, transaction_time
FROM ({VALID_TRANSACTIONS_SQL}) WHERE valid
"""

TXN_PARSE_ERRORS_SQL = f"SELECT topic_partition, msg_offset, payload FROM ({VALID_TRANSACTIONS_SQL}) WHERE NOT valid"

SLIDING_AVG_SQL = f"""
WITH t AS ({STREAM_CSV_SOURCE_SQL}),
w AS (SELECT account_id, amount, date_trunc('hour', transaction_time) - k * INTERVAL 1 HOUR AS log_ts
      FROM t, range(5) r(k))
SELECT account_id, log_ts, CAST(CASE WHEN count(amount) > 0 THEN trunc(sum(amount) / count(amount)) END AS BIGINT) AS amount
FROM w GROUP BY account_id, log_ts
"""

HOURLY_SPEND_TOTALS_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS hour_start, CAST(count(*) AS BIGINT) AS n_txn,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM ({STREAM_CSV_SOURCE_SQL}) GROUP BY 1, 2
"""

STREAM_WATERMARK_SQL = f"""
WITH t AS ({STREAM_CSV_SOURCE_SQL}),
w AS (SELECT *, max(transaction_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 5 SECOND AS wm FROM t)
SELECT topic_partition, msg_offset,
       CAST((SELECT count(*) FROM range(5) r(k)
             WHERE wm IS NULL OR date_trunc('hour', transaction_time) + (5 - k) * INTERVAL 1 HOUR > wm) AS INTEGER)
         AS windows_counted
FROM w
"""

LATE_AWARE_REPORT_SQL = f"""
WITH t AS ({STREAM_CSV_SOURCE_SQL}),
w AS (SELECT *, max(transaction_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 5 SECOND AS wm FROM t),
p AS (SELECT account_id, amount, date_trunc('hour', transaction_time) - k * INTERVAL 1 HOUR AS log_ts, wm
      FROM w, range(5) r(k))
SELECT account_id, log_ts, CAST(CASE WHEN count(amount) > 0 THEN trunc(sum(amount) / count(amount)) END AS BIGINT) AS amount
FROM p WHERE wm IS NULL OR log_ts + INTERVAL 5 HOUR > wm GROUP BY account_id, log_ts
"""

SPEND_REPORT_CORRECTIONS_SQL = f"""
WITH t AS ({STREAM_CSV_SOURCE_SQL}),
w AS (SELECT *, max(transaction_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 5 SECOND AS wm FROM t),
p AS (SELECT account_id, amount, date_trunc('hour', transaction_time) - k * INTERVAL 1 HOUR AS log_ts, wm FROM w, range(5) r(k)),
q AS (SELECT *, wm IS NULL OR log_ts + INTERVAL 5 HOUR > wm AS used FROM p)
SELECT account_id, log_ts, count(*) FILTER (used) AS counted, count(*) FILTER (NOT used) AS missed,
       CAST(CASE WHEN count(amount) FILTER (used) > 0 THEN trunc(sum(amount) FILTER (used) / count(amount) FILTER (used)) END AS BIGINT) AS reported_amount,
       CAST(CASE WHEN count(amount) > 0 THEN trunc(sum(amount) / count(amount)) END AS BIGINT) AS complete_amount
FROM q GROUP BY account_id, log_ts HAVING count(*) FILTER (NOT used) > 0
"""
