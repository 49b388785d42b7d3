"""Event-time windows over transactions: sliding averages, hourly totals and
the per-message watermark.

Windows are half-open ``[s, s + size)`` with ``s`` on multiples of the slide
since the epoch (whole UTC hours), so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
WINDOW_HOURS = 5
WATERMARK_DELAY_US = 5_000_000
ARRIVAL_ORDER = ("broker_ts", "topic_partition", "msg_offset")
SECOND_US = 1_000_000
MINUTE_US = 60_000_000


def integer_average(total: Column, count: Column) -> Column:
    """``total div count``, truncated toward zero; null when nothing was counted."""
    return F.when(count > 0, F.call_function("div", total, count))


def sliding_avg(txns: DataFrame, size_hours: int = WINDOW_HOURS, slide_hours: int = 1) -> DataFrame:
    """Integer average amount per account and sliding window (no lateness).

    ``size_hours`` is a multiple of ``slide_hours``.
    """
    # Summed per slide first: only these sums are copied into every window they fall in.
    slide = F.window("transaction_time", f"{slide_hours} hours")["start"]
    sums = txns.groupBy("account_id", slide.alias("_slide")).agg(F.sum("amount").alias("_total"), F.count("amount").alias("_n"))
    w = F.window("_slide", f"{size_hours} hours", f"{slide_hours} hours")
    agg = sums.groupBy("account_id", w.alias("w")).agg(F.sum("_total").alias("_total"), F.sum("_n").alias("_n"))
    return agg.select("account_id", F.col("w.start").alias("log_ts"),
                      integer_average(F.col("_total"), F.col("_n")).alias("amount"))


def hourly_totals(txns: DataFrame) -> DataFrame:
    """Tumbling one-hour transaction counts and amount totals per account."""
    w = F.window("transaction_time", "1 hour")
    return txns.groupBy("account_id", w.alias("w")).agg(
        F.count("*").alias("n_txn"), F.sum("amount").alias("total_amount")) \
        .select("account_id", F.col("w.start").alias("hour_start"), "n_txn", "total_amount")


def with_watermark_before(txns: DataFrame, carried_max: Column | None = None,
                          delay_us: int = WATERMARK_DELAY_US) -> DataFrame:
    """Add ``wm_us``: the greatest event time (microseconds) of the messages that
    arrived strictly before each message, minus ``delay_us`` (null for none).

    Arrival order is (broker_ts, topic_partition, msg_offset).  The running
    maximum has three parts: over earlier minutes (one small row each), over
    earlier seconds of the minute, and over earlier messages of the second, so no
    task sorts more than a second's messages at once.  ``carried_max`` is the
    maximum of earlier input (micro-batches).
    """
    bucket = F.floor(F.unix_micros("broker_ts") / F.lit(SECOND_US))
    ev = F.unix_micros("transaction_time")
    t = txns.withColumn("_bucket", bucket).withColumn("_ev", ev)
    seconds = t.groupBy("_bucket").agg(F.max("_ev").alias("_most")) \
        .withColumn("_minute", F.floor(F.col("_bucket") * SECOND_US / F.lit(MINUTE_US)))
    before = lambda w: F.max("_most").over(w.rowsBetween(Window.unboundedPreceding, -1))
    minutes = seconds.groupBy("_minute").agg(F.max("_most").alias("_most")).select("_minute", before(Window.orderBy("_minute")).alias("_past"))
    earlier = seconds.withColumn("_prev", before(Window.partitionBy("_minute").orderBy("_bucket"))) \
        .join(minutes, "_minute").select("_bucket", F.greatest("_prev", "_past").alias("_prev"))
    inside = Window.partitionBy("_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_within", F.max("_ev").over(inside)).join(earlier, "_bucket")
    parts = [F.col("_prev"), F.col("_within")] + ([carried_max] if carried_max is not None else [])
    return t.withColumn("wm_us", F.greatest(*parts) - F.lit(delay_us)).drop("_bucket", "_prev", "_within", "_ev")


def windows_counted(txns_with_wm: DataFrame, size_hours: int = WINDOW_HOURS) -> DataFrame:
    """How many of each message's sliding windows end after its watermark."""
    base = F.floor(F.unix_micros("transaction_time") / F.lit(HOUR_US)) * F.lit(HOUR_US)
    ahead = F.floor((F.col("wm_us") - base) / F.lit(HOUR_US))
    n = F.when(F.col("wm_us").isNull(), F.lit(size_hours)) \
        .otherwise(F.least(F.lit(size_hours), F.greatest(F.lit(0), F.lit(size_hours) - F.greatest(F.lit(0), ahead))))
    return txns_with_wm.withColumn("windows_counted", n.cast("int"))


def _windows(txns_with_wm: DataFrame, size_hours: int) -> DataFrame:
    """One row per message and window, with whether the window ends after the message's watermark."""
    base = F.floor(F.unix_micros("transaction_time") / F.lit(HOUR_US)) * F.lit(HOUR_US)
    pairs = txns_with_wm.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(size_hours - 1)))) \
        .withColumn("window_start_us", base - F.col("_k") * F.lit(HOUR_US))
    end = F.col("window_start_us") + F.lit(size_hours * HOUR_US)
    return pairs.select("account_id", "amount", "window_start_us", (F.col("wm_us").isNull() | (end > F.col("wm_us"))).alias("in_time"))


def counted_windows(txns_with_wm: DataFrame, size_hours: int = WINDOW_HOURS) -> DataFrame:
    """One row per (message, window) pair whose window ends after the message's watermark."""
    return _windows(txns_with_wm, size_hours).filter("in_time").drop("in_time")


def late_corrections(txns_with_wm: DataFrame, size_hours: int = WINDOW_HOURS) -> DataFrame:
    """Accounts and windows that lost messages because they came late.

    Per window: the messages that were counted and missed, the average that was
    reported (null if there was none) and the complete one.
    """
    late, in_time = ~F.col("in_time"), F.col("in_time")
    on_time = F.when(in_time, F.col("amount"))
    sums = _windows(txns_with_wm, size_hours).groupBy("account_id", "window_start_us").agg(
        F.count_if(in_time).alias("counted"), F.count_if(late).alias("missed"),
        F.sum(on_time).alias("_early"), F.count(on_time).alias("_n_early"), F.sum("amount").alias("_all"), F.count("amount").alias("_n_all"))
    return sums.where("missed > 0").select(
        "account_id", F.timestamp_micros("window_start_us").alias("log_ts"), "counted", "missed",
        integer_average(F.col("_early"), F.col("_n_early")).alias("reported_amount"), integer_average(F.col("_all"), F.col("_n_all")).alias("complete_amount"))


def window_partials(pairs: DataFrame) -> DataFrame:
    """Per (account, window start) sums and counts of non-null amounts."""
    return pairs.groupBy("account_id", "window_start_us").agg(
        F.sum("amount").alias("total"), F.count("amount").alias("n_amount"))


def finish_windows(partials: DataFrame) -> DataFrame:
    """Report rows ``account_id, log_ts, amount`` from window partials."""
    return partials.select("account_id", F.timestamp_micros("window_start_us").alias("log_ts"),
                           integer_average(F.col("total"), F.col("n_amount")).alias("amount"))
