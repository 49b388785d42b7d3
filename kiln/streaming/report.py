"""The streaming spend report: average spend per account over 5-hour windows
sliding hourly, upserted into a keyed result table.

The stream is read with Structured Streaming (a Kafka topic, or files for
replays) and each micro-batch is processed with ``foreachBatch``:

1. payloads are parsed; a malformed one fails the job, or is quarantined;
2. each message gets its watermark: the greatest event time of the messages
   that arrived before it (this and earlier batches), minus 5 seconds;
3. each message is counted in those of its five windows that end after its
   watermark, and the per-window sums and counts are added to the state as a
   batch of their own;
4. windows whose end the watermark has passed since the batch before are summed
   over the state's batches, emitted once and upserted into the sink.

Because watermarks are assigned per message in arrival order, the result does
not depend on how the stream is cut into micro-batches, as long as batches
come in order of arrival time.  A micro-batch writes only sums of the accounts
it has messages for.  The state lives under the checkpoint folder; progress is
noted after the sink write, so a restart repeats at most the last batch, and
both state and sink recognise the repeat.  An id stored with the checkpoint tells
the sink which job delivers, so several jobs can share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import fs
from kiln.sources.versioned import VersionedTable
from kiln.streaming import transactions, windows
from kiln.sources.batches import BatchTable
from kiln.streaming.sink import DatabaseTable, UpsertTable

REPORT_SCHEMA = "account_id bigint, log_ts timestamp, amount bigint"
OPEN_SCHEMA = "account_id bigint, window_start_us bigint, total bigint, n_amount bigint"
META_SCHEMA = "stream string, batch_id bigint, max_event_us bigint"
MESSAGE_SCHEMA = "topic_partition int, msg_offset bigint, broker_ts timestamp, msg_key string, payload string"


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The topic as a stream of messages (needs the Spark Kafka connector)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", topic).option("startingOffsets", "earliest")
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"))


def file_messages(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Messages stored as Parquet files in ``path``, read as a stream in file order."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


class SpendReport:
    def __init__(self, spark: SparkSession, state_root: str, sink: UpsertTable | DatabaseTable, on_error: str = "fail",
                 quarantine_path: str | None = None):
        if on_error not in ("fail", "quarantine"):
            raise ValueError("on_error must be 'fail' or 'quarantine'")
        self.spark, self.sink, self.on_error, self.quarantine_path = spark, sink, on_error, quarantine_path
        self.progress = VersionedTable(spark, f"{state_root}/progress")
        self.sums = BatchTable(spark, f"{state_root}/sums", OPEN_SCHEMA, self._add_up)

    @staticmethod
    def _add_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("account_id", "window_start_us").agg(*[agg(c).alias(c) for agg, c in ((F.sum, "total"), (F.sum, "n_amount"), (F.max, "_seq"))])

    def _known(self) -> tuple[str, int, int | None]:
        """The job's id, its last finished batch (-1 for none) and the greatest event time up to there."""
        if self.progress.current() is None:
            self._note(uuid.uuid4().hex[:12], -1, None)
        return tuple(self.progress.read("meta", META_SCHEMA).first())

    def _note(self, *progress: str | int | None) -> None:
        self.progress.commit({"meta": self.spark.createDataFrame([progress], META_SCHEMA)})

    @staticmethod
    def _ends_after(event_us: int | None) -> Column:
        """Windows that are open once an event of this time has arrived."""
        end = F.col("window_start_us") + F.lit(windows.WINDOW_HOURS * windows.HOUR_US)
        return F.lit(True) if event_us is None else end > F.lit(event_us - windows.WATERMARK_DELAY_US)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        stream, last_batch, carried = self._known()
        if batch_id <= last_batch:
            return
        parsed = transactions.parse_once(messages).cache()
        if self.on_error == "fail":
            txns = transactions.fail_on_invalid(parsed)
        else:
            txns = transactions.valid_transactions(parsed)
            if self.quarantine_path:
                self._set_aside(parsed, batch_id)
        batch_max = txns.agg(F.max(F.unix_micros("transaction_time"))).first()[0]
        carry_col = F.lit(carried).cast("long") if carried is not None else None
        counted = windows.counted_windows(windows.with_watermark_before(txns, carry_col))
        still_needed = self._ends_after(carried)
        self.sums.add(windows.window_partials(counted), "windows", batch_id, keep=still_needed)
        parsed.unpersist()
        newest = max((v for v in (carried, batch_max) if v is not None), default=None)
        if newest != carried:
            closed = self.sums.read().where(still_needed & ~self._ends_after(newest))
            self.sink.upsert(windows.finish_windows(closed), stream, 2 * batch_id)
        self._note(stream, batch_id, newest)

    def _set_aside(self, messages: DataFrame, batch_id: int) -> None:
        """Malformed messages in a folder of their batch, which a replay finds and leaves."""
        target = f"{self.quarantine_path.rstrip('/')}/batch_id={batch_id}"
        if fs.exists(self.spark, target):
            return
        staging = f"{self.quarantine_path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        try:
            transactions.parse_errors(messages).write.parquet(staging)
            fs.rename(self.spark, staging, target)
        finally:
            fs.remove_created(self.spark, staging)

    def flush(self) -> None:
        """End of input for now: emit every open window.

        The windows stay in the state, so messages of a later run add to them
        and replace what was emitted here.
        """
        stream, last_batch, newest = self._known()
        if last_batch >= 0:
            self.sink.upsert(windows.finish_windows(self.sums.read().where(self._ends_after(newest))), stream, 2 * last_batch + 1)


def run_spend_report(spark: SparkSession, messages: DataFrame, checkpoint: str, sink: str | UpsertTable | DatabaseTable,
                     on_error: str = "fail", quarantine_path: str | None = None,
                     finish: bool = True) -> UpsertTable | DatabaseTable:
    """Run the report over everything available in ``messages`` (a streaming
    DataFrame of topic messages) and, with ``finish``, emit the open windows too.

    ``sink`` is a folder for a keyed Parquet table, or any target with
    ``upsert(rows, stream, delivery)``, such as a ``DatabaseTable``.
    """
    if isinstance(sink, str):
        sink = UpsertTable(spark, sink, ["account_id", "log_ts"], REPORT_SCHEMA)
    job = SpendReport(spark, f"{checkpoint.rstrip('/')}/windows", sink, on_error, quarantine_path)
    query = messages.writeStream.foreachBatch(job.process_batch) \
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/source") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    if finish:
        job.flush()
    return sink
