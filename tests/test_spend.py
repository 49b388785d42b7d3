import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kiln.sources import batches
from kiln.streaming import transactions, windows
from kiln.streaming.report import MESSAGE_SCHEMA, REPORT_SCHEMA, SpendReport, file_messages, run_spend_report
from kiln.streaming.sink import UpsertTable

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def msgs(spark, rows, start=0):
    data = [(0, start + i, T0 + dt.timedelta(days=3, seconds=start + i), None, p) for i, p in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def report(df):
    return sorted((r["account_id"], r["log_ts"].strftime("%H:%M") if r["log_ts"] else None, r["amount"])
                  for r in df.collect())


def test_payload_rules(spark):
    # made-up payloads for the test, many deliberately malformed
    cases = {"1,10,2024-01-01 10:00:00": True, "-5,,2024-01-01 10:00:00.5": True, '"7","12","2024-01-01 10:00:00"': True,
             "+5,1,2024-01-01 10:00:00": False, " 5,1,2024-01-01 10:00:00": False, "5,1.5,2024-01-01 10:00:00": False,
             "5;1;2024-01-01 10:00:00": False, "5,1": False, "5,1,2,3": False, "": False, "x,1,2024-01-01 10:00:00": False,
             "5,1,2024-02-30 10:00:00": False, "5,1,2024-01-01 10:00:00.1234": False,
             "99999999999999999999,1,2024-01-01 10:00:00": False}
    df = msgs(spark, list(cases))
    valid = {r["payload"] for r in transactions.classify_messages(df).filter(F.col("p.valid")).collect()}
    assert valid == {p for p, ok in cases.items() if ok}
    t = transactions.valid_transactions(df).collect()
    assert sorted(r["transaction_time"].microsecond for r in t) == [0, 0, 500000]
    assert transactions.parse_errors(df).count() + len(t) == len(cases)


def test_sliding_average_examples(spark):
    rows = ["1,10,2024-01-01 10:00:00", "1,15,2024-01-01 10:59:59.999", "1,20,2024-01-01 11:00:00",
            "2,-3,2024-01-01 10:00:00", "2,-4,2024-01-01 10:10:00", "3,,2024-01-01 10:00:00"]
    got = report(windows.sliding_avg(transactions.valid_transactions(msgs(spark, rows))))
    want = [(1, "06:00", 12)] + [(1, f"{h:02d}:00", 15) for h in range(7, 11)] + [(1, "11:00", 20)]
    want += [(2, f"{h:02d}:00", -3) for h in range(6, 11)] + [(3, f"{h:02d}:00", None) for h in range(6, 11)]
    assert got == sorted(want)
    hourly = sorted(tuple(r) for r in windows.hourly_totals(transactions.valid_transactions(msgs(spark, rows)))
                    .select("account_id", "n_txn", "total_amount").collect())
    assert (3, 1, None) in hourly and (1, 2, 25) in hourly


def test_watermark_counts_and_late_rows_in_a_stream(spark, tmp_dir):
    runs = [["1,10,2024-01-01 10:00:00", "1,15,2024-01-01 10:59:59"], ["2,1,2024-01-01 12:00:05"],
            ["1,101,2024-01-01 10:30:00"], ["1,999,2024-01-01 01:00:00"]]
    landing, ckpt, sink = (os.path.join(tmp_dir, n) for n in ("landing", "ckpt", "sink"))
    emitted, offset = [], 0
    for i, run in enumerate(runs):
        msgs(spark, run, start=offset).coalesce(1).write.parquet(os.path.join(landing, f"run{i}"))
        offset += len(run)
        table = run_spend_report(spark, file_messages(spark, landing + "/*"), ckpt, sink, finish=False)
        emitted.append(report(table.read()))
    assert emitted[0] == [] and emitted[1] == [(1, "06:00", 12), (1, "07:00", 12)]
    assert emitted[2] == emitted[1] and emitted[3] == emitted[1]
    final = run_spend_report(spark, file_messages(spark, landing + "/*"), ckpt, sink, finish=True)
    assert report(final.read()) == sorted(emitted[1] + [(1, f"{h:02d}:00", 42) for h in (8, 9, 10)] +
                                          [(2, f"{h:02d}:00", 1) for h in range(8, 13)])
    all_msgs = transactions.valid_transactions(msgs(spark, [p for r in runs for p in r]))
    counted = {r["msg_offset"]: r["windows_counted"]
               for r in windows.windows_counted(windows.with_watermark_before(all_msgs)).collect()}
    assert counted == {0: 5, 1: 5, 2: 5, 3: 3, 4: 0}


def test_stream_equals_batch_and_restart_is_safe(spark, tmp_dir):
    rows = [f"{a},{(a * 37 + i) % 100 - 20},2024-01-01 {(i * 7) % 24:02d}:{i % 60:02d}:00" for i in range(120)
            for a in (1, 2)]
    all_msgs = msgs(spark, rows)
    batch = windows.finish_windows(windows.window_partials(
        windows.counted_windows(windows.with_watermark_before(transactions.valid_transactions(all_msgs)))))
    landing, ckpt, sink = (os.path.join(tmp_dir, n) for n in ("landing", "ckpt", "sink"))
    for i in range(4):
        msgs(spark, rows[i * 60:(i + 1) * 60], start=i * 60).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        if i == 1:
            run_spend_report(spark, file_messages(spark, landing + "/*"), ckpt, sink, on_error="quarantine", finish=False)
    out = run_spend_report(spark, file_messages(spark, landing + "/*"), ckpt, sink, on_error="quarantine")
    assert report(out.read()) == report(batch)


def test_malformed_message_fails_unless_quarantined(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    msgs(spark, ["1,1,2024-01-01 10:00:00", "bad"]).write.parquet(landing + "/a")
    with pytest.raises(Exception):
        run_spend_report(spark, file_messages(spark, landing + "/*"), os.path.join(tmp_dir, "c1"),
                         os.path.join(tmp_dir, "s1"))
    q = os.path.join(tmp_dir, "q")
    out = run_spend_report(spark, file_messages(spark, landing + "/*"), os.path.join(tmp_dir, "c2"),
                           os.path.join(tmp_dir, "s2"), on_error="quarantine", quarantine_path=q)
    assert out.read().count() == 5 and spark.read.parquet(q).count() == 1


@pytest.mark.parametrize("on_error", ["fail", "quarantine"])
def test_a_batch_is_parsed_once(spark, tmp_dir, monkeypatch, on_error):
    parsed, classify = [], transactions.classify_messages
    monkeypatch.setattr(transactions, "classify_messages", lambda messages: parsed.append(1) or classify(messages))
    rows = ["1,1,2024-01-01 10:00:00"] + ["bad"] * (on_error == "quarantine")
    sink = UpsertTable(spark, f"{tmp_dir}/sink", ["account_id", "log_ts"], REPORT_SCHEMA)
    job = SpendReport(spark, f"{tmp_dir}/state", sink, on_error, f"{tmp_dir}/bad")
    job.process_batch(msgs(spark, rows), 0)
    job.flush()
    assert len(parsed) == 1 and sink.read().count() == 5
    if on_error == "quarantine":
        assert [r["payload"] for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == ["bad"]


def test_upsert_sink_replays_change_nothing(spark, tmp_dir):
    sink = UpsertTable(spark, os.path.join(tmp_dir, "t"), ["account_id", "log_ts"], REPORT_SCHEMA)
    b1 = spark.createDataFrame([(1, T0, 5), (2, T0, 6)], REPORT_SCHEMA)
    b2 = spark.createDataFrame([(1, T0, 7)], REPORT_SCHEMA)
    for _ in range(2):
        for batch_id, b in ((1, b1), (2, b2)):
            sink.upsert(b, delivery=batch_id)
            sink.upsert(b, delivery=batch_id)
    assert sorted((r["account_id"], r["amount"]) for r in sink.read().collect()) == [(1, 7), (2, 6)]
    plain = UpsertTable(spark, os.path.join(tmp_dir, "p"), ["account_id", "log_ts"], REPORT_SCHEMA)
    for _ in range(2):
        for b in (b1, b1, b2, b2):
            plain.upsert(b)
    assert sorted((r["account_id"], r["amount"]) for r in plain.read().collect()) == [(1, 7), (2, 6)]


def test_two_jobs_share_a_sink(spark, tmp_dir):
    sink = os.path.join(tmp_dir, "sink")
    for job, payloads in (("a", ["1,10,2024-01-01 10:00:00", "3,30,2024-01-02 10:00:00"]), ("b", ["2,20,2024-01-01 10:00:00"])):
        msgs(spark, payloads).coalesce(1).write.parquet(os.path.join(tmp_dir, job, "run"))
    for _ in range(2):  # the second time repeats what is there
        for job in ("a", "b"):
            table = run_spend_report(spark, file_messages(spark, f"{tmp_dir}/{job}/*"), f"{tmp_dir}/checkpoint-{job}", sink)
    assert {r[0] for r in report(table.read())} == {1, 2, 3} and table.read().count() == 15


def test_waiting_batches_arrive_in_order_from_one_job(spark, tmp_dir, monkeypatch):
    sink = UpsertTable(spark, os.path.join(tmp_dir, "t"), ["account_id", "log_ts"], REPORT_SCHEMA)
    sink.upsert(spark.createDataFrame([(1, T0, -1), (200, T0, -2)], REPORT_SCHEMA))
    written, write = [], sink.table._write
    monkeypatch.setattr(sink.table, "_write", lambda *a: written.append(a[2:4]) or write(*a))
    waiting = spark.createDataFrame([(k % 7, T0, k, 2 * k) for k in range(299, -1, -1)], f"{REPORT_SCHEMA}, queue long")
    assert sink.upsert_waiting(waiting, "queue") == 300
    assert written == [(257, 272), (273, 288), (1, 256)]  # merged runs only
    assert {r["account_id"]: r["amount"] for r in sink.read().collect()} == {k % 7: k for k in range(293, 300)} | {200: -2}
    sink.upsert(spark.createDataFrame([(1, T0, 5)], REPORT_SCHEMA))
    assert sink.upsert_waiting(waiting.limit(0), "queue") == 0
    assert {r["account_id"]: r["amount"] for r in sink.read().collect()}[1] == 5


def test_many_batches_are_merged(spark, tmp_dir):
    sink = UpsertTable(spark, os.path.join(tmp_dir, "t"), ["account_id", "log_ts"], REPORT_SCHEMA)
    for k in range(17):
        sink.upsert(spark.createDataFrame([(k % 5, T0, k), (100 + k, T0, None)], REPORT_SCHEMA), delivery=k)
        assert not sink.upsert(spark.createDataFrame([(k % 5, T0, -1)], REPORT_SCHEMA), delivery=k // 2)
    assert len(batches.current(sink.table.batches("main"))) == 2
    rows = {r["account_id"]: r["amount"] for r in sink.read().collect()}
    assert rows == {k % 5: k for k in range(12, 17)} | {100 + k: None for k in range(17)}
