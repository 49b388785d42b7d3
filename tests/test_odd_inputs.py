"""Inputs with unusual names, values and interruptions."""

import os

import pytest
from pyspark.sql import functions as F
from kiln.sources import delimited, fs
from kiln.sources.marker_text import read_marker_lines
from kiln.streaming import transactions
from kiln.streaming.report import run_spend_report

PARTITIONS = ["New York", "a:b", "50%", "é", "1+1"]


def read_rows(spark, table):
    return sorted((r["n"], r["city"]) for r in spark.read.parquet(table.location).select("n", "city").collect())


# Bodies broken on purpose.
BROKEN = ['[{"name":"a"}]], "body":[[{"name":"b"}]', '[{"name":"a"}, 5]', '[{"name":"a"}, null]', '[{"name":"a","info":{"x":01}}]', '[{"name":"a"}] trailing', '[{"name":"a"}][{"name":"b"}]', "[{'name':'a'}]", '["{\\"name\\":1}"]', '[{"name":"a"}', '[{"name":"a"}], "b":1', '[{"name":"a"}]] [', '{"name":"a"}', ""]


def test_directory_keeps_spaces_empty_text_and_null(spark, tmp_dir):
    rows = [(" 7 ", 1), ("", 2), (None, 3), ("\\", 4)]
    delimited.overwrite_directory(spark.createDataFrame(rows, "phone string, n int"), f"{tmp_dir}/out", "csv", sep="\t")
    back = delimited.read_directory(spark, f"{tmp_dir}/out", "phone string, n int", "csv", sep="\t").orderBy("n").collect()
    assert [tuple(r) for r in back] == rows


def test_text_files_keep_their_names(spark, tmp_dir):
    for name in ("my file.txt", "1+1 50%.txt"):
        with open(os.path.join(tmp_dir, name), "w") as out:
            out.write("line\n")
    assert {r["path"] for r in read_marker_lines(spark, tmp_dir).collect()} == {"my file.txt", "1+1 50%.txt"}


def messages(spark, path, rows):
    spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_ts string, msg_key string, payload string").withColumn(
        "broker_ts", F.to_timestamp("broker_ts")).coalesce(1).write.mode("append").parquet(path)


def test_long_quoted_fields_are_set_aside(spark):
    payloads = ['"' + "x" * 20_000 + '",1,2026-03-02 10:00:00', '"' + '""' * 20_000 + '",1,2026-03-02 10:00:00', '"5","6","2026-03-02 10:00:00"']
    rows = spark.createDataFrame([(0, k, p) for k, p in enumerate(payloads)], "topic_partition int, msg_offset long, payload string")
    assert {r["msg_offset"] for r in transactions.parse_errors(rows).collect()} == {0, 1}


def test_a_second_run_adds_to_open_windows(spark, tmp_dir):
    class Target:
        rows = {}

        def upsert(self, rows, stream, delivery):
            self.rows |= {(r["account_id"], r["log_ts"]): r["amount"] for r in rows.collect()}

    target, source = Target(), f"{tmp_dir}/in"
    for number, amount in enumerate((10, 30)):
        time = f"2026-03-02 10:0{number}:00"
        messages(spark, source, [(0, 2 * number, time, None, f"1,{amount},{time}"), (0, 2 * number + 1, time, None, "broken")])
        stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
        run_spend_report(spark, stream, f"{tmp_dir}/checkpoint", target, on_error="quarantine", quarantine_path=f"{tmp_dir}/bad")
    assert set(target.rows.values()) == {20} and len(target.rows) == 5
    assert spark.read.parquet(f"{tmp_dir}/bad").count() == 2
