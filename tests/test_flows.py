import os

import pytest

from kiln.operators import flows
from kiln.plans.traffic import merge_log_files, read_merged_totals, read_report, run_flow_report
from kiln.sources.delimited import read_log_files


def log_line(phone, up, down, n_fields=11, field4="host"):
    fields = ["1700000000000", phone, "dev", "10.0.0.1", field4, "cat", "1", "1", up, down, "200"]
    return "\t".join((fields + ["x"] * 5)[:n_fields])


def lines_df(spark, lines, file_name="f1"):
    return spark.createDataFrame([(file_name, i * 100, s) for i, s in enumerate(lines)],
                                 "file_name string, byte_offset long, line string")


def test_totals_example(spark):
    lines = [log_line("9", "10", "20"), log_line("10", "1", "2"), log_line("9", "5", "0"), log_line("007", "0", "0")]
    got = flows.sort_by_key(flows.flow_totals(lines_df(spark, lines))).collect()
    assert [tuple(r) for r in got] == [(1, "007", 0, 0, 0), (2, "10", 1, 2, 3), (3, "9", 15, 20, 35)]


def test_bad_lines_and_reasons(spark):
    # made-up log lines for the test, most deliberately malformed
    lines = [log_line("1", "1", "1", n_fields=9), "", log_line("1", "1.5", "1"), log_line("1", " 12", "1"),
             log_line("1", "", "1"), log_line("1", "1", "-"), log_line("1", "１２", "1"),
             log_line("1", "99999999999999999999", "1"), log_line("2", "+3", "-4"), log_line("3", "1", "1", field4="")]
    df = lines_df(spark, lines)
    bad = {r["byte_offset"]: r["reason"] for r in flows.flow_bad_lines(df).collect()}
    assert bad == {0: "too_few_fields", 100: "too_few_fields", 200: "bad_up", 300: "bad_up", 400: "bad_up",
                   500: "bad_down", 600: "bad_up", 700: "bad_up"}
    good = {r["phone"]: (r["up_flow"], r["down_flow"], r["sum_flow"]) for r in flows.flow_totals(df).collect()}
    assert good == {"2": (3, -4, -1), "3": (1, 1, 2)}


def test_repeated_rows_count_once_but_equal_lines_at_other_offsets_count(spark):
    line = log_line("5", "1", "2")
    df = spark.createDataFrame([("f", 0, line), ("f", 0, line), ("f", 50, line)],
                               "file_name string, byte_offset long, line string")
    assert flows.flow_totals(df).collect()[0]["sum_flow"] == 6


def test_report_job_writes_one_sorted_file_and_refuses_existing_output(spark, tmp_dir):
    lines = [log_line("9", "10", "20"), log_line("10", "1", "2"), "", log_line("007", "0", "0")]
    out = os.path.join(tmp_dir, "report")
    run_flow_report(spark, lines_df(spark, lines), out, mode="drop")
    data_files = [f for f in os.listdir(out) if not f.startswith((".", "_"))]
    assert len(data_files) == 1
    assert [r["line"] for r in read_report(spark, out).orderBy("line_no").collect()] == \
        ["007\t0\t0\t0", "10\t1\t2\t3", "9\t10\t20\t30"]
    with pytest.raises(FileExistsError):
        run_flow_report(spark, lines_df(spark, lines), out, mode="drop")


def test_fail_mode_stops_and_writes_nothing(spark, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    with pytest.raises(Exception):
        run_flow_report(spark, lines_df(spark, [log_line("1", "x", "1")]), out, mode="fail")
    assert not os.path.exists(out)


def test_log_files_reader_numbers_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "a.log")
    with open(path, "w") as f:
        f.write(log_line("1", "1", "1") + "\n" + log_line("1", "2", "2") + "\n")
    lines = read_log_files(spark, [path, path])
    assert sorted(r["line_no"] for r in lines.collect()) == [0, 1]
    totals = flows.flow_totals(lines, line_id=("file_name", "line_no")).collect()
    assert totals[0]["sum_flow"] == 6


def test_merge_is_additive_and_idempotent(spark, tmp_dir):
    a = lines_df(spark, [log_line("1", "1", "1"), log_line("2", "5", "5")], "a")
    b = lines_df(spark, [log_line("1", "2", "2")], "b")
    store = os.path.join(tmp_dir, "store")
    merge_log_files(spark, store, a)
    merge_log_files(spark, store, b)
    merge_log_files(spark, store, b.unionByName(a))
    got = {r["phone"]: r["sum_flow"] for r in read_merged_totals(spark, store).collect()}
    assert got == {"1": 6, "2": 10}


def test_approximations_within_bounds(spark):
    lines = [log_line(str(i % 500), str(i), "0") for i in range(3000)]
    df = lines_df(spark, lines)
    est = flows.approx_distinct_phones(df).first()["distinct_phones"]
    assert abs(est - 500) <= 25
    totals = flows.flow_totals(df)
    vals = sorted(r["sum_flow"] for r in totals.collect())
    p = flows.approx_flow_percentiles(totals).first()
    for q, v in ((0.5, p["p50"]), (0.9, p["p90"]), (0.99, p["p99"])):
        exact_rank = -(-int(q * len(vals) * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(vals) + 1
