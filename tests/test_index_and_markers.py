import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.functions.markers import insert_markers, strip_markers
from kiln.sources.marker_text import read_marker_lines, read_marker_records, write_marker_text


def corpus(spark, docs):
    return spark.createDataFrame(docs, "path string, content string")


def postings(df):
    return {r["word"]: [(p["doc_id"], p["tf"]) for p in r["postings"]] for r in df.collect()}


STRIP_CASES = [("a b geek c", "a b c"), ("geek a", "geek a"), ("a gek", "a gek"), ("a geeks b", "as b"),
               ("a ge geekek", "a geek"), ("é ü geek ñ", "é ü ñ"), ("x g" + "e" * 256 + "k", "x"),
               ("x g" + "e" * 257 + "k", "x g" + "e" * 257 + "k"), ("a GEEK b", "a GEEK b")]


def test_strip_examples(spark):
    df = spark.createDataFrame(STRIP_CASES, "src string, want string")
    for r in df.select(strip_markers(F.col("src")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_insert_examples_and_run_lengths(spark):
    long_line = " ".join(f"w{i}" for i in range(600))
    df = spark.createDataFrame([(0, "a"), (1, "a b"), (2, "a b c"), (3, "a b c d"), (4, long_line)], "k long, v string")
    got = {r["k"]: r["m"] for r in df.select("k", insert_markers(F.col("v"), 1, F.col("k")).alias("m")).collect()}
    assert got[0] == "a" and got[1] == "a b geek" and got[2] == "a b geek c"
    assert got[3] in ("a b geek c d geek", "a b c geeek d")
    runs = [len(t) - 2 for t in got[4].split(" ") if t.startswith("g") and t.endswith("k") and set(t[1:-1]) == {"e"}]
    assert all(2 <= k <= 255 for k in runs) and sum(runs) >= 599


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab éü\t", max_size=12), min_size=1, max_size=6))
def test_insert_then_strip_round_trips(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "k long, v string")
    out = df.select("v", strip_markers(insert_markers(F.col("v"), 42, F.col("k"))).alias("back")).collect()
    for r in out:
        if " ge" not in r["v"]:
            assert r["back"] == r["v"]


def test_same_seed_same_bytes(spark):
    df = spark.createDataFrame([(i, " ".join(["w"] * (i + 3))) for i in range(50)], "k long, v string")
    a = df.select(insert_markers(F.col("v"), 9, F.col("k"))).collect()
    b = df.repartition(5).orderBy("k").select(insert_markers(F.col("v"), 9, F.col("k"))).collect()
    assert a == b


def test_marker_files_round_trip_compressed(spark, tmp_dir):
    rows = [(1, 0, "héllo wörld and more words"), (1, 1, ""), (2, 0, "single"), (2, 1, "a\u0001b c d e")]
    df = spark.createDataFrame(rows, "doc_id long, line_no long, line string")
    out = os.path.join(tmp_dir, "m")
    write_marker_text(df, out, ["doc_id", "line_no", "line"], 3, ["doc_id", "line_no"], compression="gzip")
    assert any(f.endswith(".gz") for f in os.listdir(out))
    back = read_marker_records(spark, out, "doc_id bigint, line_no bigint, value string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_marker_reader_keeps_line_numbers_across_splits(spark, tmp_dir):
    root = os.path.join(tmp_dir, "files")
    os.makedirs(os.path.join(root, "p"))
    lines = [f"line {i} geek tail" for i in range(20000)]
    with open(os.path.join(root, "p", "big.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_marker_lines(spark, root)
        assert got.rdd.getNumPartitions() > 1
        rows = {(r["path"], r["line_no"]): r["value"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert rows[("p/big.txt", 12345)] == "line 12345 tail"
