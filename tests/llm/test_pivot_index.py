import numpy as np
from pyspark.sql import functions as F

from kiln.llm import pivot_index


def brute_force(rows, asks, k):
    """{query: [(id, score), ...]} over rows of (id, whole vector)."""
    found = {}
    for query, q in rows:
        if asks(query):
            scores = [(-sum(int(a) * int(b) for a, b in zip(q, x)), i) for i, x in rows if i != query and len(x) == len(q)]
            found[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def answers(found):
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_products_match_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 12)) * 5
    vectors = [list(map(float, centres[k % 6] + draw.normal(size=12))) for k in range(900)] + [[1.5] * 12] * 400
    vectors += [[float(x) for x in draw.integers(-2, 3, 3)] for _ in range(60)] + [[3e7, -1e7], [1e7, 2e7], [-1.0, 1e7], [0.0, 0.0]]
    odd = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1e30] * 12]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + rows[:30]] + [(None, [1.0] * 12, 1, "x")], "vec_id long, embedding array<double>, dims int, query string").repartition(5)
    got = answers(pivot_index.largest_products(table, F.col("vec_id") % 20 == 0, scale=64))
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in enumerate(vectors)]
    assert got == brute_force(whole, lambda i: i % 20 == 0, 20)


def test_rings_out_of_reach_are_skipped():
    pivots = np.array([[0.0, 0.0], [100.0, 0.0]])
    queries = np.array([[100, 1]])
    away = pivot_index.distances(queries.astype(float), pivots)
    near, far = pivot_index.bounds(queries, away, np.array([1, 0]), np.array([0.0, 1.0]), np.array([2.0, 5.0]), np.array([10400, 25]))[0]
    assert near > 10000 and far < 600


def test_tables_without_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<float>")
    assert pivot_index.largest_products(table, F.lit(True)).count() == 0
    assert pivot_index.largest_products(table.where("false"), F.lit(True)).count() == 0
