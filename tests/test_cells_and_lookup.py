import json
import os
import random

import pytest
from hypothesis import strategies as st
from kiln.operators.lookup import DuplicateKeyError, lookup_misses, lookup_names

# made-up student records for the test
RECORDS = [{"name": "Bo", "info": {"student_id": "X02", "class": "2"}, "score": {"understanding": "90", "programming": "70"}},
           {"name": "Al", "info": {"student_id": "001", "class": "1"}, "score": {"understanding": "65", "programming": "88"}}]
MUT_SCHEMA = ("mutation_id long, batch_id long, row_key string, family string, qualifier string, value string, "
              "version long, kind string")


def cell_set(df):
    return sorted((r["row_key"], r["family"], r["qualifier"], r["value"]) for r in df.collect())


def sequential_apply(start, mutations):
    """Brute force: apply batches one by one, exactly as the rules state them."""
    state = {(r[0], r[1], r[2]): (r[3], 0) for r in start}
    seen, valid = set(), []
    for m in mutations:
        if m[0] in seen:
            continue
        seen.add(m[0])
        _, batch, row, fam, qual, val, ver, kind = m
        if row is None or (kind == "put" and (fam not in ("info", "score") or qual is None or val is None)):
            continue
        valid.append(m)
    for batch in sorted({m[1] for m in valid}):
        ms = [m for m in valid if m[1] == batch]
        for m in ms:
            if m[7] == "delete_row":
                state = {k: v for k, v in state.items() if k[0] != m[2]}
        best = {}
        for m in ms:
            if m[7] == "put":
                key = (m[2], m[3], m[4])
                if key not in best or (m[6], m[5]) > (best[key][1], best[key][0]):
                    best[key] = (m[5], m[6])
        for key, (val, ver) in best.items():
            if key not in state or ver >= state[key][1]:
                state[key] = (val, ver)
    return sorted((k[0], k[1], k[2], v[0], v[1]) for k, v in state.items())


mutation = st.tuples(st.integers(0, 3), st.sampled_from(["r1", "r2", None]), st.sampled_from(["info", "score", "Info"]),
                     st.sampled_from(["q1", "q2", None]), st.sampled_from(["a", "b", "", None]), st.integers(0, 3),
                     st.sampled_from(["put", "put", "delete_row"]))


def test_lookup_example_and_duplicates(spark):
    dim = spark.createDataFrame([(1, "心")], "student_id long, name string")
    req = spark.createDataFrame([(10, 1), (11, 2), (12, 1), (13, None)], "lookup_id long, student_id long")
    got = sorted((r["lookup_id"], r["name"]) for r in lookup_names(req, dim).collect())
    assert got == [(10, "心"), (11, None), (12, "心"), (13, None)]
    assert [tuple(r) for r in lookup_misses(req, dim).collect()] == [(2, 1)]
    with pytest.raises(DuplicateKeyError):
        lookup_names(req, dim.unionByName(dim)).collect()


def test_lookup_with_hot_key_keeps_every_request(spark):
    ids = [7] * 300 + [random.Random(1).randint(0, 50) for _ in range(300)]
    req = spark.createDataFrame(list(enumerate(ids)), "lookup_id long, student_id long")
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(0, 60, 2)], "student_id long, name string")
    assert lookup_names(req, dim).count() == 600
