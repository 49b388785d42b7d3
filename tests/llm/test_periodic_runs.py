import hashlib
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from kiln.llm import periodic_runs
from tests.llm.conftest import SPACED


def brute_force(words, least=24, times=3):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, times * q):
                found.setdefault((start, i + q - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4), st.integers(2, 8), st.integers(2, 4))
def test_runs_match_brute_force(texts, least, times):
    words = np.array([w for t in texts for w in t], np.int64)
    if not len(words):
        return
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    expected, before = [], 0
    for t in texts:
        expected += [(before + s, n, q) for s, n, q in brute_force(t, least, times)]
        before += len(t)
    assert [tuple(r) for r in periodic_runs.runs(words, text, least, times).tolist()] == expected


def looping_texts():
    """Made-up texts with loops of many lengths, one inside another and next to each other."""
    draw = random.Random(5)
    word = lambda: draw.choice(["a", "é", "the", "of", "x.", "ßß"])
    texts = []
    for _ in range(80):
        text = [word() for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            loop = [word() for _ in range(draw.randint(1, 12))] * draw.randint(2, 9)
            at = draw.randint(0, len(text))
            text[at:at] = loop[: draw.randint(1, len(loop))]
        texts.append(draw.choice([" ", "\n", " \t "]).join(text) + draw.choice(["", " ", "\n"]))
    inner = ("a b " * 14 + "c ") * 5
    return texts + [None, "", " \n ", "one", "a " * 5000, inner * 3, "no loop here"]


def test_report_matches_brute_force(spark):
    texts = looping_texts() + looping_texts()[:5]
    docs = spark.createDataFrame([(k, t, "x", [1]) for k, t in enumerate(texts)] + [(None, "a " * 30, "y", None)], "doc_id long, text string, runs string, period array<int>").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None]["n_runs"] == 1
    some = 0
    for k, text in enumerate(texts):
        words = SPACED.findall(text or "")
        runs = brute_force(words)
        some += bool(runs)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        row = got[k]
        assert row["n_runs"] == len(runs) and row["n_words"] == len(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()
    assert some > 20


def test_repeated_texts_and_empty_tables(spark, docs, no_docs):
    left = periodic_runs.collapse_runs(docs)
    assert left.count() == docs.count() and left.columns == ["doc_id", "n_words", "runs", "text"]
    assert periodic_runs.run_report(no_docs).count() == 0
