import numpy as np
from pyspark.sql import functions as F

from kiln.llm import benchmark_leaks, licenses, neighbours, secrets
from tests.llm.conftest import words


def test_leaks_match_a_search_with_all_items(spark, docs, texts):
    parts = [(i, words(t)) for i, t in texts if len(words(t)) > 60]
    items = [(k, " ".join(w[10 : 10 + 15 + 3 * k]) + ".") for k, (_, w) in enumerate(parts[:12])]
    items += [(90, "never seen before in any text at all"), (91, None), (92, ""), (93, "one"), (93, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert sorted(map(tuple, benchmark_leaks.short_items(benchmark).collect())) == [(91, 0), (92, 0), (93, 1), (93, 1)]
    expected = set()
    for i, text in texts:
        there = words(text)
        for item, wanted in items:
            wanted = words(wanted)
            runs = lambda w: [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
            if len(wanted) >= 8 and sum(g in set(runs(there)) for g in runs(wanted)) >= 0.8 * len(runs(wanted)):
                expected.add((i, item))
    assert found == expected and len(found) >= 12


def test_short_items_are_found_in_quotation_marks_and_brackets(spark):
    item = "Which river flows through the old town of Prague"
    texts = [f'They asked "{item}?" and left.', f"See ({item}), below", f"so \u201c{item}\u201d \u2014 he said", f"\u00ab{item}\u00bb", "Which river flows through another town"]
    benchmark = spark.createDataFrame([(1, item), (2, f"[{item}!]"), (3, "...")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["overlap"]) for r in found) == [(k, i, 1.0) for k in range(4) for i in (1, 2)]
    assert benchmark_leaks.answer_start('He asked "why?" Because - of rain.') == 3


def test_questions_leak_without_their_answers_and_short_items_prove_nothing(spark):
    question = "Which river flows through the old town of Prague and under its bridges?"
    answer = "It is the Vltava, which joins the Elbe at the town of Melnik further north."
    benchmark = spark.createDataFrame([(1, f"{question} {answer}"), (2, f"{question} Vltava."), (3, "the"), (4, "Who? Nobody knows who it was.")], "item_id long, text string")
    texts = [f"quiz: {question} {answer}", f"quiz: {question} I can't say", f"so: {answer}", "the river and the town, nobody knows who it was", "Which river flows through the town?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["question_overlap"], r["answer_overlap"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): (1.0, 1.0), (1, 1): (1.0, 0.0), (0, 2): (1.0, 0.0), (1, 2): (1.0, 0.0)}
    assert [r["doc_id"] for r in benchmark_leaks.drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    assert {r["item_id"] for r in benchmark_leaks.short_items(benchmark).collect()} == {3, 4}


def test_clean_rows_stay_whole(spark, docs, texts):
    item = " ".join(words(texts[0][1])[:30])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = benchmark_leaks.drop_leaks(docs, benchmark)
    leaked = {r["doc_id"] for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert kept.columns == docs.columns and leaked
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in texts} - leaked
    assert benchmark_leaks.drop_leaks(docs, benchmark.where("false")).count() == len(texts)


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [list(map(float, draw.normal(size=24))) for _ in range(700)] + [[1.0] * 24] * 150
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows = list(enumerate(vectors))
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), F.col("vec_id") % 50 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    table = np.array(vectors[:850])
    norms = np.linalg.norm(table, axis=1)
    for query in range(0, 850, 50):
        cosine = np.round(table @ table[query] / norms / norms[query], 12)
        best = [i for i in np.lexsort((np.arange(850), -cosine)) if i != query][:5]
        assert [i for i, _ in got[query]] == best
        np.testing.assert_allclose([s for _, s in got[query]], cosine[best], atol=1e-11)
    assert set(got) == set(range(0, 850, 50))


def test_license_notices_and_phrases(spark):
    mit = next(text for label, text in licenses.NOTICES if text.startswith("Permission is hereby granted, free"))
    rows = [(1, "x y " + mit.replace("obtaining", "getting")), (2, "The APACHE License; apache\nlicense"), (3, "cc"), (4, "by the way"), (5, None), (6, "gnu general public licenses")]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [n["label"] for n in found[1]["notices"]] == ["mit"] and not found[1]["phrases"]
    assert found[1]["notices"][0]["first_word"] == 2
    assert [(p["word"], p["label"]) for p in found[2]["phrases"]] == [(1, "apache"), (3, "apache")]
    assert all(not found[k]["phrases"] and not found[k]["notices"] for k in (3, 4, 5, 6))


def test_patterns_and_tagged_secrets(spark):
    # All credentials here are made up for the test.
    key = lambda k: f"{k * 7919:08x}{k * 104729:012x}ab12cd34ef56ab78cd90"
    known = [(k, f'some words token = "{key(k)}" and more words {k} of 2024-01-{k % 28 + 1:02d} in build 1234567{k}') for k in range(1, 120)]
    weights = secrets.learn(spark.createDataFrame(known, "doc_id long, text string"))
    new = 'é words auth_key = "' + key(500).upper() + '" then words'
    rows = [(1, new), (2, known[3][1]), (3, "plain words 2024-01-05 only"), (4, None), (5, "password: token: abcdefgh12")]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()}
    assert found[1] == [("tagged", 20, 20 + len(key(500)))]
    assert [s[0] for s in found[2]] == ["assign", "hex"]
    assert found[3] == found[4] == []
    assert found[5] == [("tagged", 17, 27)]  # the pattern takes "token" for the value and drops it
    assert secrets.learn(spark.createDataFrame([(1, "nothing")], "doc_id long, text string")) == {}


def test_secrets_of_letters_only_are_tagged(spark):
    # All credentials here are made up for the test.
    key = lambda k: f"{k * 7919:08x}{k * 104729:012x}ab12cd34ef56ab78cd90"
    known = [(k, f'some words token = "{key(k)}" and more words {k} of 2024-01-{k % 28 + 1:02d} in build 1234567{k}') for k in range(1, 120)]
    weights = secrets.learn(spark.createDataFrame(known, "doc_id long, text string"))
    tagged = lambda text: [text[a:b] for a, k, b in secrets.secret_spans(text, weights) if secrets.KINDS[k] == "tagged"]
    assert tagged("log in with pwd: CorrectHorseBattery and go on") == ["CorrectHorseBattery"]
    assert tagged("pwd=CorrectHorseBattery") == ["CorrectHorseBattery"]
    assert tagged("Authorization: Bearer kJhGfDsAqWeRtYuIoP") == ["kJhGfDsAqWeRtYuIoP"]
    for text in ("the key ingredients are butter and flour", "written in JavaScript by hand", "colour: turquoise with stripes", "public access restrictions apply"):
        assert tagged(text) == []
