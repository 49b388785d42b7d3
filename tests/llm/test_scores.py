import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import byte_pairs, language_model, toxicity
from tests.llm.conftest import words


def test_base_scores_are_exact_and_the_model_beats_them(docs, texts):
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*words(t), None] for i, t in texts}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n = sum(counts.values())
    for i, ws in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws))
    held = [r for r in found.values() if not r["learned"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def counted(known):
    """Counts of the runs of one to three tokens that end at each token; None ends and begins a text."""
    counts = [Counter() for _ in range(language_model.ORDER)]
    for text in known:
        tokens = [None, *words(text), None]
        for end in range(1, len(tokens)):
            for size, count in enumerate(counts):
                count[tuple(tokens[max(end - size, 0) : end + 1])] += 1
    return counts


def probability(token, before, counts, model):
    """The definition of an arc's weight, from the longest state down."""
    own = counts[0][token,]
    weight = (own - model.discount if own else model.discount * model.seen) / model.tokens
    for size in range(1, len(counts)):
        state = tuple(before[-size:])
        times = counts[0][None,] if state == (None,) else counts[len(state) - 1][state]
        weight = (counts[size][*state, token] + model.backoff[size - 1] * weight) / (times + model.backoff[size - 1])
    return weight


def weights_of(counts):
    return language_model.learn_weights(np.array([language_model._facts(np.array(list(c.values()))) for c in counts]))


def test_scores_follow_the_definition_of_the_arcs(docs, texts):
    counts = counted(t for i, t in texts if i % 3)
    model = weights_of(counts)
    for row in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        tokens = [None, *words(texts[row["doc_id"] - 1][1]), None]
        logs = [math.log10(probability(tokens[k], tokens[max(k - 2, 0) : k], counts, model)) for k in range(1, len(tokens))]
        assert row["score"] == pytest.approx(sum(logs))


def test_next_token_probabilities_sum_to_one():
    counts = counted(["a b a c", "a b b", "c a", "a b a d"])
    model = weights_of(counts)
    for before in ([None], [None, "a"], ["a", "b"], ["b", "c"], ["z", "a"], ["z", "z"]):
        # z stands for every token never seen
        assert sum(probability(w, before, counts, model) for w in ("a", "b", "c", "d", None, "z")) == pytest.approx(1)


def test_states_that_always_go_on_alike_back_off_less():
    how_many, sums = np.array([0, 0, 0, 100]), np.array([0, 0, 0, 1000])
    few, many = (language_model.new_ways(once, how_many, sums) for once in (50, 500))
    assert few < many == pytest.approx(10)


def test_nothing_learned_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, None), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert [r["score"] for r in language_model.score_texts(rows, F.lit(False)).collect()] == [0.0] * 3
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_joined_pieces_encode_like_whole_texts(texts):
    ranks = byte_pairs.load_ranks()
    whole, halved = byte_pairs.Encoder(ranks, 1 << 30), byte_pairs.Encoder(ranks, 5)
    draw = random.Random(1)
    odd = ["".join(draw.choices("ab Z'sé一 \n\t1 2.,;́　  treIdK🙂", k=draw.randrange(80))) for _ in range(3000)]
    for text in [*odd, *(t or "" for _, t in texts)]:
        ids = whole.encode(text)
        assert halved.encode(text) == ids and halved.decode(ids) == text.encode()


@pytest.mark.parametrize("run", [" ", "\n", "\u3000", "ab", "!?", "7"])
def test_very_long_runs_of_one_kind_are_encoded(run):
    encoder = byte_pairs.Encoder(byte_pairs.load_ranks())
    for text in (run * 5000, f"a{run * 5000}b", f"a {run * 5000}"):
        assert encoder.encode(text) == encoder._codec.encode_ordinary(text)
    text = f"before{run * (1_200_000 // len(run))} after"
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_decoding_returns_every_text(docs, texts, no_docs):
    ranks = byte_pairs.load_ranks()
    back = {r["doc_id"]: bytes(r["bytes"]).decode() for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert back == {i: t or "" for i, t in texts}
    assert byte_pairs.encode(no_docs, ranks).count() == 0


def test_toxicity_on_held_out_texts(spark, texts):
    # Insults in invented prose, made up for the test.
    draw = random.Random(2)
    vocabulary = sorted({w for _, t in texts for w in words(t)})
    rows, labels = [], []
    for i in range(900):
        text = draw.choices(vocabulary, k=draw.randint(5, 300))
        if i % 5 == 0:
            for _ in range(3):
                text.insert(draw.randrange(len(text)), draw.choice(["nitwit", "blockhead", "dumbo", "grotzling", "grotzmann"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, "")]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs, marks, F.col("doc_id") < 700)
    found = {r["doc_id"]: r["score"] for r in toxicity.find_passages(docs, model).collect()}
    right = sum((found[i] >= 0.5) == bool(toxic) for i, toxic in labels[700:])
    assert right >= 190 and found[1000] == found[1001] < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in found.items() if s < 0.5}
    nothing = toxicity.learn(docs, marks.where("toxic = 0"), F.lit(True))
    assert toxicity.find_passages(docs, nothing).where("score >= 0.5").count() == 0


def test_segments_match_the_definition():
    draw = random.Random(5)
    for _ in range(300):
        n = draw.randint(1, 25)
        weights = [draw.choice([0, 0, 0, 1.0, 2.5, 0.3]) for _ in range(n)]
        scores = [w or -toxicity.COST * 8 for w in weights]
        cost, toxicity.COST = toxicity.COST, toxicity.COST * 8
        found = toxicity.segments([i for i, w in enumerate(weights) if w], [w for w in weights if w])
        toxicity.COST = cost

        def split(a, b):
            """The best segment, then the best ones on either side of it."""
            best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if best[0] <= 1e-12:
                return []
            i, j = -best[2], -best[2] - best[1]
            return [*split(a, i), (i, j), *split(j, b)]

        assert sum(scores[i] for a, b, _ in found for i in range(a, b)) == pytest.approx(sum(scores[i] for a, b in split(0, n) for i in range(a, b)))
