import random
import re

import pytest

SPACED = re.compile(r"[^\x20\x09-\x0d]+")
LOWER = {65 + k: 97 + k for k in range(26)}


def words(text):
    return SPACED.findall((text or "").translate(LOWER))


def made_up_texts():
    """Invented texts: prose, exact and near copies, shared passages, and odd cases."""
    draw = random.Random(7)
    syllables = ["ba", "ké", "mo", "tir", "su", "lan", "ße", "wo", "Re", "in"]
    vocabulary = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    lines = lambda n: "\n".join(prose(draw.randint(3, 25)) for _ in range(n))
    texts = [lines(draw.randint(1, 12)) for _ in range(60)]
    passage = lines(6)
    texts += [f"{lines(2)}\n{passage}\n{lines(1)}" for _ in range(12)]
    texts += texts[:8] + [texts[3]] * 20
    for _ in range(40):
        edited = texts[5].split(" ")
        for _ in range(draw.randint(1, 6)):
            edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += [None, "", " \n\t ", "one", "one", "two words", "\n\n\n", "a" * 500, prose(9000), "ab " * 3000]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those the operators use inside."""
    rows = [(i, t, "x", 1, [1]) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_words int, ids array<int>").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
