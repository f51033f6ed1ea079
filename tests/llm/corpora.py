"""Small corpora for the text operators; all their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, size int, key string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts with copies, edits, shared passages, odd white space and nulls; extra columns have clashing names."""
    rng = random.Random(7)
    vocabulary = [a + b for a in "ba ne tiko ru saé ÉL mo".split() for b in "n la rix . ß tu, mi".split()]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    passage = " ".join(sentence(12) for _ in range(6))
    texts = [None, "", " \t\n ", "one", "One", "one two three", "one two three", "x" * 5000]
    for _ in range(25):
        base = [sentence(rng.randint(3, 40)) for _ in range(rng.randint(1, 8))]
        texts.append("\n".join(base))
        for _ in range(rng.randint(0, 3)):
            words = " \n ".join(base).split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [f"{sentence(30)} {passage} {sentence(25)}", f"{sentence(9)}\n{passage} {sentence(40)}"]
    rows = [(i * 3 + 1, t, "s", None, 1, "k") for i, t in enumerate(texts)]
    rows += [(None, texts[10], None, "a", None, None), rows[9]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
