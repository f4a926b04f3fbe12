from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "!!! ???", "été 日本語 …", "a b c d e " * 4000]


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, with columns whose names the operators use inside."""

    def build(texts, first_id=0):
        rows = [(i, t, None if i % 5 == 4 else "en", -1, "x", 3) for i, t in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id int, spans string, n_shingles int")

    return build


@pytest.fixture()
def prose():
    """Reproducible sentences of invented words."""

    def build(seed, n_words, sentence=12):
        own = random.Random(seed)
        words = ["".join(own.choices("abcdefghiklmnoprstu", k=own.randint(2, 9))) for _ in range(n_words)]
        return " ".join(w + "." if i % sentence == sentence - 1 else w for i, w in enumerate(words))

    return build
