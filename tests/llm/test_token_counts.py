"""Token counts against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ratehop.llm.token_counts import MODEL, TokenCounter, token_counts


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_parts_add_up_to_the_whole_text(model_path):
    own = random.Random(4)
    alphabets = ["ab  ", "the ▁", "x\n\t\r ", "漢字の", "éﬁ\U0001f600 a</s>", "abcdefghijklmnopqrstuvwxyz", "  \x00."]
    texts = ["".join(own.choices(a, k=own.randrange(200))) for a in alphabets for _ in range(60)]
    texts += [" ".join(own.choices(["rate", "hop", "of", "the", "\n", "movies,"], k=60)) + " " * own.randrange(3) for _ in range(60)]
    whole = [len(ids) for ids in SentencePieceProcessor(model_file=model_path).encode(texts)]
    for size in (1, 2, 7, 50):
        counter = TokenCounter(model_path, part_chars=size)
        assert counter.count(texts).tolist() == whole
        assert sum(len(list(counter.parts(t))) for t in texts) > len(texts)


def test_counts_of_odd_rows(spark, model_path):
    texts = [(1, None, 5), (2, "", 6), (3, " ", 7), (4, "</s> café", 8), (4, "</s> café", 8), (None, "lost", 9), (5, "long text " * 30_000, 1)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, n_tokens int")
    got = sorted(tuple(r) for r in token_counts(docs, model_path, max_tokens=3).collect())
    encode = SentencePieceProcessor(model_file=model_path).encode
    expected = [(i, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 3) for i, t, _ in texts if i]
    assert got == sorted(expected)
    assert token_counts(docs.limit(0), model_path).count() == 0
