"""Token files and packed sequences against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehop.llm.grammar_tokens import compress, document_tokens, expand, read_tokens, write_tokens
from ratehop.llm.lexical_packing import Index, pack_documents, packing_order
from ratehop.llm.word_tokens import tokenizer_path, word_encoder
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = word_encoder(tokenizer_path()).tokenizer
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture()
def texts(prose):
    return [*ODD_TEXTS, *[prose(i, 30 * i) for i in range(1, 40)], prose(7, 210), "It's <|endoftext|>, <|EndOfText|>."]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_encode_as_the_whole_text_does(plain_ids):
    own = random.Random(2)
    parts = ["a", "Bc", "é", "É", ".", ",", "'s", "'", "\n", "\t", " ", " ", "12", "<|endoftext|>", "…", "日本", "\x1c", "İ", "ͅ", "!"]
    texts = [None, *("".join(own.choices(parts, k=own.randint(0, 12))) for _ in range(3000))]
    found = word_encoder(tokenizer_path()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert found.ids[found.begin[i] : found.begin[i + 1]].tolist() == plain_ids(text), text


def test_token_files_read_back(spark, documents, texts, plain_ids, workdir):
    docs = documents(texts, first_id=-3)
    write_tokens(docs.repartition(5), f"{workdir}/ids", tokenizer_path(), block_tokens=2000)
    rows, start = {r.doc_id: r for r in read_tokens(spark, f"{workdir}/ids").collect()}, 0
    for i, text in enumerate(texts, -3):
        ids = [*plain_ids(text), 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    blocks = [r.asDict() for r in spark.read.parquet(f"{workdir}/ids").collect()]
    assert len(blocks) > 3
    for block in blocks:
        ids = np.frombuffer(block["doc_ids"], "<i8")
        assert document_tokens(block, len(ids) - 1).tolist() == [*plain_ids(texts[ids[-1] + 3]), 2]
    same = documents(["a few words"] * 9).selectExpr("7L AS doc_id", "text")  # rows that repeat one, over several blocks
    write_tokens(same, f"{workdir}/same", tokenizer_path(), block_tokens=8)
    assert sorted(r.start for r in read_tokens(spark, f"{workdir}/same").collect()) == list(range(0, 36, 4))
    write_tokens(docs.limit(0), f"{workdir}/none", tokenizer_path())
    assert read_tokens(spark, f"{workdir}/none").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.booleans()), min_size=1, max_size=300))
def test_grammars_expand_to_their_ids(rows):
    ids, last = np.array([i for i, _ in rows], np.uint32), np.array([end for _, end in rows])
    grammar = compress(ids, last, 4, min_count=2)
    assert expand(grammar.symbols, grammar.left, grammar.right, 4).tolist() == ids.tolist()
    ends = np.flatnonzero(last)[:-1] + 1
    assert set(ends[ends < len(ids)]) <= set(grammar.kept.tolist())
    for k, length in enumerate(grammar.length):
        assert len(expand(np.array([4 + k]), grammar.left, grammar.right, 4)) == length


def test_sequences_hold_every_id_once(documents, texts, plain_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents(texts), tokenizer_path(), shard_tokens=6000).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*plain_ids(text), 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in rows)])
        assert [r.offset for r in rows] == ends[:-1].tolist() and ends[-1] <= 2048
    assert pack_documents(documents(["x"]).limit(0), tokenizer_path()).count() == 0


def test_neighbours_share_windows():
    own = np.random.default_rng(4)
    topics = [np.arange(100 * t, 100 * t + 60) for t in range(8)]
    docs = [own.choice(topics[i % 8], 90).astype(np.uint16) for i in range(64)]
    order = packing_order(docs, window=720)
    assert sorted(order) == list(range(64))
    assert sum(a % 8 == b % 8 for a, b in zip(order, order[1:])) > 48


def test_neighbours_are_ranked_by_all_terms():
    own = np.random.default_rng(5)
    docs = [own.choice(3000, 400).astype(np.uint16) for _ in range(200)]
    docs[1] = np.concatenate([docs[0][:200], docs[1][:200]])
    index, free = Index(docs), np.arange(200) > 0
    weight = np.zeros((200, 3000))
    weight[index.doc, index.term] = index.weight
    score = weight[1:] @ (weight[0] > 0)
    found = index.neighbours(0, free)
    assert found[0] == 1 and len(found) == np.count_nonzero(score)
    np.testing.assert_allclose(score[found - 1], np.sort(score)[::-1][: len(found)], rtol=1e-5)
