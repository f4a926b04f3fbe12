"""Passages shared by otherwise different documents."""

from __future__ import annotations

import os

from ratehop.llm.repeated_passages import remove_repeated_passages, repeated_passages
from ratehop.session import checkpoint_root
from tests.llm.conftest import ODD_TEXTS


def test_passages_are_found_inside_lines_and_cut(documents, prose):
    passage = prose(99, 60, sentence=15)
    closing = prose(98, 10, sentence=10)
    texts = [f"{prose(i, 48)}\nA start. {passage} {prose(50 + i, 24)}\n{closing}" for i in range(5)]
    texts += [prose(20, 80), f"{prose(21, 36)}\n{closing}", *ODD_TEXTS]
    docs = documents(texts)
    found = {(r.doc_id, r.removed): r for r in repeated_passages(docs).collect()}
    assert set(found) == {(0, False), *((i, True) for i in range(1, 5))}
    for (i, _), row in found.items():
        assert texts[i].encode()[row.begin : row.finish].decode() == passage
        assert (row.n_words, row.first_doc_id) == (60, 0)
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert left == {i: t if i not in range(1, 5) else t.replace(passage, "") for i, t in enumerate(texts)}


def test_slightly_changed_sentences_still_match(documents, prose):
    sentences = [prose(seed, 40, sentence=40) for seed in range(3)]
    changed = [" ".join(["other", *s.split()[1:]]) for s in sentences]
    found = repeated_passages(documents([" ".join(sentences), " ".join(changed)])).collect()
    assert sorted((r.doc_id, r.removed, r.n_words) for r in found) == [(0, False, 120), (1, True, 120)]


def test_words_that_do_not_repeat_stay(documents, prose):
    first, second = prose(1, 24, sentence=12), prose(2, 24, sentence=12)
    texts = [f"{first} {prose(7, 36)} {second}", f"{first} Our price is 40 euros. {second}", f"{first} {second}"]
    left = {r.doc_id: r.text for r in remove_repeated_passages(documents(texts)).collect()}
    assert left == {0: texts[0], 1: " Our price is 40 euros. "}


def test_shared_words_are_found_whatever_stands_around_them(documents, prose):
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(60))  # characters in a row, made up for the test
    short, endless, inside = prose(1, 51, sentence=4), prose(2, 51, sentence=999), prose(3, 63, sentence=18).split(" ", 9)[9]
    passages, texts = [short, endless, inside, chinese], []
    for k, passage in enumerate(passages):
        gap = "" if passage == chinese else " "
        for i in range(3):
            texts.append(gap.join([prose(99 * k + i + 40, 7 + 2 * i, 99), passage, prose(99 * k + i + 80, 40, 99)]))
    found = repeated_passages(documents(texts)).collect()
    assert sorted((r.doc_id, r.removed) for r in found) == [(i, i % 3 > 0) for i in range(12)]
    for row in found:
        assert texts[row.doc_id].encode()[row.begin : row.finish].decode() == passages[row.doc_id // 3]


def test_documents_left_blank_go_and_n_chars_follows(spark, prose):
    passage = prose(1, 48)
    rows = [(1, passage, 0), (2, f"{passage}\n", 0), (3, f"Own words. {passage}", 0), (4, None, 0)]
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int"))
    assert left.columns == ["doc_id", "text", "n_chars"]
    assert sorted(tuple(r) for r in left.collect()) == [(1, passage, 0), (3, "Own words. ", 11), (4, None, 0)]


def test_empty_table(documents):
    assert repeated_passages(documents(["x"]).limit(0)).count() == 0
    assert remove_repeated_passages(documents(["x"]).limit(0)).count() == 0


def test_only_tables_that_the_result_reads_stay(spark, documents, prose):
    folder = f"{checkpoint_root(spark)}/ratehop"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = repeated_passages(documents([prose(1, 60), prose(1, 60), prose(2, 60)]))
    names = ("repeated-passages", "shared-windows", "linked-groups")
    left = {table for run in set(os.listdir(folder)) - before if run.startswith(names) for table in os.listdir(f"{folder}/{run}")}
    assert left == {"places", "spans", "confirmed"}
    assert sorted(r.doc_id for r in found.collect()) == [0, 1]
