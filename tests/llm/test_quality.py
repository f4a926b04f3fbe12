"""Quality rules: counts against a plain version, and what the distances catch."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratehop.llm.distribution_quality import js_distance, judge_distributions
from tests.llm.conftest import ODD_TEXTS

ENGLISH = "the house of the river is near to the town and in the morning it was on the way that we are with them for a day. "


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 5))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_and_verdicts(documents, prose):
    clean = [" ".join(prose(i, 30).split() + ENGLISH.split() + prose(50 + i, 20).split()) for i in range(12)]
    junk = [re.sub(r"(\w+)", r"\1%%%$$$***", clean[0]), clean[1].upper() + " 12345678901234567890" * 30]
    repeated = [f"{prose(70, 40)}\n{prose(71, 7)}\n{prose(71, 7)}\n\n \n", "a b c d e x a b c d e y a b c d e", prose(1, 9)]
    texts = [*clean, *junk, *repeated, *ODD_TEXTS]
    got = {r.doc_id: r for r in judge_distributions(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert counts == plain_counts(text), text
        assert not (row.base_failed and row.kept)
    assert all(got[i].kept and got[i].nearest_lang == "en" for i in range(12))
    assert not got[12].kept and not got[12].base_failed and got[12].char_distance > 0.25
    assert not got[13].kept


def test_empty_table_and_no_reference(documents, prose):
    assert judge_distributions(documents(["x"]).limit(0)).count() == 0
    unknown = documents([prose(3, 80)]).withColumn("lang", F.lit(None).cast("string"))
    assert judge_distributions(unknown).first().kept


def test_every_language_of_the_table_has_a_reference(spark, prose):
    arabic = str.maketrans({chr(97 + i): chr(0x0627 + i) for i in range(20)})  # invented words in Arabic letters
    rows = [(i, f"{prose(i, 80)} {ENGLISH}", "en") for i in range(4)]
    rows += [(i, prose(i, 80).translate(arabic), "ar") for i in range(4, 8)]
    got = judge_distributions(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {(r.doc_id, r.kept, r.nearest_lang) for r in got} == {(i, True, lang) for i, _, lang in rows}


def test_distance_of_known_distributions(spark):
    rows = [([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]), ([1.0, 0.0, 0.0], [0.0, 0.0, 1.0]), ([1.0, 0.0, 0.0], [0.5, 0.5, 0.0])]
    frame = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = [r[0] for r in frame.select(js_distance(F.col("a"), F.col("b"))).collect()]
    assert got == pytest.approx([0, 1, math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2)])
