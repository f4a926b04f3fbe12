"""Toxicity scores on held-out rows and odd texts."""

from __future__ import annotations

import os

import pytest

from ratehop.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from tests.llm.conftest import ODD_TEXTS


def test_one_word_decides(spark, documents, prose):
    # Made-up labels: texts with the word "zorp" count as toxic.
    rows = [(i, prose(i, 40) + (" zorp" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, None, 0), (901, "zorp", None)]
    weights = fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    assert 0 < len(weights) < 50
    got = score_toxicity(documents([prose(1000, 50), prose(1001, 50) + " Zorp!", *ODD_TEXTS]), weights).collect()
    assert len(got) == 2 + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    assert [r.doc_id for r in got if r.predicted] == [1]
    assert score_toxicity(documents(["x"]).limit(0), weights).count() == 0


def test_without_labels_every_score_is_even(spark, documents):
    none = fit_toxicity(spark.createDataFrame([], "doc_id bigint, text string, label int"))
    assert [r.score for r in score_toxicity(documents(["a b"]), none).collect()] == [0.5]


def test_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.75 * sum(r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)
    toxic = [r.score for r in rows if r.toxic]
    clean = [r.score for r in rows if not r.toxic]
    above = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert above / (len(toxic) * len(clean)) == pytest.approx(1, abs=0.05)
