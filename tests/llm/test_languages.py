"""Language spans: held-out accuracy, mixed texts, scripts and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ratehop.llm.language_spans import document_languages, fit_languages, label_languages, viterbi

SAMPLES = {
    "en": "the house of the river and that which was with them in the morning when they saw the lights ",
    "de": "das haus an dem fluss und die lichter der stadt waren nicht mehr zu sehen als sie kamen ",
    "ru": "дом у реки и огни города были видны когда они пришли утром вместе с нами ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(3 * i + k, text * (1 + i % 3), lang) for i in range(12) for k, (lang, text) in enumerate(SAMPLES.items())]
    rows += [(900, "no label", None), (901, None, "en")]
    return fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_mixed_texts_and_odd_rows(spark, model):
    assert model.languages == ["de", "en", "ru"]
    mixed = SAMPLES["en"] * 2 + SAMPLES["de"] + SAMPLES["ru"]
    texts = [mixed, SAMPLES["de"], "", None, "123 !? …", "the", SAMPLES["ru"] + "haus"]
    rows = [(i, t, "zz", 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "und", "und", "und", "en", "ru"]
    assert [s.lang for s in got[0].spans] == ["en", "de", "ru"]
    assert mixed.encode()[got[0].spans[2].begin : got[0].spans[2].finish].decode() == SAMPLES["ru"].strip()
    assert 0.4 < got[0].score < 0.6 and got[1].score == 1 and got[2].score == 0 and got[4].spans == []
    assert label_languages(docs.limit(0), model).count() == 0


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id bigint, text string, lang string")
    assert label_languages(docs, fit_languages(docs)).first().lang_pred == "und"


def test_path_is_the_best_of_all_paths():
    own = np.random.default_rng(1)
    for _ in range(50):
        scores = own.normal(size=(6, 3)) * 4

        def value(path):
            return sum(scores[i, k] for i, k in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(value(path) for path in np.ndindex(*[3] * 6))
        assert value(viterbi(scores, 3.0)) == pytest.approx(best)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
