"""The corpus pipeline on a small table with planted cases."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_out_its_cases(spark, workdir, prose):
    item, passage = prose(90, 40, sentence=10), prose(91, 60, sentence=15)
    texts = [prose(i, 150) for i in range(30)]
    texts += [texts[0], "12 !!", None, f"{prose(40, 100)} {item}", f"{prose(41, 90)} {passage}", f"{prose(42, 90)} {passage}"]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        after = spark.read.parquet(f"{workdir}/{name}")
        assert after.columns == docs.columns
        kept.append({r.doc_id: r.text for r in after.collect()})
        docs = after
    everything = set(range(len(texts)))
    assert [set(k) for k in kept] == [everything - {31, 32}, everything - {30, 31, 32}, everything - {30, 31, 32}, everything - {30, 31, 32, 33}]
    assert passage in kept[3][34] and passage not in kept[3][35]
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in packed} == set(kept[3])


def test_unlabelled_repeated_and_clashing_rows(spark, workdir, prose):
    texts = [prose(i, 40) for i in range(4)]
    rows = [(i, t, None, "src", len(t or ""), -1, "x") for i, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, row string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    benchmark = spark.createDataFrame([(1, prose(50, 40))], "item_id bigint, text string")
    benchmark.write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "id", "row"]
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(r[0], r[1]) for r in rows]
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in packed} == set(range(6)) and len({(r.doc_id, r.start) for r in packed}) == len(packed)


def test_empty_table(spark, workdir):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    empty.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
