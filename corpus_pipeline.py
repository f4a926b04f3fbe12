"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns the documents it
keeps, with the same columns; the last returns packed token sequences. ``run`` stores the result
of each step as Parquet in the shared checkpoint folder and hands it on from there, so a
lost executor never costs more than one step.

    spark-submit corpus_pipeline.py /data/tables /data/packed
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.decontamination import remove_contaminated
from ratehop.llm.documents import rows_of
from ratehop.llm.language_spans import UNKNOWN, fit_languages, label_languages
from ratehop.llm.lexical_packing import pack_documents
from ratehop.llm.near_duplicates import near_duplicate_groups
from ratehop.llm.repeated_passages import remove_repeated_passages
from ratehop.llm.word_tokens import tokenizer_path
from ratehop.session import scratch_dir, store, table_path

MIN_LANGUAGE_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language: no letters, or no language with half of them.

    Languages are learned from the documents that name theirs in ``lang``. Where none does, all documents stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    labels = label_languages(docs, model)
    good = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return rows_of(docs, labels.where(good))


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row for every id; only ids that repeat are shuffled with their texts."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    return rows_of(docs, repeated, "left_anti").union(rows_of(docs, repeated).dropDuplicates(["doc_id"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of it."""
    docs = one_row_each(docs)
    return rows_of(docs, near_duplicate_groups(docs).where("kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has."""
    return remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of related documents into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
