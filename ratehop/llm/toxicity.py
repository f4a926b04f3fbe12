"""Toxicity scores from a sparse logistic regression, fitted with FTRL-proximal.

Features are hashes of single words, of word pairs, and of pairs with one word between
them; each counts once per text. The fit keeps a learning rate for every feature, and its
L1 term leaves most weights at zero, so the model that the executors get is a few
thousand numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import BYTE_VALUES, Words, mix, slices, split_words, word_hashes
from ratehop.session import table_path

FEATURE_BITS = 20
NOT_WORDS = bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123))
MAX_TRAINING_DOCS = 12_000
THRESHOLD = 0.3


class Ftrl(NamedTuple):
    """Settings of the fit: learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    epochs: int = 3


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text of each: words, pairs and skip pairs."""
    hashes = word_hashes(words)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    found, owners = [hashes], [text]
    for gap in (1, 2):
        together = text[gap:] == text[:-gap] if len(text) > gap else np.zeros(0, bool)
        pair = hashes[: len(together)] * BYTE_VALUES[gap] + hashes[gap : gap + len(together)]
        found.append(mix(pair[together]))
        owners.append(text[: len(together)][together])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) + 1, np.concatenate(owners)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Ftrl = Ftrl()) -> np.ndarray:
    """Weights by feature number; number 0 is the constant, which has no penalty."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(at):
        own, rate = z[at], (settings.beta + np.sqrt(n[at])) / settings.alpha
        l1 = np.where(at == 0, 0, settings.l1)
        return np.where(np.abs(own) <= l1, 0, (np.sign(own) * l1 - own) / (rate + settings.l2))

    for _ in range(settings.epochs):
        for at, label in zip(rows, labels):
            own = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
            grown = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.alpha
            z[at] += slope - grown * own
            n[at] += slope * slope
    return weights(np.arange(len(z)))


def _fitted(settings: Ftrl):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in slices(batches):
            found, owner = features(split_words(batch.column("text"), NOT_WORDS, lower=True))
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(1, batch.num_rows))
            rows += [np.unique(np.append(own, 0)) for own in np.split(found[order], edges)]
            labels += batch.column("label").to_pylist()
        if rows:
            weights = fit_ftrl(rows, np.array(labels, float), settings)
            at = np.flatnonzero(weights)
            yield pa.record_batch([pa.array(at), pa.array(weights[at])], names=["feature", "weight"])

    return run


def fit_toxicity(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS, settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Non-zero weights ``(feature, weight)`` from rows with ``doc_id``, ``text`` and ``label`` (0 or 1).

    The fit reads its rows in order, in one task, so it takes at most about ``max_docs`` of them,
    chosen by a hash of their id. Rows without a label are left out; no rows give no weights.
    """
    labelled = labelled.where("label IS NOT NULL").select("doc_id", "label", "text")
    rows = labelled.select("doc_id").count()
    if rows > max_docs:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_docs / rows))
    ordered = labelled.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit("order")))
    return ordered.mapInArrow(_fitted(settings), "feature bigint, weight double").toPandas()


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: pd.DataFrame = model.value
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[own["feature"]] = own["weight"]
        heavy = weights != 0
        for batch in slices(batches):
            found, owner = features(split_words(batch.column("text"), NOT_WORDS, lower=True))
            kept = heavy[found]
            pairs = np.unique(owner[kept] << (FEATURE_BITS + 1) | found[kept])
            text, feature = pairs >> (FEATURE_BITS + 1), pairs & ((2 << FEATURE_BITS) - 1)
            total = weights[0] + np.bincount(text, weights=weights[feature], minlength=batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, weights: pd.DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    A null or empty text gets the score of the constant alone.
    """
    docs = ids_and_texts(docs)
    model = docs.sparkSession.sparkContext.broadcast(weights)
    scores = docs.mapInArrow(_scored(model), "doc_id bigint, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the labelled rows that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = fit_toxicity(docs.join(labels.where(~held_out), "doc_id"))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
