"""Passages that repeat across documents: shared word sequences, and similar sentences.

Word sequences that documents share are found wherever they begin and end (``shared_windows``).
Passages with a few changed words are found by MinHash banding of their sentences: texts are
cut at line ends and after words that end in ``.``, ``!`` or ``?``; runs of very short
sentences are taken together and very long ones divided, at places that the words around them
decide. Sentences of eight words or more get a MinHash
signature over their distinct five-word shingles, in five bands of one value each: of sentences at
the similarity threshold, one pair in a thousand never meets. Equal sentences count as one from
the start. Colliding ones are confirmed by the exact Jaccard similarity of their shingle sets and grouped by
components. The document with the smallest id keeps a group's sentence. Elsewhere, runs of
repeated sentences are passages to remove once they reach ``min_words`` words; shorter ones,
such as a common closing line, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehop.llm.banding import linked_groups
from ratehop.llm.documents import ids_and_texts
from ratehop.llm.shared_windows import shared_windows, sliding
from ratehop.llm.text_arrays import Words, mix, shingles, slices, split_words, text_bytes, word_hashes
from ratehop.session import Scratch, table_path

SIMILARITY = 0.75
MIN_SENTENCE_WORDS = 8
MAX_SENTENCE_WORDS = 48
MIN_PASSAGE_WORDS = 30
BANDS = 5
ROWS = 1
FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
SENTENCE = "id bigint, doc_id bigint, word int, n_words int, begin bigint, finish bigint, size int, bands array<bigint>, sentence string"


def sentence_bounds(words: Words) -> np.ndarray:
    """Indices of the words that open a sentence, and the number of words."""
    n = len(words.start)
    opens = np.zeros(n + 1, bool)
    opens[words.first] = True
    ends = words.data[words.end - 1] if n else np.zeros(0, np.uint8)
    opens[1:] |= np.isin(ends, np.frombuffer(b".!?", np.uint8))
    opens[np.searchsorted(words.start, np.flatnonzero(words.data == 10))] = True
    opens[n] = True
    return np.flatnonzero(opens)


def short_follows(words: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sentences are short, and which of them follow a short one of the same text."""
    short = np.diff(bounds) < MIN_SENTENCE_WORDS
    return short, short & np.concatenate([[False], short[:-1]]) & ~np.isin(bounds[:-1], words.first)


def sentence_starts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Indices of the words that open a unit of comparison, and the number of words.

    Units are sentences. Where short ones follow one another in a text, they are taken together, and
    those of more than ``MAX_SENTENCE_WORDS`` words are divided. Both are cut at words whose hash
    is the smallest nearby, so equal passages are cut alike whatever stands before them.
    """
    n, bounds = len(words.start), sentence_bounds(words)
    reach = MIN_SENTENCE_WORDS
    pairs = mix(hashes + np.append(hashes[1:], hashes[:1]) * FACTORS[0])
    padded = np.concatenate([np.full(reach, np.iinfo(np.uint64).max), pairs, np.full(reach, np.iinfo(np.uint64).max)])
    marks = sliding(np.minimum, padded, 2 * reach + 1) == pairs
    passed = np.concatenate([[0], np.cumsum(marks)])[bounds[:-1]]
    _, follows = short_follows(words, bounds)
    together = follows & (passed == np.concatenate([[0], passed[:-1]]))
    long = np.repeat(np.diff(bounds) > MAX_SENTENCE_WORDS, np.diff(bounds))
    return np.union1d(np.append(bounds[:-1][~together], n), np.flatnonzero(marks & long))


def passage_edges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, where a passage begins and ends that would begin or end there.

    A single short sentence between longer ones neither opens nor closes a passage.
    """
    bounds = sentence_bounds(words)
    short, follows = short_follows(words, bounds)
    single = short & ~follows & ~np.append(follows[1:], False)
    begin, finish = np.arange(len(words.start) + 1), np.arange(len(words.start) + 1)
    for a, b in zip(bounds[:-1][single].tolist(), bounds[1:][single].tolist()):
        begin[a:b], finish[a + 1 : b + 1] = b, a
    return begin, finish


def sentence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sentence with enough words: its place, set size, band keys and text."""
    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True, characters=True)
        own = word_hashes(words)
        bounds = sentence_starts(words, own)
        long = np.flatnonzero(np.diff(bounds) >= MIN_SENTENCE_WORDS)
        if not len(long):
            continue
        hashes, begin = shingles(own, bounds)
        signature = np.stack([np.minimum.reduceat(hashes * f, begin[:-1])[long] for f in FACTORS], axis=1)
        keys = np.zeros((len(long), BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys ^ signature[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
        first, last = bounds[long], bounds[long + 1] - 1
        owner = np.searchsorted(words.first, first, "right") - 1
        content = mix(np.add.reduceat(mix(hashes + np.uint64(3)), begin[:-1])[long])
        at, to = words.start[first], words.end[last]
        raw = words.data.tobytes()
        sentences = [raw[i:j] for i, j in zip(at, to)]
        touching = np.concatenate([[0], np.cumsum(words.start[1:] == words.end[:-1])])
        for k in np.flatnonzero(touching[last] > touching[first]):  # characters that count as words
            a, b = first[k], last[k] + 1
            sentences[k] = b" ".join(raw[i:j] for i, j in zip(words.start[a:b], words.end[a:b]))
        yield pa.record_batch(
            [
                pa.array(content.view(np.int64)),
                batch.column("doc_id").take(pa.array(owner)),
                pa.array((first - words.first[owner]).astype(np.int32)),
                pa.array((last + 1 - first).astype(np.int32)),
                pa.array(at - words.text_start[owner]),
                pa.array(to - words.text_start[owner]),
                pa.array(np.diff(begin)[long].astype(np.int32)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(long) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())
                ),
                pa.array([s.decode() for s in sentences]),
            ],
            names=[c.split()[0] for c in SENTENCE.split(", ")],
        )


def repeated_sentences(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Sentences with a similar one elsewhere: ``doc_id, word, n_words, begin, finish, first_doc_id``."""
    stored = Scratch(docs.sparkSession, "repeated-passages", "zstd")

    sentences = stored(ids_and_texts(docs).mapInArrow(sentence_batches, SENTENCE), "sentences")
    texts = sentences.select("id", F.col("sentence").alias("text"))
    groups = stored(linked_groups(sentences.select("id", "size", "bands"), texts, similarity), "groups")
    # Most sentences stand in one document and resemble no other. They leave before any place is shuffled.
    ends = [F.min("first_doc_id").alias("first_doc_id"), F.max("last_doc_id").alias("last_doc_id")]
    held = sentences.select("id", F.col("doc_id").alias("first_doc_id"), F.col("doc_id").alias("last_doc_id"))
    held = held.groupBy("id").agg(*ends).join(groups.withColumnRenamed("vertex", "id"), "id", "left")
    held = stored(held.where("component IS NOT NULL OR first_doc_id < last_doc_id"), "held")
    held = held.withColumn("component", F.coalesce("component", "id"))
    owners = held.groupBy("component").agg(*ends).where("first_doc_id < last_doc_id").select("component", "first_doc_id")
    repeated = stored(held.select("id", "component").join(owners, "component").drop("component"), "repeated")
    places = sentences.select("id", "doc_id", "word", "n_words", "begin", "finish")
    places = stored(places.join(repeated, "id").drop("id"), "places")
    stored.drop("sentences", "groups", "held", "repeated")
    return places


def joined_runs(rows: DataFrame) -> DataFrame:
    """Pieces of a document that overlap or touch as one row, removed ones apart from kept ones."""
    order = Window.partitionBy("doc_id", "removed").orderBy("word", "n_words")
    previous_end = F.max(F.col("word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.withColumn("opens", F.when(F.col("word") - previous_end < 1, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("doc_id", "removed", "run")
        .agg(
            F.min("word").alias("word"),
            (F.max(F.col("word") + F.col("n_words")) - F.min("word")).cast("bigint").alias("n_words"),
            F.min("begin").alias("begin"),
            F.max("finish").alias("finish"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("run")
    )


def long_enough(pieces: DataFrame, min_words: int) -> DataFrame:
    """Pieces that reach ``min_words`` words together with those near them.

    Up to seven other words may stand between two pieces. They count for nothing and belong to no piece.
    """
    order = Window.partitionBy("doc_id", "removed").orderBy("word")
    gap = F.col("word") - F.lag(F.col("word") + F.col("n_words")).over(order)
    runs = pieces.withColumn("opens", F.when(gap < MIN_SENTENCE_WORDS, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("opens").over(order))
    together = F.sum("n_words").over(Window.partitionBy("doc_id", "removed", "run"))
    return runs.withColumn("together", together).where(F.col("together") >= min_words).drop("opens", "run", "together")


def without_chance_words(matches: DataFrame) -> DataFrame:
    """``matches`` without those that add fewer than eight words to one with an earlier document.

    Of many copies, some go on with the same word or two by chance.
    """
    columns = ["first_doc_id", "removed", "word", "n_words", "begin", "finish"]
    common = "least(m.word + m.n_words, o.word + o.n_words) - greatest(m.word, o.word)"
    covered = f"exists(own, o -> o.first_doc_id < m.first_doc_id AND {common} > m.n_words - {MIN_SENTENCE_WORDS})"
    own = matches.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("own"))
    return own.selectExpr("doc_id", f"inline(filter(own, m -> NOT {covered}))")


def repeated_passages(
    docs: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Repeated passages with at least ``min_words`` words, one row for each unbroken piece.

    Columns: ``doc_id``, ``begin`` and ``finish`` (byte offsets in the UTF-8 text), ``n_words``,
    ``first_doc_id`` (the smallest id with a part of it) and ``removed`` (false where this
    document is the one that keeps it). Shared sequences of ``min_words + 20`` words are always found.
    Up to seven words that do not repeat may interrupt a passage; they stay out of its pieces. A single sentence
    of fewer than eight words does not start one.
    Characters of scripts without spaces count as words. Passages
    repeated only within one document are not reported. Null, empty and blank texts give no
    row, nor does a table without repeats.
    """
    removed = F.col("doc_id") > F.col("first_doc_id")
    similar = joined_runs(repeated_sentences(docs, similarity).withColumn("removed", removed))
    width = min(min_words, MIN_PASSAGE_WORDS)
    shared = shared_windows(ids_and_texts(docs), width, passage_edges).withColumn("removed", removed)
    passages = long_enough(joined_runs(similar.unionByName(without_chance_words(shared))), min_words)
    return passages.select("doc_id", "begin", "finish", "n_words", "first_doc_id", "removed")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, each with its row."""
    for batch in slices(batches):
        data, at = text_bytes(batch.column("text"))
        raw, texts = data.tobytes(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text, kept, to = raw[at[i] : at[i + 1]], [], 0
            for span in sorted(spans, key=lambda s: s["begin"]):
                kept.append(text[to : span["begin"]])
                to = max(to, span["finish"])
            texts.append(b"".join([*kept, text[to:]]).decode())
        yield pa.record_batch([pa.array(texts), batch.column("row")], names=["text", "row"])


def remove_repeated_passages(
    docs: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """``docs`` without the repeated passages that another document keeps.

    Columns and their order stay; ``n_chars``, where there is one, is set to the new length of a
    changed text. Documents of which nothing but white space is left go; those that were
    null or blank before stay as they are.
    """
    passages = repeated_passages(docs, similarity, min_words).where("removed")
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "finish")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    marked = rows.join(spans, "doc_id", "left")
    hit = marked.where("spans IS NOT NULL").select("spans", F.col("row.text").alias("text"), "row")
    cut = hit.mapInArrow(_cut, T.StructType([hit.schema["text"], hit.schema["row"]]))
    cut = cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    cut = cut.select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    return marked.where("spans IS NULL").select("row.*").union(cut)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across the ``documents`` table."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
