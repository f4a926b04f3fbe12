"""Exact word sequences that several documents share, wherever they begin and end.

Every text has a window of ``width`` words at each word. Of any ``SPREAD`` windows in a row the one with
the smallest hash is an anchor, so the choice depends on the words alone, and two documents
that share ``width + SPREAD - 1`` words share an anchor. Around shared anchors the windows in
between are compared as well, which finds the ends of a sequence to the word. Where all
documents with an anchor continue with the same next one, that is known without comparing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.llm.shared_keys import in_blocks
from ratehop.llm.text_arrays import Words, mix, shingles, slices, split_words, word_hashes
from ratehop.session import Scratch

SPREAD = 21
ANCHOR = "doc_id bigint, anchor bigint, before int, after int"
SPAN = "doc_id bigint, word int, n_words int, begin bigint, finish bigint, window bigint, first_doc_id bigint"
STRETCH = "doc_id bigint, word int, n_words int, begin bigint, finish bigint, first_doc_id bigint"


def sliding(reduce: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``reduce`` over every ``size`` values in a row; the result is ``size - 1`` shorter."""
    held = 1
    while held < size:
        step = min(held, size - held)
        values, held = reduce(values[:-step], values[step:]), held + step
    return values


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each window; texts with fewer than ``width`` words have none."""
    hashes, begin = shingles(word_hashes(words), words.first, width)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    word = np.arange(len(hashes)) - begin[text] + words.first[text]
    whole = np.diff(words.first)[text] >= width
    return hashes[whole], text[whole], word[whole]


def anchors(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Indices of the windows that are the smallest of some ``SPREAD`` in a row of their text."""
    place = np.arange(len(hashes)) + (SPREAD - 1) * (text + 1)
    padded = np.full((place[-1] if len(place) else 0) + SPREAD, np.iinfo(np.uint64).max)
    padded[place] = hashes
    smallest = sliding(np.minimum, padded, SPREAD)
    return np.flatnonzero(sliding(np.maximum, smallest, SPREAD)[place - SPREAD + 1] == hashes)


def _anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, text, word = windows(split_words(batch.column("text"), lower=True, characters=True), width)
            at = anchors(hashes, text)
            own, owner, gap = hashes[at], text[at], np.diff(word[at]).astype(np.uint64)
            same = owner[1:] == owner[:-1]
            before, after = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
            before[1:] = np.where(same, mix(own[:-1] + gap).astype(np.uint32).view(np.int32), 0)
            after[:-1] = np.where(same, mix(own[1:] + gap).astype(np.uint32).view(np.int32), 0)
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(own.view(np.int64)), pa.array(before), pa.array(after)]
            yield pa.record_batch(columns, names=[c.split()[0] for c in ANCHOR.split(", ")])

    return run


def _spans(width: int, edges: Callable[[Words], tuple[np.ndarray, np.ndarray]]):
    """Stretches covered by shared anchors, and the windows around them that are still to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True, characters=True)
            hashes, text, word = windows(words, width)
            shared = batch.column("shared")
            row = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy())
            anchor, first, opens, closes = (c.to_numpy(zero_copy_only=False) for c in shared.flatten().flatten())
            key = anchor.view(np.uint64) ^ mix(row + 1)
            order = np.argsort(key)
            own = hashes ^ mix(text + 1)
            place = np.minimum(np.searchsorted(key[order], own), len(key) - 1)
            hit = np.flatnonzero(key[order][place] == own)
            entry = order[place[hit]]
            first, opens, closes = first[entry], opens[entry], closes[entry]

            # Windows up to the next possible anchor, where documents differ before or after this one.
            steps = np.arange(1, SPREAD)
            near = np.concatenate([(hit[opens][:, None] - steps).ravel(), (hit[closes][:, None] + steps).ravel()])
            origin = np.concatenate([np.repeat(hit[opens], len(steps)), np.repeat(hit[closes], len(steps))])
            inside = (near >= 0) & (near < len(hashes))
            near, origin = near[inside], origin[inside]
            near = np.unique(near[text[near] == text[origin]])

            breaks = (np.diff(hit) > width) | (np.diff(text[hit]) != 0) | (np.diff(first) != 0)
            head = np.flatnonzero(np.concatenate([[True], breaks])[: len(hit)])
            tail = np.append(head[1:], len(hit))[: len(head)] - 1
            owner = text[np.concatenate([hit[head], near])]
            begin = word[np.concatenate([hit[head], near])]
            finish = word[np.concatenate([hit[tail], near])] + width
            after_short, before_short = edges(words)
            begin, finish = after_short[begin], before_short[finish]
            known = np.arange(len(owner)) < len(head)
            columns = [
                batch.column("doc_id").take(pa.array(owner)),
                pa.array((begin - words.first[owner]).astype(np.int32)),
                pa.array((finish - begin).astype(np.int32)),
                pa.array(words.start[begin] - words.text_start[owner]),
                pa.array(words.end[finish - 1] - words.text_start[owner]),
                pa.array(np.concatenate([np.zeros(len(head), np.int64), hashes[near].view(np.int64)]), mask=known),
                pa.array(np.concatenate([first[head], np.zeros(len(near), np.int64)]), mask=~known),
            ]
            batch = pa.record_batch(columns, names=[c.split()[0] for c in SPAN.split(", ")])
            yield batch.filter(pa.array(finish > begin))

    return run


def _stretches(pieces: pa.Table) -> pa.Table:
    """Pieces of a document and one first document that overlap or touch, as one row."""
    pieces = pieces.sort_by([(c, "ascending") for c in ("doc_id", "first_doc_id", "word")])
    doc, first, word, n_words = (pieces.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "first_doc_id", "word", "n_words"))
    other = np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])])
    base = np.cumsum(other) << 32
    end = np.maximum.accumulate(base + word + n_words)
    head = np.flatnonzero(np.concatenate([[True], (base + word)[1:] > end[:-1]]))
    tail = np.append(head[1:], len(word)) - 1
    begin = np.minimum.reduceat(pieces.column("begin").to_numpy(), head)
    finish = np.maximum.reduceat(pieces.column("finish").to_numpy(), head)
    columns = [doc[head], word[head].astype(np.int32), (end[tail] - base[tail] - word[head]).astype(np.int32), begin, finish, first[head]]
    return pa.table(columns, names=[c.split()[0] for c in STRETCH.split(", ")])


def shared_windows(docs: DataFrame, width: int, edges: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Stretches of at least ``width`` words that another document has too.

    Columns: ``doc_id, word, n_words, begin, finish, first_doc_id`` (the smallest id with each window of it).
    ``edges`` gives, for each word, where a piece that begins there and one that ends before it really
    begin and end, so a caller can leave out what should not open or close a stretch.
    """
    stored = Scratch(docs.sparkSession, "shared-windows", "zstd")

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        ids = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        return ids.where("first_doc_id < last_doc_id").drop("last_doc_id")

    found = stored(docs.mapInArrow(_anchors(width), ANCHOR), "anchors")
    hits = stored(found.join(stored(repeated(found, "anchor"), "repeated"), "anchor"), "hits")
    stored.drop("anchors", "repeated")
    ends = hits.groupBy("anchor").agg(
        F.expr("min(before) < max(before)").alias("opens"), F.expr("min(after) < max(after)").alias("closes")
    )
    shared = hits.select("doc_id", "anchor", "first_doc_id").distinct().join(ends, "anchor")
    shared = shared.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "first_doc_id", "opens", "closes")).alias("shared")
    )
    spans = stored(docs.join(shared, "doc_id").mapInArrow(_spans(width, edges), SPAN), "spans")
    stored.drop("hits")
    open_ends = spans.where("window IS NOT NULL").drop("first_doc_id")
    confirmed = stored(open_ends.join(stored(repeated(open_ends, "window"), "windows"), "window").drop("window"), "confirmed")
    stored.drop("windows")
    pieces = spans.where("window IS NULL").drop("window").unionByName(confirmed)
    return in_blocks(pieces, STRETCH, pieces.count(), _stretches, STRETCH)
