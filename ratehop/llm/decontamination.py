"""Documents that hold passages of a benchmark, in order or shuffled, by greedy string tiling.

Documents and benchmark items are compared as words (letters, digits and non-ASCII
characters; A-Z in lower case). Rolling hashes of five-word windows of the items are the
seeds; a document joins an item where they share one. The greedy tiling then takes the
longest common run of words that neither side has used yet, marks it on both, and repeats
down to runs of five words. The share of an item's words that end up marked is its
coverage: moving sentences around does not lower it, while a common phrase stays small.

The items are the bounded side. They go to the executors in blocks of at most
``block_bytes`` of text, and every document is read once per block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts, rows_of
from ratehop.llm.text_arrays import shingles, slices, split_words, word_hashes
from ratehop.session import scratch_dir, table_path

SEED_WORDS = 5
MIN_ITEM_WORDS = 8
MIN_COVERAGE = 0.5
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22
NOT_WORDS = bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123))
MATCH = "doc_id bigint, item_id bigint, coverage double, n_tiles int, longest_tile int"


def tile(doc_at: np.ndarray, item_at: np.ndarray, n_words: int, seed: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(doc word, item word, length)`` from positions of equal windows.

    ``doc_at[k]`` and ``item_at[k]`` begin an equal window of ``seed`` words. Runs of windows on
    one diagonal are the longest matches; the longest free one is marked first, the earliest
    in the document on ties, and what is left of a partly used match competes again.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    first = np.concatenate([[0], breaks])
    length = np.diff(np.concatenate([first, [len(doc_at)]])) + seed - 1
    queue = [(-int(n), int(doc_at[f]), int(item_at[f])) for f, n in zip(first, length)]
    heapq.heapify(queue)
    low = int(doc_at.min())
    used_doc, used_item = np.zeros(int(doc_at.max()) - low + seed, bool), np.zeros(n_words, bool)
    tiles = []
    while queue and not used_item.all():
        n, i, j = heapq.heappop(queue)
        free = ~(used_doc[i - low : i - low - n] | used_item[j : j - n])
        if free.all():
            used_doc[i - low : i - low - n] = used_item[j : j - n] = True
            tiles.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= seed:
                heapq.heappush(queue, (a - b, i + a, j + a))
    return tiles


class Seeds:
    """Sorted window hashes of one block of items, each with its item and position."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.large_string()), NOT_WORDS, lower=True)
        size = np.diff(words.first)
        hashes, begin = shingles(word_hashes(words), words.first, SEED_WORDS)
        owner = np.repeat(np.arange(len(texts)), np.diff(begin))
        order = np.argsort(hashes, kind="stable")
        order = order[size[owner[order]] >= MIN_ITEM_WORDS]
        self.hashes, self.owner = hashes[order], owner[order]
        self.at = (np.arange(begin[-1]) - begin[owner])[order]
        self.size, self.item_ids = size, np.array(item_ids, np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a window (by its index) and a seed (by its index) with equal hashes."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[maybe], "left")
        count = np.searchsorted(self.hashes, hashes[maybe], "right") - low
        before = np.cumsum(count) - count
        return np.repeat(maybe, count), np.repeat(low - before, count) + np.arange(count.sum())


def _tiled(seeds, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Seeds = seeds.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_WORDS, lower=True)
            hashes, begin = shingles(word_hashes(words), words.first, SEED_WORDS)
            window, seed = own.matches(hashes)
            doc = np.searchsorted(begin, window, "right") - 1
            item = own.owner[seed]
            order = np.lexsort((item, doc))
            doc, item, window, seed = doc[order], item[order], window[order], seed[order]
            edges = np.flatnonzero(np.diff(doc) | np.diff(item)) + 1
            rows = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(doc)]):
                if a == b:
                    continue
                size, item_at = own.size[item[a]], own.at[seed[a:b]]
                reach = np.zeros(size + 1, np.int64)
                at = np.unique(item_at)
                np.add.at(reach, at, 1)
                np.add.at(reach, at + SEED_WORDS, -1)
                if (np.cumsum(reach)[:-1] > 0).sum() < min_coverage * size:
                    continue
                tiles = tile(window[a:b] - begin[doc[a]], item_at, size)
                lengths = [n for _, _, n in tiles]
                if sum(lengths) >= min_coverage * size:
                    rows.append((doc[a], own.item_ids[item[a]], sum(lengths) / size, len(lengths), max(lengths)))
            if rows:
                at, ids, coverage, n_tiles, longest = zip(*rows)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(at)),
                        pa.array(ids, pa.int64()),
                        pa.array(coverage, pa.float64()),
                        pa.array(n_tiles, pa.int32()),
                        pa.array(longest, pa.int32()),
                    ],
                    names=[c.split()[0] for c in MATCH.split(", ")],
                )

    return run


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Pairs of a document and an item it covers: ``doc_id, item_id, coverage, n_tiles, longest_tile``.

    ``coverage`` is the share of the item's words in tiles, at least ``min_coverage``. Items with
    fewer than eight words are too short to be evidence and match nothing; null and empty
    texts match nothing on either side. Repeated items give one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = ids_and_texts(docs)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    path = scratch_dir(spark, "benchmark-overlaps")
    found = spark.createDataFrame([], MATCH)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        seeds = spark.sparkContext.broadcast(Seeds([r.item_id for r in own], [r.text for r in own]))
        docs.mapInArrow(_tiled(seeds, min_coverage), MATCH).write.mode("append").parquet(path)
        seeds.destroy()
        found = spark.read.schema(MATCH).parquet(path)
    return found.groupBy("doc_id", "item_id").agg(
        *[F.max(c).alias(c) for c in ("coverage", "n_tiles", "longest_tile")]
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that cover a benchmark item."""
    return rows_of(docs, benchmark_overlaps(docs, benchmark, min_coverage), "left_anti")


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items covered by documents of the ``documents`` table."""
    return benchmark_overlaps(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
