"""Near-duplicate documents from HyperMinHash sketches, banding and an exact check.

A document's set is its distinct five-word shingles. Shingle hashes are dealt into 128
buckets by their top bits; a bucket stores, for the smallest hash in it, the number of
leading zeros and ten mantissa bits in 16 bits. Registers are compared in bands of four.
Documents that meet in a band are candidates; a Jaccard estimate, corrected for registers
that agree by chance, drops the hopeless ones, and the rest are confirmed on their texts.

Documents with equal sets form one class, and only its smallest id goes on to the bands,
so thousands of exact copies cost one comparison; ``banding`` keeps groups of near copies
from being expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.banding import linked_groups
from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import mix, shingle_sets, slices
from ratehop.session import scratch_dir, store, table_path

WIDTH = 5
SIMILARITY = 0.75
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 4
VALUE_BITS = 64 - BUCKET_BITS
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bands array<bigint>"


def registers(values: np.ndarray) -> np.ndarray:
    """Sixteen-bit registers of in-bucket values: leading zeros plus one, then the mantissa."""
    fraction, exponent = np.frexp((values >> np.uint64(4)).astype(np.float64) + 0.5)
    zeros = VALUE_BITS - 4 - exponent
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    return ((zeros + 1) << MANTISSA_BITS | mantissa).astype(np.uint16)


def fill_empty(sketch: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a full one, chosen by a hash of the bucket and the attempt,
    so that every register agrees with the chance of the Jaccard similarity in short texts too."""
    out, empty, attempt = sketch.copy(), sketch == 0, 0
    buckets = np.arange(BUCKETS, dtype=np.uint64)
    while empty.any():
        attempt += 1
        donor = (mix(buckets * np.uint64(1 << 20) + np.uint64(attempt)) >> np.uint64(VALUE_BITS)).astype(np.int64)
        given = np.where(empty, sketch[:, donor], 0)
        out = np.where(empty, given, out)
        empty &= given == 0
    return out


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch rows of documents with at least one word."""
    for batch in slices(batches):
        sets, begin = shingle_sets(batch.column("text"), WIDTH)
        size = np.diff(begin)
        full = np.flatnonzero(size)
        if not len(full):
            continue
        owner = np.repeat(np.arange(len(full)), size[full])
        cell = owner * BUCKETS + (sets >> np.uint64(VALUE_BITS)).astype(np.int64)
        smallest = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sketch = np.zeros(len(full) * BUCKETS, np.uint16)
        sketch[cell[smallest]] = registers(sets[smallest] & np.uint64((1 << VALUE_BITS) - 1))
        sketch = sketch.reshape(-1, BUCKETS)
        packed = np.ascontiguousarray(fill_empty(sketch)).view(np.uint64)
        band_no = np.arange(packed.shape[1], dtype=np.uint64)
        bands = mix(packed ^ mix(band_no + np.uint64(1))).view(np.int64)
        sums = np.add.reduceat(mix(sets + np.uint64(3)), begin[full])
        xors = np.bitwise_xor.reduceat(mix(sets + np.uint64(7)), begin[full])
        yield pa.record_batch(
            [
                batch.column("doc_id").take(pa.array(full)),
                pa.array(size[full]),
                pa.array(sums.view(np.int64)),
                pa.array(xors.view(np.int64)),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel())
                ),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
        )


def chance_agreements(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected number of buckets in which two disjoint sets of ``n`` and ``m`` shingles store
    equal registers: the product of both minima's densities, summed over the register cells."""
    a, b = n / BUCKETS, m / BUCKETS
    total = np.zeros(len(n))
    for zeros in range(24):
        low, cell = 2.0 ** -(zeros + 1), 2.0 ** -(zeros + 1 + MANTISSA_BITS)
        total += a * b / (a + b) * cell * (np.exp(-(a + b) * low) - np.exp(-(a + b) * 2 * low))
    return BUCKETS * total


def estimate(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collision-corrected Jaccard estimates of register rows, and how many buckets inform each."""
    used = ((left > 0) | (right > 0)).sum(axis=1)
    equal = ((left == right) & (left > 0)).sum(axis=1)
    return np.clip((equal - chance_agreements(n, m)) / np.maximum(used, 1), 0, 1), used


def _plausible(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("ra", "rb")
            )
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
            guess, used = estimate(left, right, n, m)
            slack = 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1)) + 1 / np.maximum(used, 1)
            yield batch.filter(pa.array(guess >= similarity - slack)).select(["a", "b"])

    return run


def plausible_pairs(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of document ids whose registers do not rule out the similarity."""

    def sketch_of(end: str) -> DataFrame:
        return sketches.select(
            F.col("doc_id").alias(end), F.col("registers").alias(f"r{end}"), F.col("n_shingles").alias(f"n{end}")
        )

    met = pairs.join(sketch_of("a"), "a").join(sketch_of("b"), "b")
    return met.mapInArrow(_plausible(similarity), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are separated by ASCII white space and compared with A-Z in lower case. Two
    documents are linked when their shingle sets have a Jaccard similarity of at least
    ``similarity``; ``component_id`` is the smallest id that links reach and ``kept`` marks
    the document that has it. A text of one to four words is a single shingle. Documents with
    a null, empty or blank text have no shingles and are linked with nothing. Other columns
    are ignored, as are rows without a ``doc_id``; rows that repeat one count as one document.
    """
    folder = scratch_dir(docs.sparkSession, "near-duplicates")
    docs = ids_and_texts(docs)
    sketches = store(docs.mapInArrow(sketch_batches, SKETCH), f"{folder}/sketches")
    identity = ["set_a", "set_b", "n_shingles"]
    classes = store(sketches.groupBy(identity).agg(F.min("doc_id").alias("class_id")), f"{folder}/classes")
    members = sketches.select("doc_id", *identity).join(classes, identity).select("doc_id", "n_shingles", "class_id")

    heads = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    groups = linked_groups(
        heads.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bands"),
        docs.select(F.col("doc_id").alias("id"), "text"),
        similarity,
        lambda pairs: plausible_pairs(pairs, sketches, similarity),
    ).select(F.col("vertex").alias("class_id"), F.col("component").alias("component_id"))
    found = members.join(groups, "class_id", "left").groupBy("doc_id")
    found = found.agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component_id", "class_id")).alias("component_id"))
    rows = docs.select("doc_id").distinct().join(found, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).cast("bigint").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
