"""Token sequences of related documents: a sharded BM25 index packs each window.

Documents are encoded once and laid out by a signature, the smallest hash of their words, so
that those with rare words in common tend to meet. Consecutive documents form shards of
bounded size with an inverted index each. A window starts with a seed document; its best
unused neighbours by BM25 follow until the window is full. The document that reaches past the
end is cut there and opens the next window as its seed, so only a shard's last window is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import mix, slices
from ratehop.llm.word_tokens import tokenizer_path, word_encoder
from ratehop.session import scratch_dir, table_path

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 4 << 20
COMMON = 8  # terms that one document in so many has are kept as full rows
K1, B = 1.2, 0.75
ENCODED = "doc_id bigint, signature bigint, ids binary"
PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _encoded(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("packing needs a tokenizer with at most 65,536 ids")
        end = np.array([end_id], np.uint16).tobytes()
        for batch in slices(batches):
            ids, begin, hashes, first = encoder.encode(batch.column("text"))
            ids = ids.astype(np.uint16)
            signature = np.zeros(batch.num_rows, np.uint64)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                signature[full] = np.minimum.reduceat(mix(hashes), first[full])
            rows = [ids[a:b].tobytes() + end for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(signature.view(np.int64)), pa.array(rows, pa.binary())],
                names=["doc_id", "signature", "ids"],
            )

    return run


class Index:
    """Inverted index of one shard, with BM25 weights in its postings."""

    def __init__(self, docs: list[np.ndarray]):
        size = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), size)
        pairs, count = np.unique(owner << 32 | np.concatenate(docs).astype(np.int64), return_counts=True)
        self.doc, self.term = pairs >> 32, pairs & 0xFFFFFFFF
        self.first = np.searchsorted(self.doc, np.arange(len(docs) + 1))
        met = np.bincount(self.term)
        rarity = np.log1p((len(docs) - met + 0.5) / (met + 0.5))
        norm = K1 * (1 - B + B * size / size.mean())
        self.weight = rarity[self.term] * count * (K1 + 1) / (count + norm[self.doc])
        self.weight[met[self.term] < 2] = 0  # nobody else has the term
        order = np.argsort(self.term, kind="stable")
        self.posting_doc, self.posting_weight = self.doc[order], self.weight[order]
        self.posting_first = np.concatenate([[0], np.cumsum(met)])
        common = np.flatnonzero(met > max(1, len(docs) // COMMON))
        self.row = np.full(len(met), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        held = self.row[self.term] >= 0
        self.rows[self.row[self.term[held]], self.doc[held]] = self.weight[held]
        self.met = met

    def neighbours(self, doc: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share a term with the document, best first by all its terms."""
        terms = self.term[self.first[doc] : self.first[doc + 1]]
        terms = terms[self.met[terms] > 1]
        row = self.row[terms]
        score = np.ones(np.count_nonzero(row >= 0), np.float32) @ self.rows[row[row >= 0]]
        begin, size = self.posting_first[terms[row < 0]], self.met[terms[row < 0]]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        score = score + np.bincount(self.posting_doc[at], self.posting_weight[at], len(free))
        score[~free] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def packing_order(docs: list[np.ndarray], window: int = WINDOW) -> list[int]:
    """The order in which a shard's documents are laid end to end."""
    index, free, order, filled, following = Index(docs), np.ones(len(docs), bool), [], 0, 0
    queue = iter(())
    while len(order) < len(docs):
        best = next((d for d in queue if free[d]), None)
        alone = best is None
        if alone:
            while not free[following]:
                following += 1
            best = following
        free[best] = False
        order.append(int(best))
        before, filled = filled, filled + len(docs[best])
        reaches_on = filled % window and filled // window > before // window
        if alone or before % window == 0 or reaches_on:
            queue = iter(index.neighbours(best, free))
    return order


def _packed(window: int, shard_tokens: int):
    def pieces(doc_ids: list[int], docs: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        rows, at = [], 0
        for i in packing_order(docs, window):
            start, ids = 0, docs[i].astype("<u4")
            while start < len(ids):
                length = min(len(ids) - start, window - at % window)
                place = (first_sequence + at // window, at % window)
                rows.append((doc_ids[i], start, length, len(ids), *place, ids[start : start + length].tobytes()))
                start, at = start + length, at + length
        names = [c.split()[0] for c in PIECE.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.record_batch(columns, names=names), first_sequence - (-at // window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, docs, held = [], [], 0
        for batch in slices(batches, "ids"):
            doc_ids += batch.column("doc_id").to_pylist()
            docs += [np.frombuffer(x, np.uint16) for x in batch.column("ids").to_pylist()]
            held += sum(len(d) for d in docs[-batch.num_rows :])
            if held >= shard_tokens:
                out, sequence = pieces(doc_ids, docs, sequence)
                yield out
                doc_ids, docs, held = [], [], 0
        if docs:
            yield pieces(doc_ids, docs, sequence)[0]

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` ids.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (of the piece in its sequence) and ``ids`` (little-endian, 32 bits
    each). A document is its text's ids and ``end_id``, so a null or empty text is one id; each
    id is in exactly one piece. Documents without a free neighbour are followed by the next one
    in signature order. ``tokenizer`` is a tokenizer file, with at most 65,536 ids, that
    every executor can read.
    """
    docs = ids_and_texts(docs)
    # Stored first: a range partitioning reads its input twice, once to find the ranges.
    path = scratch_dir(docs.sparkSession, "encoded-documents")
    docs.mapInArrow(_encoded(tokenizer, end_id), ENCODED).write.parquet(path)
    encoded = docs.sparkSession.read.parquet(path)
    laid_out = encoded.repartitionByRange("signature", "doc_id").sortWithinPartitions("signature", "doc_id")
    return laid_out.mapInArrow(_packed(window, shard_tokens), PIECE)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table, with a checksum in place of the ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
