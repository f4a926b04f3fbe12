"""Token ids stored as Re-Pair grammars, with random access to every document.

The ids of consecutive documents form a block. Each round counts the block's neighbouring
pairs and replaces all frequent ones, left to right, by new symbols, until a round saves
too little. A block is stored as one Parquet row:

* ``doc_ids``, ``symbol_start``, ``token_start`` (int64): its documents and where they begin in the
  compressed and in the plain sequence, with one more entry for the end of the last;
* ``left``, ``right``, ``length`` (uint32): rule ``k`` stands for two symbols and ``length`` ids;
  symbols below ``n_ids`` are token ids, symbol ``n_ids + k`` is rule ``k``;
* ``symbols`` (uint32): the compressed sequence.

No rule crosses a document's end, so one document is expanded from its own symbols alone.
All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import slices
from ratehop.llm.word_tokens import tokenizer_path, word_encoder
from ratehop.session import scratch_dir, table_path

END_ID = 2
BLOCK_TOKENS = 1 << 20
MIN_COUNT = 8
MIN_SAVING = 0.02
ARRAYS = {"doc_ids": "<i8", "symbol_start": "<i8", "token_start": "<i8", "left": "<u4", "right": "<u4", "length": "<u4", "symbols": "<u4"}
BLOCK = "block int, first_doc bigint, n_tokens bigint, n_ids int, " + ", ".join(f"{name} binary" for name in ARRAYS)
READ = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class Grammar(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    symbols: np.ndarray
    kept: np.ndarray  # where each symbol began in the plain sequence


def compress(ids: np.ndarray, last: np.ndarray, n_ids: int, min_count: int = MIN_COUNT) -> Grammar:
    """Re-Pair over ``ids``; ``last`` marks ids that end a document. ``n_ids`` exceeds every id."""
    symbols, kept, last = ids.astype(np.int64), np.arange(len(ids)), last.copy()
    pairs, sizes = [np.zeros(0, np.int64)], np.ones(n_ids, np.int64)
    while len(symbols) > 1:
        codes = symbols[:-1] << 32 | symbols[1:]
        codes[last[:-1]] = -1
        ordered = np.sort(codes)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        often = np.diff(np.append(first, len(ordered))) >= min_count
        frequent = ordered[first[often]]
        frequent = frequent[frequent >= 0]
        if not len(frequent):
            break
        place = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
        hit = frequent[place] == codes
        run_start = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), np.arange(len(hit)), -1))
        taken = np.flatnonzero(hit & ((np.arange(len(hit)) - run_start) % 2 == 0))
        if len(taken) < MIN_SAVING * len(symbols):
            break
        used, rule = np.unique(place[taken], return_inverse=True)
        symbols[taken] = len(sizes) + rule
        last[taken] = last[taken + 1]
        pairs.append(frequent[used])
        sizes = np.concatenate([sizes, sizes[frequent[used] >> 32] + sizes[frequent[used] & 0xFFFFFFFF]])
        stays = np.ones(len(symbols), bool)
        stays[taken + 1] = False
        symbols, kept, last = symbols[stays], kept[stays], last[stays]
    rules = np.concatenate(pairs)
    return Grammar(rules >> 32, rules & 0xFFFFFFFF, sizes[n_ids:], symbols, kept)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, n_ids: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.int64)
    while (rule := symbols >= n_ids).any():
        place = np.arange(len(symbols)) + np.cumsum(rule) - rule
        out = np.empty(len(symbols) + int(rule.sum()), np.int64)
        of_rule = symbols[rule] - n_ids
        out[place] = symbols
        out[place[rule]] = left[of_rule]
        out[place[rule] + 1] = right[of_rule]
        symbols = out
    return symbols.astype(np.uint32)


def _block(number: int, doc_ids: list[int], parts: list[np.ndarray], n_ids: int) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    token_start = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    last = np.zeros(len(ids), bool)
    last[token_start[1:] - 1] = True
    grammar = compress(ids, last, n_ids)
    columns = grammar._asdict() | {
        "doc_ids": np.array(doc_ids),
        "token_start": token_start,
        "symbol_start": np.searchsorted(grammar.kept, token_start),
    }
    packed = [pa.array([np.ascontiguousarray(columns[name], kind).tobytes()]) for name, kind in ARRAYS.items()]
    head = {"block": pa.int32(), "first_doc": pa.int64(), "n_tokens": pa.int64(), "n_ids": pa.int32()}
    values = [pa.array([x], kind) for x, kind in zip((number, doc_ids[0], len(ids), n_ids), head.values())]
    return pa.record_batch([*values, *packed], names=[*head, *ARRAYS])


def _encoded(path: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        n_ids = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        doc_ids, parts, held, number = [], [], 0, 0
        for batch in slices(batches):
            ids, begin, _, _ = encoder.encode(batch.column("text"))
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.append(ids[begin[i] : begin[i + 1]], np.uint32(end_id)))
                held += len(parts[-1])
                if held >= block_tokens:
                    yield _block(number, doc_ids, parts, n_ids)
                    doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield _block(number, doc_ids, parts, n_ids)

    return run


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) below the new folder ``path``.

    Files, their blocks (numbered in each ``shard``) and documents follow ascending ``doc_id``. Every document ends with ``end_id``; a
    null or empty text is that id alone. An empty table gives a folder without blocks.
    ``tokenizer`` is a tokenizer file that every executor can read.
    """
    docs = ids_and_texts(docs)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(_encoded(tokenizer, end_id, block_tokens), BLOCK)
    blocks.withColumn("shard", F.spark_partition_id()).write.option("compression", "zstd").parquet(path)


def document_tokens(block: dict, index: int) -> np.ndarray:
    """The ids of one document of a block, expanded from its own symbols."""
    arrays = {name: np.frombuffer(block[name], kind) for name, kind in ARRAYS.items()}
    a, b = arrays["symbol_start"][index : index + 2]
    return expand(arrays["symbols"][a:b], arrays["left"], arrays["right"], block["n_ids"])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            arrays = {name: np.frombuffer(block[name], kind) for name, kind in ARRAYS.items()}
            ids = expand(arrays["symbols"], arrays["left"], arrays["right"], block["n_ids"]).astype("<u4")
            at, raw = arrays["token_start"], memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            columns = [arrays["doc_ids"], at[:-1] + block["block_start"], np.diff(at), np.array(sums, np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in READ.split(", ")])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.schema(f"{BLOCK}, shard int").parquet(path)
    shards = blocks.groupBy("shard").agg(F.min("first_doc").alias("low"), F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    in_shard = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    places = blocks.select("shard", "block", F.coalesce(in_shard, F.lit(0)).alias("in_shard")).join(shards, "shard")
    places = places.select("shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("block_start"))
    return blocks.join(places, ["shard", "block"]).mapInArrow(_decoded, READ)


def document_token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of the ``documents`` table and read every document back."""
    path = scratch_dir(spark, "token-grammar")
    write_tokens(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer_path())
    return read_tokens(spark, path)
