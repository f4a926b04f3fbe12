"""Grouping of very many small rows by a key: hashes that two texts share, or pieces of one document.

Most keys of a text table have few rows, so a group or a join row for each would cost far more than
the work on it. Rows are dealt by key into blocks instead and travel packed in arrays; each block is
sorted inside a task. The number of blocks grows with the rows, so a block keeps its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratehop.llm.text_arrays import mix

BLOCK_ROWS = 1 << 19
Batches = Iterator[pa.RecordBatch]


def _packed(rows: Callable[[Batches], Batches], blocks: int):
    """One row for each block that has rows, with an array for each column; equal rows count once."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        table = table.group_by(table.column_names, use_threads=False).aggregate([])
        block = (mix(table.column(0).to_numpy().view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        own, begin = np.unique(block[order], return_index=True)
        offsets = pa.array(np.append(begin, len(order)).astype(np.int32))
        columns = [pa.ListArray.from_arrays(offsets, pa.array(c.to_numpy()[order])) for c in table.columns]
        return pa.record_batch([pa.array(own), *columns], names=["block", *table.column_names])

    def run(batches: Batches) -> Batches:
        held, n = [], 0
        for batch in rows(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield pack(held)
                held, n = [], 0
        if n:
            yield pack(held)

    return run


def in_blocks(
    source: DataFrame,
    schema: str,
    expected: int,
    work: Callable[[pa.Table], pa.Table],
    result: str,
    rows: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """``work`` on blocks of distinct rows; all rows with the same key are in one block.

    ``rows`` turns batches of ``source`` into rows of ``schema``: whole numbers without nulls, first the
    key, a ``bigint``. ``expected`` is about how many there are, ``result`` the schema that ``work`` returns.
    """

    def run(block: pa.Table) -> pa.Table:
        return work(pa.table({c: block.column(c).combine_chunks().flatten() for c in block.column_names[1:]}))

    arrays = ", ".join("{} array<{}>".format(*field.split()) for field in schema.split(", "))
    packed = source.mapInArrow(_packed(rows, expected // BLOCK_ROWS + 1), f"block bigint, {arrays}")
    return packed.groupBy("block").applyInArrow(run, result)


def with_several_owners(rows: pa.Table) -> pa.Table:
    """Distinct rows whose key, the first column, has two owners or more in the second."""
    key, owner = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    several = np.minimum.reduceat(owner, head) < np.maximum.reduceat(owner, head)
    rows = rows.take(pa.array(order[np.repeat(several, np.diff(np.append(head, len(key))))]))
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
