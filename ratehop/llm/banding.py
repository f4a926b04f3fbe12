"""Groups of similar texts from band keys, without listing the pairs of any bucket.

Texts that share a band key are candidates. Only the components of their links matter, so
the search first compares the members of each bucket with its hub, the member that meets
the most other texts. What such a hub did not link is then compared with the hub's other
members in blocks of fixed size, inside the tasks, which return true links alone. Most
buckets hold a single text; they are ruled out first, before anything is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.llm.shared_keys import in_blocks, with_several_owners
from ratehop.llm.text_arrays import shingle_sets, slices
from ratehop.operators.components import connected_components
from ratehop.session import Scratch

BLOCK_ROWS = 512
COLUMNS = 4096
LINK = "a bigint, b bigint"
IN_BAND = "band bigint, id bigint, size bigint"


def _in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each band of each text."""
    for batch in batches:
        bands = batch.column("bands")
        row = np.repeat(np.arange(batch.num_rows), bands.value_lengths().to_numpy())
        columns = [bands.flatten(), *(pa.array(batch.column(c).to_numpy()[row].astype(np.int64)) for c in ("id", "size"))]
        yield pa.record_batch(columns, names=["band", "id", "size"])


def _similar_pairs(percent: int):
    """Keep pairs whose texts ``ta`` and ``tb`` have similar enough shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "ta"), "tb"):
            (x, i), (y, j) = shingle_sets(batch.column("ta")), shingle_sets(batch.column("tb"))
            pair = np.arange(batch.num_rows)
            row, value = np.concatenate([np.repeat(pair, np.diff(i)), np.repeat(pair, np.diff(j))]), np.concatenate([x, y])
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            common = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=batch.num_rows)
            union = np.diff(i) + np.diff(j) - common
            yield batch.filter(pa.array((common > 0) & (100 * common >= percent * union))).select(["a", "b"])

    return run


def _similar_in_block(percent: int):
    """Links between the two sides of one block that met the same hub and belong to different parts."""

    def run(block: pa.Table) -> pa.Table:
        sets, begin = shingle_sets(block.column("text"))
        row = np.repeat(np.arange(block.num_rows), np.diff(begin))
        values, column, met = np.unique(sets, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(met > 1)
        place = np.full(len(values), -1)
        place[shared] = np.arange(len(shared))
        row, column = row[place[column] >= 0], place[column[place[column] >= 0]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        left = block.column("outside").to_numpy()
        common = np.zeros((left.sum(), (~left).sum()), np.float32)
        for at in range(0, len(shared), COLUMNS):
            a, b = np.searchsorted(column, [at, at + COLUMNS])
            held = np.zeros((block.num_rows, min(COLUMNS, len(shared) - at)), np.float32)
            held[row[a:b], column[a:b] - at] = 1
            common += held[left] @ held[~left].T
        size, (part, ids, hub) = np.diff(begin), (block.column(c).to_numpy() for c in ("part", "id", "hub"))
        union = size[left][:, None] + size[~left][None, :] - common
        linked = (common > 0) & (100 * common >= percent * union) & (part[left][:, None] != part[~left][None, :])
        linked &= hub[left][:, None] == hub[~left][None, :]
        x, y = np.nonzero(linked)
        return pa.table({"a": ids[left][x], "b": ids[~left][y]})

    return run


def linked_groups(
    items: DataFrame,
    texts: DataFrame,
    similarity: float,
    plausible: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Rows ``(vertex, component)`` for every text with a link to another one.

    ``items`` holds ``id``, ``size`` (of its shingle set) and ``bands`` (an array of keys), ``texts``
    holds ``id`` and ``text``; rows that repeat an id count once. Two texts are linked when their sets of five-word shingles have a
    Jaccard similarity of at least ``similarity``, which is checked on the texts.
    ``plausible`` may drop pairs ``(a, b)`` that a cheaper estimate rules out.
    """
    stored = Scratch(items.sparkSession, "linked-groups", "zstd")
    percent = round(100 * similarity)

    # Few bands hold two different texts. The texts' ids are stored before they are joined: Spark then
    # knows their size, and shuffles the large side only where they do not fit a broadcast.
    n_bands = items.agg(F.sum(F.size("bands"))).first()[0] or 0
    met = in_blocks(items.select("id", "size", "bands"), IN_BAND, n_bands, with_several_owners, IN_BAND, _in_bands)
    met = stored(met, "met")
    texts = texts.join(stored(met.select("id").distinct(), "compared"), "id", "left_semi")
    texts = stored(texts.dropDuplicates(["id"]), "texts")
    known = met.join(met.groupBy("band").agg(F.count("*").alias("met")), "band").groupBy("id").agg(F.sum("met").alias("known"))
    hubs = met.join(known, "id").groupBy("band").agg(F.max(F.struct("known", F.expr("-id AS id"), "size")).alias("hub"))
    hubs = stored(hubs.select("band", F.expr("-hub.id AS hub"), F.col("hub.size").alias("hub_size")), "hubs")
    spokes = stored(met.join(hubs, "band").select("id", "size", "hub", "hub_size").distinct(), "spokes")

    fits = F.least("size", "hub_size") >= similarity * F.greatest("size", "hub_size")
    pairs = spokes.where((F.col("id") != F.col("hub")) & fits).select(F.col("id").alias("a"), F.col("hub").alias("b"))

    def text_of(end: str) -> DataFrame:
        return texts.select(F.col("id").alias(end), F.col("text").alias(f"t{end}"))

    both = plausible(pairs).join(text_of("a"), "a").join(text_of("b"), "b").select("a", "b", "ta", "tb")
    links = stored(both.mapInArrow(_similar_pairs(percent), LINK), "links")

    # Texts that a hub met but did not link, against everything else that hub met.
    parts = stored(connected_components(links, "a", "b"), "parts")
    own = parts.select(F.col("vertex").alias("id"), F.col("component").alias("part"))
    of_hub = parts.select(F.col("vertex").alias("hub"), F.col("component").alias("hub_part"))
    members = spokes.where("id <> hub").join(own, "id", "left").join(of_hub, "hub", "left")
    members = members.select("hub", "id", F.coalesce("part", "id").alias("part"), F.coalesce("hub_part", "hub").alias("hub_part"))
    members = stored(members.withColumn("outside", F.col("part") != F.col("hub_part")).drop("hub_part"), "members")
    sizes = members.groupBy("hub").agg(
        F.count("*").alias("n"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("outside") / BLOCK_ROWS).cast("int").alias("outside_blocks"),
    )
    members = stored(members.join(sizes.where("n > 1 AND outside_blocks > 0"), "hub"), "apart")
    # Hubs with few texts share a task's call; the comparison still keeps to one hub.
    few = F.col("n") < BLOCK_ROWS // 8
    calls = -(-members.where(few).count() * 2 // BLOCK_ROWS) or 1
    members = members.withColumn("call", F.when(few, F.pmod(F.xxhash64("hub"), F.lit(calls))).otherwise(F.col("hub")))
    spread = F.xxhash64("id")

    def side(rows: DataFrame, outside: bool) -> DataFrame:
        counts = ["outside_blocks", "blocks"] if outside else ["blocks", "outside_blocks"]
        fixed, every = F.pmod(spread, F.col(counts[0])).cast("int"), F.explode(F.sequence(F.lit(0), F.col(counts[1]) - 1))
        rows = rows.select("call", "hub", "id", "part", F.lit(outside).alias("outside"), fixed.alias("fixed"), every.alias("every"))
        x, y = ("fixed", "every") if outside else ("every", "fixed")
        return rows.select("call", "hub", "id", "part", "outside", F.col(x).alias("x"), F.col(y).alias("y"))

    blocks = side(members.where("outside"), True).union(side(members, False)).join(texts, "id")
    more = stored(blocks.groupBy("call", "x", "y").applyInArrow(_similar_in_block(percent), LINK), "more-links")
    groups = connected_components(links.union(more), "a", "b")
    stored.drop()
    return groups
