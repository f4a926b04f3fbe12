"""The prefix trie of conversations: every distinct beginning, with how many share it.

The turns of a conversation are laid out in columns, eight at a time, and one SQL ``ROLLUP`` over these
columns aggregates all prefixes together; ``grouping_id`` tells how many turns a row stands for. Longer
conversations continue in further rows of eight, each keyed by the trie node before it.

A node belongs to its smallest conversation. A conversation then owns a whole tail of its path, so one
number per conversation, the words it inherits from smaller ones, is enough to add up what a subtree
saves: a second rollup sums it, and no node is ever sent to all of its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.operators.joins import salted_join
from ratehop.operators.running import running_totals
from ratehop.session import scratch_dir

BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
PART = pa.schema({"node": pa.string(), "first": pa.int64(), "ids": pa.string()})


def _mark(depth, turn, other: bool = False):
    """What a turn adds to the key of every prefix that holds it; two of them make 128 bits."""
    return F.xxhash64(turn, depth, F.lit("b")) if other else F.xxhash64(depth, turn)


def _node(depth, a, b):
    return F.concat_ws(":", *[c.cast("string") for c in (depth, a, b)])


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of up to eight turns, ``conv_id, block, t1..t8``, and the key of the prefix before them."""
    slot = (F.col("depth") - 1) % BLOCK
    columns = [F.max(F.when(slot == i, F.col("said"))).alias(name) for i, name in enumerate(TURNS)]
    marks = [F.bit_xor(_mark(F.col("depth"), F.col("said"), other)).alias(name) for name, other in (("a", False), ("b", True))]
    rows = turns.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK} AS block")).agg(*columns, *marks)
    silent = conversations.join(turns.select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")
    )
    rows = rows.unionByName(silent, allowMissingColumns=True)
    rows = running_totals(rows, ["conv_id"], ["block"], {"upto_a": (F.bit_xor, F.col("a")), "upto_b": (F.bit_xor, F.col("b"))})
    before = [F.col(f"upto_{c}").bitwiseXOR(F.col(c)).alias(f"before_{c}") for c in "ab"]
    return rows.select("conv_id", "block", *TURNS, *before)


def _prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """One row per distinct prefix: ``node``, ``parent`` (null for the root), ``depth`` and the ``measures``."""
    names = ", ".join(TURNS)
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, before_a, before_b, {names}, {BLOCK} - bit_count(grouping_id()) AS level, {measures}
            FROM {{blocks}} GROUP BY block, before_a, before_b, ROLLUP({names})""",
        blocks=blocks,
    )
    # Shorter conversations leave columns empty, and a later block's start is the end of the one before.
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    rolled = rolled.where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    depth = F.col("block") * BLOCK + F.col("level")
    ends = {}
    for c, other in (("a", False), ("b", True)):
        upto = F.col(f"before_{c}")
        for i, name in enumerate(TURNS):
            at = F.col("block") * BLOCK + i + 1
            upto = upto.bitwiseXOR(F.when(F.col(name).isNull(), F.lit(0)).otherwise(_mark(at, F.col(name), other)))
        ends[c] = upto, upto.bitwiseXOR(_mark(depth, last, other))
    parent = F.when(depth > 0, _node(depth - 1, ends["a"][1], ends["b"][1]))
    kept = [c for c in rolled.columns if c not in ("block", "before_a", "before_b", "level", *TURNS)]
    return rolled.select(_node(depth, ends["a"][0], ends["b"][0]).alias("node"), parent.alias("parent"), depth.alias("depth"), *kept)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of sorted rows as text, one row for each node of a batch."""
    for batch in batches:
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
        runs = [(node, [i for _, i in run]) for node, run in groupby(rows, itemgetter(0))]
        found = [(node, ids[0], ",".join(map(str, ids))) for node, ids in runs]
        yield pa.RecordBatch.from_pylist([dict(zip(("node", "first", "ids"), f)) for f in found], PART)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which arrive sorted and in parts."""
    parts = (row for batch in batches for row in batch.to_pylist())
    for node, run in groupby(parts, itemgetter("node")):
        digest = hashlib.sha256(next(run)["ids"].encode())
        for part in run:
            digest.update(f",{part['ids']}".encode())
        yield pa.record_batch([[node], [digest.hexdigest()]], names=["node", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, conv_id``. Only the joined ids of a node meet in one task, as a stream."""
    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = parts.mapInArrow(_joined_ids, "node string, first bigint, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    A node is a distinct sequence of first turns; the root, of depth 0, is the empty one. Columns: ``conv_id``,
    the smallest conversation that begins so; ``depth``; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes below or at this one; ``saved_tokens``, the words that need
    no second copy when the subtree stores each turn once; and ``ends_sha256``, a digest of the ids
    (ascending, joined by commas) of conversations that end here.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; repeated rows are repeated
    turns. Null roles and texts count as empty. Rows without a ``conv_id`` and other columns are ignored.
    ``conversations`` may name further ids (``conv_id``), which have no turns. Without any
    conversation there is no row.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "conversation-trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text)
    said = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    counted = {"depth": (F.sum, F.lit(1).cast("bigint")), "upto": (F.sum, F.col("words"))}
    placed = running_totals(rows.withColumns({"said": said, "words": words}), ["conv_id"], ["turn", "role", "text"], counted)
    placed = stored(placed.select("conv_id", "depth", "said", "words", (F.col("upto") - F.col("words")).alias("before")), "turns")
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    ids = stored(ids.distinct(), "conversations")
    blocks = stored(_blocks(placed, ids), "blocks")

    owned = stored(_prefixes(blocks, "min(conv_id) AS conv_id"), "owned")
    families = owned.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    families = stored(owned.select("node", "conv_id").join(families, "node", "left"), "families")
    first = owned.groupBy("conv_id").agg(F.min_by(F.struct("depth", "parent"), "depth").alias("first"))
    first = stored(first.select("conv_id", F.col("first.depth").alias("owns_from"), F.col("first.parent").alias("node")), "first")
    above = families.select("node", F.col("conv_id").alias("above"))
    heads = salted_join(first.where("node IS NOT NULL"), above, "node").select("conv_id", "above")

    # What a conversation inherits, and where it ends.
    marks = [F.bit_xor(_mark(F.col("depth"), F.col("said"), other)) for other in (False, True)]
    paths = placed.join(first.select("conv_id", "owns_from"), "conv_id", "left").groupBy("conv_id")
    paths = paths.agg(
        F.sum(F.when(F.col("depth") >= F.col("owns_from"), 0).otherwise(F.col("words"))).alias("inherited"),
        _node(F.max("depth"), *marks).alias("end"),
    )
    leaves = families.where("n_children IS NULL").select("conv_id", F.lit(1).alias("leaf"))
    known = ids.join(paths, "conv_id", "left").join(leaves, "conv_id", "left").join(first.drop("node"), "conv_id", "left")
    known = known.join(heads, "conv_id", "left").fillna({"inherited": 0, "end": "0:0:0", "leaf": 0})
    known = stored(known, "known")

    sums = "count(*) AS n_convs, min(conv_id) AS conv_id, sum(inherited) AS inherited_by_all, sum(leaf) AS n_leaves"
    nodes = _prefixes(blocks.join(known.select("conv_id", "inherited", "leaf"), "conv_id"), sums)
    nodes = nodes.join(families.select("node", "n_children"), "node").join(_end_digests(known.select(F.col("end").alias("node"), "conv_id")), "node", "left")
    nodes = nodes.join(known.select("conv_id", "inherited", "owns_from", "above"), "conv_id")
    nodes = nodes.join(placed.select("conv_id", "depth", "before"), ["conv_id", "depth"], "left")
    shared = (F.col("n_convs") - 1) * F.coalesce("before", F.lit(0))
    return nodes.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("owns_from"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves",
        (F.col("inherited_by_all") - F.col("inherited") - shared).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
