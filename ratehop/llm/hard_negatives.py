"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Vectors are laid out along a Hilbert curve through the dimensions that vary most, and stored in blocks
of about a thousand neighbours, one Parquet row each, with the least and greatest value of every
dimension (a zone map). Interval arithmetic bounds the scores that an anchor can reach in a block. A
search first reads the most promising block of each anchor, which shows how good a row must be, and then
every other block that could hold such a row, so its results are those of comparing everything.

Scores are inner products of the components times ``SCALE``, rounded down: whole numbers, exact anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehop.operators.running import numbered
from ratehop.session import scratch_dir

SCALE = 256
MAX_COMPONENT = 1 << 20
BLOCK_ROWS = 1024
GROUP_ANCHORS = 256
CHUNK_BLOCKS = 4096
CURVE_BITS = 8
CURVE_DIMENSIONS = 7
ANY = 1 << 52
MOMENTS = "dimension int, n bigint, total double, squares double, low double, high double"
BLOCK = "block bigint, ids array<bigint>, labels array<bigint>, vectors binary, low array<int>, high array<int>"
NEGATIVE = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
HIT = "anchor_id bigint, positive_id bigint, found_id bigint, score bigint"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below ``2 ** bits`` (one row each).

    Neighbours on the curve are neighbours in space. Going from coarse to fine, each step undoes the
    turns and reflections of the sub-cube a point lies in; a Gray code then orders the cubes.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    place = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> level) & 1
    return place


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as a matrix; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        if not len(sizes) or not sizes.max():
            continue
        rows = _matrix(batch.column("vector"), sizes.max())
        if np.abs(rows).max() > MAX_COMPONENT:
            raise ValueError(f"a vector has a component beyond {MAX_COMPONENT // SCALE}; scores would not be exact")
        found = [rows.sum(0), (rows**2).sum(0), rows.min(0), rows.max(0)]
        columns = [np.arange(len(found[0]), dtype=np.int32), np.full(len(found[0]), len(rows)), *found]
        yield pa.record_batch([pa.array(c) for c in columns], names=["dimension", "n", "total", "squares", "low", "high"])


def _on_curve(dimensions: list[int], low: np.ndarray, high: np.ndarray, width: int):
    """Add each row's place on the curve through ``dimensions``."""
    step = np.maximum(high - low, 1) / ((1 << CURVE_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), width)[:, dimensions] - low) / step
            yield batch.append_column("curve", pa.array(hilbert_index(cells, CURVE_BITS)))

    return run


def _packed(width: int):
    """Blocks of consecutive rows with their zone maps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS).sort_by("vec_id")
                matrix = _matrix(rows.column("vector"), width).astype(np.int32)
                ids, labels = rows.column("vec_id").to_pylist(), rows.column("label").to_pylist()
                columns = [[ids[0]], [ids], [labels], [matrix.tobytes()], [matrix.min(0)], [matrix.max(0)]]
                names = [c.split()[0] for c in BLOCK.split(", ")]
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    return run


class _Asked:
    """The searches of one group of anchors; several may share an anchor."""

    def __init__(self, asked: pa.ListScalar, width: int):
        fields = asked.values
        self.anchor, self.positive, self.label, self.low, self.high = (
            fields.field(c).to_numpy(zero_copy_only=False) for c in ("anchor_id", "positive_id", "label", "low", "high")
        )
        self.anchors, first, self.row = np.unique(self.anchor, return_index=True, return_inverse=True)
        self.vectors = _matrix(fields.field("vector").take(pa.array(first)), width)


def _chosen(width: int, alike: bool, promising: bool):
    """Which blocks a group must read: the ``promising`` ones first, then all others that can hold a result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, asked, zones in zip(*(batch.column(c) for c in ("group", "asked", "zones"))):
                of, zones = _Asked(asked, width), zones.values
                low, high = (zones.field(c).flatten().to_numpy().reshape(-1, width).T for c in ("low", "high"))
                up, down = np.maximum(of.vectors, 0), np.minimum(of.vectors, 0)
                least, most = (up @ low + down @ high)[of.row], (up @ high + down @ low)[of.row]
                first, last = (zones.field(c).to_numpy()[None, :] for c in ("first_label", "last_label"))
                label = of.label[:, None]
                fits = (first <= label) & (label <= last) if alike else (first != label) | (last != label)
                fits &= (most >= of.low[:, None]) & (least <= of.high[:, None])
                best = np.where(fits, most, -np.inf).argmax(1)
                read = np.zeros(fits.shape[1], bool)
                read[best[fits.any(1)]] = True
                blocks = zones.field("block").filter(pa.array(read if promising else fits.any(0) & ~read))
                yield pa.record_batch([pa.repeat(group, len(blocks)), blocks], names=["group", "block"])

    return run


def _hits(width: int, alike: bool, k: int):
    """The best ``k`` rows of a block for each search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, labels, vectors in zip(*(batch.column(c) for c in ("asked", "ids", "labels", "vectors"))):
                of = _Asked(asked, width)
                ids, labels = ids.values.to_numpy(), labels.values.to_numpy()
                rows = np.frombuffer(vectors.as_py(), np.int32).reshape(len(ids), width).astype(float)
                score = (of.vectors @ rows.T)[of.row]
                fits = (labels == of.label[:, None]) == alike
                fits &= (score >= of.low[:, None]) & (score <= of.high[:, None]) & (ids != of.anchor[:, None])
                best = np.argsort(np.where(fits, -score, np.inf), axis=1, kind="stable")[:, :k]
                search, column = np.nonzero(np.take_along_axis(fits, best, 1))
                at = best[search, column]
                columns = [of.anchor[search], of.positive[search], ids[at], score[search, at].astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in HIT.split(", ")])

    return run


class BlockIndex:
    """Vectors in blocks along a Hilbert curve, and the anchors among them in groups of neighbours."""

    def __init__(self, rows: DataFrame, is_anchor: Column):
        self.spark = rows.sparkSession
        self.folder = scratch_dir(self.spark, "vector-blocks")
        finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        beyond = F.lit(2.0 * MAX_COMPONENT)
        whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(SCALE * x.cast("double"), beyond), -beyond)).cast("int"))
        kept = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
        kept = kept.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"))
        kept = self.stored(kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
        moments = kept.select("vector").mapInArrow(_moments, MOMENTS).groupBy("dimension")
        moments = moments.agg(*[F.expr(f"{f}({c}) AS {c}") for c, f in zip(("n", "total", "squares", "low", "high"), ("sum", "sum", "sum", "min", "max"))])
        found = moments.orderBy("dimension").toPandas()  # one row per dimension
        self.width = max(len(found), 1)
        varied = (found["squares"] / found["n"] - (found["total"] / found["n"]) ** 2).to_numpy()
        dimensions = sorted(np.argsort(-varied, kind="stable")[:CURVE_DIMENSIONS].tolist()) or [0]
        low, high = (found[c].to_numpy()[dimensions] if len(found) else np.zeros(1) for c in ("low", "high"))

        placed = kept.mapInArrow(_on_curve(dimensions, low, high, self.width), "vec_id bigint, label bigint, vector array<int>, curve bigint")
        placed = placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
        rows = self.stored(placed, "rows")
        self.blocks = self.stored(rows.mapInArrow(_packed(self.width), BLOCK), "blocks")
        zone = F.struct("block", "low", "high", F.array_min("labels").alias("first_label"), F.array_max("labels").alias("last_label"))
        self.chunks = -(-self.blocks.count() // CHUNK_BLOCKS)
        chunk = F.pmod(F.xxhash64("block"), F.lit(max(self.chunks, 1))).alias("chunk")
        self.zones = self.stored(self.blocks.groupBy(chunk).agg(F.collect_list(zone).alias("zones")), "zones")
        anchors = numbered(rows.where(is_anchor), [], ["curve", "vec_id"])
        group = F.expr(f"(place - 1) div {GROUP_ANCHORS} AS group")
        self.anchors = self.stored(anchors.select(group, F.col("vec_id").alias("anchor_id"), "label", "vector"), "anchors")

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def best(self, searches: DataFrame, alike: bool, k: int, name: str) -> DataFrame:
        """The ``k`` rows with the highest scores between ``low`` and ``high`` for each search, with their rank.

        Searches are rows ``group, anchor_id, positive_id, label, vector, low, high``; ``alike`` asks for rows of the
        anchor's label, otherwise for those of all others. Equal scores rank by id.
        """
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")

        def read(searches: DataFrame, promising: bool) -> DataFrame:
            asked = searches.groupBy("group").agg(F.collect_list(F.struct("anchor_id", "positive_id", "label", "vector", "low", "high")).alias("asked"))
            asked = self.stored(asked, f"{name}-{promising}")
            every = asked.withColumn("chunk", F.explode(F.expr(f"sequence(0L, {self.chunks - 1}L)")))
            needed = every.join(self.zones, "chunk").mapInArrow(_chosen(self.width, alike, promising), "group bigint, block bigint")
            pairs = needed.join(asked, "group").join(self.blocks.drop("low", "high"), "block")
            hits = pairs.select("asked", "ids", "labels", "vectors").mapInArrow(_hits(self.width, alike, k), HIT)
            return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

        first = self.stored(read(searches, True), f"{name}-first")
        floor = first.where(F.col("rank") == k).select("anchor_id", "positive_id", F.col("score").alias("floor"))
        rest = searches.join(floor, ["anchor_id", "positive_id"], "left").withColumn("low", F.greatest("low", "floor")).drop("floor")
        both = first.drop("rank").union(read(rest, False).drop("rank"))
        return self.stored(both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), name)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (``vec_id``, ``embedding``, ``label``).

    The positives of an anchor are the ``positives`` other rows of its label that score highest with it. For each
    of them, the ``negatives`` best rows of other labels are returned whose score lies between ``least`` and
    ``most`` percent of the positive's, best first, equal scores by ``vec_id``; fewer where there are fewer.
    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. Rows with a null id or label, or a null vector, take no part, nor do
    vectors with a null, infinite or NaN component. An empty vector scores 0 with everything, a shorter one counts as
    filled up with zeros. Of rows that repeat an id, the one with the smallest label and vector counts. A component beyond
    4,096 stops the run, as its scores would not be exact. Other columns are ignored; no rows give none.
    """
    index = BlockIndex(rows, is_anchor)
    if not index.chunks:
        return index.spark.createDataFrame([], NEGATIVE)
    everything = {"positive_id": F.col("anchor_id"), "low": F.lit(-ANY), "high": F.lit(ANY)}
    good = index.best(index.anchors.withColumns(everything), True, positives, "positives")
    good = good.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    bounds = {"low": F.ceil(F.col("positive_score") * least / 100), "high": F.floor(F.col("positive_score") * most / 100)}
    searches = index.anchors.join(good, "anchor_id").withColumns(bounds).where("low <= high").drop("positive_score")
    found = index.best(searches, False, negatives, "negatives").join(good, ["anchor_id", "positive_id"])
    columns = ["anchor_id", "positive_id", F.col("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return found.select(columns)
