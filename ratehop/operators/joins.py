"""Joins that stay balanced when one key holds a large share of the rows.

Equi-joins shuffle both sides on the key, so every row of a key lands in one task. When
a single movie or account holds a sizeable fraction of a table, that task becomes the
whole job. :func:`salted_join` spreads the rows of such *hot* keys over several salt
buckets and copies the matching rows of the other side into each bucket.

Hot keys are found exactly: a pre-aggregated count per key, kept when the key holds at
least ``min_share`` of all rows. At most ``1 / min_share`` keys can qualify, so the hot
list has a proven size bound and is safe to broadcast. When the other side itself is
measured to be small enough, it is broadcast instead and nothing needs salting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.operators.sizing import fits_broadcast

DEFAULT_HOT_SHARE = 0.002


def shuffle_width(spark) -> int:
    """The number of shuffle partitions the session plans with."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE, *, max_salts: int | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df``, with the number of salt
    buckets each needs (``key``, ``_salts``). At most ``1/min_share`` keys qualify.

    A key gets about as many buckets as the number of average shuffle partitions its rows
    would fill, so a key holding a third of the data is spread over a third of the
    partitions, however large the cluster. The per-key counts are computed once (a
    partial aggregate, kept in memory while the total and the hot keys are read from
    it); the returned frame is a small local table of at most ``1/min_share`` rows.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    spark = df.sparkSession
    width = shuffle_width(spark)
    cap = max_salts or width
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).persist()
    try:
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        per_partition = max(total / width, 1.0)
        salts = F.least(F.lit(cap), F.greatest(F.lit(2), F.ceil(F.col("_rows") / F.lit(per_partition)))).cast("int")
        rows = counts.where(F.col("_rows") >= F.lit(total * min_share)).select(key, salts.alias("_salts")).collect()
    finally:
        counts.unpersist()
    key_type = df.schema[key].dataType.simpleString()
    return spark.createDataFrame([tuple(r) for r in rows], f"{key} {key_type}, _salts int")


def _with_salts(hot: DataFrame) -> DataFrame:
    if "_salts" in hot.columns:
        return hot
    return hot.withColumn("_salts", F.lit(shuffle_width(hot.sparkSession)).cast("int"))


def salt_rows(big: DataFrame, key: str, hot: DataFrame, spread=None) -> DataFrame:
    """Add ``_salt``: a bucket in ``[0, _salts)`` for rows of hot keys, 0 for all others.

    ``spread`` is the hash input; by default the whole row mixed with its position, so
    identical rows of one key still spread.
    """
    flagged = big.join(F.broadcast(_with_salts(hot)), key, "left")
    if spread is None:
        spread = F.xxhash64(*[F.col(c) for c in big.columns], F.monotonically_increasing_id())
    bucket = F.pmod(spread, F.col("_salts"))
    return flagged.withColumn("_salt", F.coalesce(bucket, F.lit(0)).cast("int")).drop("_salts")


def replicate_rows(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_salt``: one copy of each row of a hot key per bucket, bucket 0 for all others."""
    flagged = small.join(F.broadcast(_with_salts(hot)), key, "left")
    copies = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    return flagged.withColumn("_salt", F.explode(copies).alias("_salt")).drop("_salts")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: DataFrame | Callable[[], DataFrame] | None = None,
    min_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Equi-join on ``key`` that stays balanced when a few keys of ``big`` hold many rows.

    When ``small`` is measured to fit under the session's broadcast threshold it is
    broadcast: ``big`` is then never shuffled, so its hot keys cost nothing extra.
    Otherwise each hot key of ``big`` is spread over its own number of salt buckets (see
    :func:`hot_keys`) and the matching rows of ``small`` are copied into each bucket. ``how`` may be ``inner``, ``left``,
    ``left_semi`` or ``left_anti`` (``big`` is the left side; each of its rows meets every
    matching ``small`` row exactly once). ``hot`` may pass a precomputed hot-key frame, or a
    function that makes one when it is needed.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    if fits_broadcast(small):
        return big.join(F.broadcast(small), key, how)
    if callable(hot):
        hot = hot()
    elif hot is None:
        hot = hot_keys(big, key, min_share)
    joined = salt_rows(big, key, hot).join(replicate_rows(small, key, hot), [key, "_salt"], how)
    return joined.drop("_salt")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
    *,
    expand: bool = True,
) -> DataFrame:
    """Full outer grouping: every key of either side with both sorted value bags.

    A side with no rows for a key gives an empty array, never NULL. ``expand=False``
    returns each bag as sorted ``(v, n)`` runs (see :func:`sorted_bag`).
    """
    from ratehop.operators.aggregate import sorted_bag

    lbag = sorted_bag(left, key, left_value, left_name, expand=expand)
    rbag = sorted_bag(right, key, right_value, right_name, expand=expand)
    joined = lbag.join(rbag, key, "full_outer")
    ltype = lbag.schema[left_name].dataType.elementType.simpleString()
    rtype = rbag.schema[right_name].dataType.elementType.simpleString()
    return joined.select(
        key,
        F.coalesce(F.col(left_name), F.array().cast(f"array<{ltype}>")).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(f"array<{rtype}>")).alias(right_name),
    )


def semi_join(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (each row once, however many matches)."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_anti")
