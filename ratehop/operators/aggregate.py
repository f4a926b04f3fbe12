"""Grouping operators.

All of them are declarative ``groupBy`` aggregates, so Spark plans a partial
(map-side) aggregate before the shuffle: a movie holding a large share of the ratings
costs one partial row per map task, not one shuffled row per rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; repeated rows all count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rating_stats(df: DataFrame, keys: str | Sequence[str] = "movie_id", value: str = "rating") -> DataFrame:
    """``review_count``, ``rating_sum`` and ``avg_rating`` (a double-precision mean) per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(v).alias("rating_sum"),
        F.avg(v).alias("avg_rating"),
    )


def mean_by_key(df: DataFrame, keys: str | Sequence[str] = "movie_id", value: str = "rating", name: str = "avg_rating") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))


def first_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of its row that comes first by ``order``.

    ``min_by`` over a struct keeps one candidate per key in each partial aggregate, so
    a key with many rows never gathers them in one place.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(key).agg(picked.alias("_first")).select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


def sorted_bag(df: DataFrame, key: str, value: str, name: str, *, expand: bool = True) -> DataFrame:
    """One row per key with every value of the key (repeats kept) in an ascending array.

    Values are first counted per (key, value), so repeats travel through the shuffle as
    one row with a count. With ``expand=True`` the array is rebuilt with ``array_repeat``;
    the result for a key is then a single array as long as its row count, which suits
    keys with bounded bags. ``expand=False`` returns the sorted runs instead, an array of
    ``(v, n)`` structs whose length is the number of distinct values, for keys that may
    hold a large share of the rows.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    runs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    grouped = counted.groupBy(key).agg(runs.alias("_runs"))
    if not expand:
        return grouped.select(key, F.col("_runs").alias(name))
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))
    return grouped.select(key, expanded.alias(name))
