"""Approximate per-key summaries with bounded memory.

* Distinct counts: HyperLogLog sketches (``hll_sketch_agg``), which keep a short list of
  hashed values while a key has few distinct values (so small counts come out exact up
  to rare hash collisions) and switch to a fixed register array of ``2**lg_k`` slots
  beyond that; they merge across tasks.
* Quantiles: Greenwald–Khanna summaries (``percentile_approx``), rank error at most
  ``n / accuracy``.
* Heavy hitters: ``approx_top_k``, which keeps a fixed number of counters per task and
  merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, value: str, name: str, *, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` count per ``key``.

    ``lg_k=14`` gives a relative standard error of about 0.8 % for large counts (so a 5 %
    bound sits beyond six standard errors) and at most 16 K slots per key; keys with few
    distinct values use far less and are counted almost exactly.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_median(df: DataFrame, key: str, value: str, name: str, *, accuracy: int = 1000) -> DataFrame:
    """A value whose rank is within ``n / accuracy`` of the middle, per key."""
    return df.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias(name))


def heavy_hitters(df: DataFrame, key: str, *, min_share: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """Keys holding about ``min_share`` of the rows or more, with estimated counts.

    One aggregate with at most ``max_items`` counters per task finds them. A count may be off by
    about ``3.5 / max_items`` of all rows, and so may the share from which a key is reported.
    """
    most = min(max_items, int(1 / min_share) + 1)  # no more keys can hold the share
    rows = df.select(F.col(key).cast("bigint").alias("_key")).where("_key IS NOT NULL")
    top = rows.agg(F.expr(f"approx_top_k(_key, {most}, {max_items})").alias("_top"), F.count("*").alias("_rows"))
    found = top.select("_rows", F.inline("_top")).where(F.col("count") >= F.col("_rows") * min_share)
    return found.select(F.col("item").alias(key), F.col("count").alias("est_count"))
