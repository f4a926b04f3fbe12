"""Global orderings and top-k.

A global ``orderBy`` is a range shuffle: Spark samples the sort keys, cuts the key
space into balanced ranges and sorts each range in its own task. ``orderBy().limit(k)``
plans as ``TakeOrderedAndProject``: every task keeps only its best k rows, so the final
merge handles at most ``k × tasks`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_first(avg_col: str = "avg_rating", ties: Sequence[str] = ("movie_id",)) -> list[Column]:
    """Sort keys: the unrounded mean descending, then the tie-break columns ascending."""
    return [F.col(avg_col).desc(), *[F.col(t).asc() for t in ties]]


def rank_by_average(df: DataFrame, avg_col: str = "avg_rating", ties: Sequence[str] = ("movie_id",)) -> DataFrame:
    return df.orderBy(*best_first(avg_col, ties))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows if fewer)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)
