"""Array column helpers: statistics of grouped bags and their expansion back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehop.functions.text import col_of


def bag_size(c: str | Column) -> Column:
    return F.size(col_of(c)).cast("bigint")


def bag_sum(c: str | Column) -> Column:
    """Sum of a numeric array (0.0 for an empty one), folded in generated code."""
    return F.aggregate(col_of(c), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def bag_mean(c: str | Column) -> Column:
    """Mean of a numeric array; NULL for an empty one."""
    return F.try_divide(bag_sum(c), bag_size(c))


def bag_head(c: str | Column) -> Column:
    """First element, or NULL for an empty array."""
    return F.get(col_of(c), 0)


def explode_bag(df: DataFrame, key: str, bag: str, value: str) -> DataFrame:
    """One row per array element: ``(key, value)``; keys with an empty array give no row."""
    return df.select(key, F.explode(bag).alias(value))
