"""Running totals over ordered rows, for groups of any size.

A window function sorts and walks all rows of a group in one task, so a movie with a tenth of all
ratings, or a ranking of everything, takes as long as that one task. Here the rows are sorted into
ranges of about equal size, each range computes its own totals, and what the earlier ranges of a group
add up to is carried into the next one as a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehop.session import scratch_dir


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, tuple[Callable[[Column], Column], Column]],
    *,
    with_ties: bool = False,
) -> DataFrame:
    """``rows`` with a column for each of ``totals``, taken over the rows of the same ``keys`` up to this one.

    ``totals`` maps a name to an aggregate function and the column it takes. The function must give the
    same result over partial results as over the rows: a sum, minimum, maximum or bitwise combination.
    Rows are ordered by ``order``, ascending and nulls first; among equal ones the order is free, or
    with ``with_ties`` each of them counts all. Without ``keys`` all rows are one group.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "running")
    places = [F.col(c) for c in [*keys, *order]]
    valued = rows.select("*", *[column.alias(f"_{name}") for name, (_, column) in totals.items()])
    valued.repartitionByRange(*places).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    # Only the first group of a range can have begun in an earlier one: two rows a range at most.
    group = F.struct(F.lit(0).alias("_"), *keys)
    heads = ranged.groupBy("_range").agg(F.min(group).alias("_group")).select("_group").distinct()
    parts = ranged.groupBy(group.alias("_group"), "_range").agg(*[f(F.col(f"_{name}")).alias(f"_{name}") for name, (f, _) in totals.items()])
    parts = parts.join(F.broadcast(heads), "_group", "left_semi")
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *[F.col("_group")[k].alias(k) for k in keys],
        "_range",
        F.lit(False).alias("_own"),
        F.count("*").over(earlier).alias("_before"),
        *[f(F.col(f"_{name}")).over(earlier).alias(f"_{name}") for name, (f, _) in totals.items()],
    )
    carried = carried.where("_before > 0").drop("_before")

    so_far = Window.partitionBy("_range", *keys).orderBy("_own", *order)
    so_far = so_far.rangeBetween(Window.unboundedPreceding, 0) if with_ties else so_far.rowsBetween(Window.unboundedPreceding, 0)
    both = ranged.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    found = [f(F.col(f"_{name}")).over(so_far).alias(name) for name, (f, _) in totals.items()]
    return both.select(*rows.columns, "_own", *found).where("_own").drop("_own")


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "place") -> DataFrame:
    """``rows`` with their place among those of the same ``keys``, from 1 (see :func:`running_totals`)."""
    return running_totals(rows, keys, order, {name: (F.sum, F.lit(1).cast("bigint"))})
