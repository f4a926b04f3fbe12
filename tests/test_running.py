"""Running totals across ranges against totals taken in plain order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratehop.operators.running import numbered, running_totals


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep small inputs in as many ranges as there are shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_of_groups_that_span_ranges(spark):
    own = random.Random(5)
    rows = [(own.choice([1, 1, 1, 1, 2, 3, None]), own.choice([None, *range(40)]), own.randrange(1000)) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "movie bigint, day int, value bigint").repartition(4)
    totals = {"total": (F.sum, F.col("value")), "mixed": (F.bit_xor, F.col("value")), "most": (F.max, F.col("value"))}
    got = running_totals(frame, ["movie"], ["day", "value"], totals, with_ties=True).collect()
    assert sorted(map(repr, (tuple(r)[:3] for r in got))) == sorted(map(repr, rows))

    def place(row):
        return row[1] is not None, row[1] or 0, row[2]

    for r in own.sample(got, 200):
        before = [v for m, d, v in rows if m == r.movie and place((m, d, v)) <= place(r)]
        mixed = 0
        for v in before:
            mixed ^= v
        assert (r.total, r.mixed, r.most) == (sum(before), mixed, max(before))


def test_numbers_are_gapless_across_ranges(spark):
    frame = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("text"))
    assert all(r.place == r.v + 1 for r in numbered(frame, [], ["v"]).collect())
    halves = numbered(frame.withColumn("half", F.col("v") % 2), ["half"], ["v"]).collect()
    assert all(r.place == r.v // 2 + 1 for r in halves)
    assert numbered(frame.limit(0), [], ["v"]).count() == 0
