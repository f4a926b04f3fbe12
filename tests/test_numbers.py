"""Rounding and fixed-point text from the exact binary value of a double."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F

from ratehop.functions.numbers import format_fixed, round_half_up, to_float32


def exact_half_up(x: float, places: int) -> float:
    q = decimal.Decimal(1).scaleb(-places)
    return float(decimal.Decimal(x).quantize(q, rounding=decimal.ROUND_HALF_UP))


def test_known_values(spark):
    df = spark.createDataFrame([(9 / 8,), (17 / 16,), (1281 / 1280,), (16 / 7,), (43 / 40,)], "x double")
    rows = df.select(
        format_fixed("x", 2).alias("two"), format_fixed("x", 3).alias("three"), round_half_up("x", 7).alias("seven"),
        to_float32("x").alias("single"),
    ).collect()
    assert [r.two for r in rows] == ["1.12", "1.06", "1.00", "2.29", "1.07"]
    assert [r.three for r in rows] == ["1.125", "1.062", "1.001", "2.286", "1.075"]
    assert rows[2].seven == 1.0007812
    assert rows[3].seven == 2.2857143


def test_matches_python_formatting(spark):
    rng = random.Random(7)
    values = [rng.randint(1, 5 * n) / n for n in (rng.randint(1, 3000) for _ in range(3000))]
    values += [k / 256 for k in range(1, 1300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", format_fixed("x", 2).alias("a"), format_fixed("x", 3).alias("b"), round_half_up("x", 7).alias("c")).collect()
    for r in got:
        assert r.a == f"{r.x:.2f}"
        assert r.b == f"{r.x:.3f}"
        assert r.c == exact_half_up(r.x, 7)


def test_null_passes_through(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_half_up(F.col("x"), 7).alias("r")).first().r is None
