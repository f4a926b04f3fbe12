"""Stored steps of longer jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratehop.session import SHUFFLE_CLEANUP_SETTING, Scratch, scratch_dir, store


def test_stored_steps_read_back_and_leave_the_session_as_it_was(spark):
    folder = scratch_dir(spark, "steps")
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    for before in (None, "false"):
        if before:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
        step = store(counts, f"{folder}/counts-{before}")
        again = store(step.groupBy("count").agg(F.sum("k").alias("k")), f"{folder}/again-{before}")
        assert sorted(map(tuple, again.collect())) == [(14, 20), (15, 1)]
        assert counts.count() == 7  # a frame whose shuffles are gone runs again
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == before
    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def test_only_own_tables_are_dropped(spark):
    stored, other = Scratch(spark, "dropped"), Scratch(spark, "kept")
    first, second = stored(spark.range(3), "first"), stored(spark.range(4), "second")
    other(spark.range(5), "first")
    stored.drop("first")
    assert os.listdir(stored.folder) == ["second"] and os.listdir(other.folder) == ["first"] and second.count() == 4
    with pytest.raises(KeyError):
        stored.drop("first")
    stored.drop()
    assert os.listdir(stored.folder) == []
