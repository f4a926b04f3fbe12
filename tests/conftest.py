"""Shared fixtures: one local Spark session, line tables built from rows, the sample tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ratehop.sources.tables import FOLLOW_LINES_SCHEMA, RATING_LINES_SCHEMA, TITLE_LINES_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ratehop-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ratehop-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


DELIVERED = dt.datetime(2022, 9, 1, 8, 0)


def write_tables(spark, folder: str, ratings=(), titles=(), follows=()) -> str:
    """Write the three line tables from plain rows into ``folder`` and return it.

    ``ratings``: lines, or (line, file_name, file_time) tuples.
    ``titles``: lines as text (encoded as Latin-1) or bytes, numbered in order.
    ``follows``: lines.
    """
    rating_rows = [
        r if isinstance(r, tuple) else (r, "ratings/batch_000.txt", DELIVERED) for r in ratings
    ]
    title_rows = [
        (t if isinstance(t, bytes) else t.encode("latin-1"), "catalog/titles_000.csv", i + 1) for i, t in enumerate(titles)
    ]
    follow_rows = [(f, "follows/edges_000.csv") for f in follows]
    spark.createDataFrame(rating_rows, RATING_LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")
    spark.createDataFrame(title_rows, TITLE_LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/title_lines.parquet")
    spark.createDataFrame(follow_rows, FOLLOW_LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/follow_lines.parquet")
    return folder
