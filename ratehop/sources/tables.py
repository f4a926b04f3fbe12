"""Readers for the three raw line tables.

Every job starts from lines exactly as they were delivered, one row per line:

* ``rating_lines``  – ``line STRING, file_name STRING, file_time TIMESTAMP``
* ``title_lines``   – ``line BINARY, file_name STRING, line_no BIGINT`` (Latin-1 bytes)
* ``follow_lines``  – ``line STRING, file_name STRING``

They can be read from Parquet tables of that shape, or straight from the delivered text
files with :func:`read_text_lines`, which produces the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehop.session import table_path

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampNTZType()),
    ]
)
TITLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.BinaryType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
FOLLOW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)

LINE_TABLES = {
    "rating_lines": RATING_LINES_SCHEMA,
    "title_lines": TITLE_LINES_SCHEMA,
    "follow_lines": FOLLOW_LINES_SCHEMA,
}


def read_line_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one line table from ``<tables_dir>/<name>.parquet`` with its declared schema.

    Only the requested columns reach the Parquet scan (``ReadSchema``), and nothing is
    inferred: a table whose columns do not match the declared types fails to read.
    """
    schema = LINE_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_rating_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_line_table(spark, tables_dir, "rating_lines", columns)


def read_title_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_line_table(spark, tables_dir, "title_lines", columns)


def read_follow_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_line_table(spark, tables_dir, "follow_lines", columns)


def read_text_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    binary: bool = False,
    line_numbers: bool = False,
) -> DataFrame:
    """Read delivered text files into a line table.

    Gives ``line`` (text, or the raw bytes with ``binary=True`` so a catalogue can be
    decoded later as Latin-1), ``file_name`` and ``file_time`` (the file's modification
    time). With ``line_numbers=True`` it adds ``line_no``, the 1-based position of the
    line in its file; numbering runs one task per file, which suits catalogue files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    line = F.col("value").cast("binary") if binary else F.col("value")
    out = raw.select(line.alias("line"), "file_name", "file_time", "_block", "_pos")
    if line_numbers:
        in_file = Window.partitionBy("file_name").orderBy("_block", "_pos")
        out = out.withColumn("line_no", F.row_number().over(in_file).cast("bigint"))
    return out.drop("_block", "_pos")
