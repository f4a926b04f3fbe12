"""Text and table sinks.

* :func:`write_key_value_text` – ``key<TAB>value`` lines as part files, one per task.
* :func:`write_single_text_file` – an ordered report in one text file.
* :func:`write_table` – a Parquet table, the durable form for intermediate state.

The CSV writer is not used for text: it would quote and escape titles with commas.
Output folders must not exist yet: by default the sinks refuse to replace existing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """One ``value`` column holding ``key<TAB>value``; numbers print as Spark casts them to text."""
    return df.select(F.concat_ws("\t", _as_col(key).cast("string"), _as_col(value).cast("string")).alias("value"))


def write_key_value_text(df: DataFrame, key: str | Column, value: str | Column, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines to the folder ``path``.

    Ordering inside the output follows the DataFrame's partitions; sort the frame
    first (a range shuffle) when the files must be in key order.
    """
    key_value_lines(df, key, value).write.mode(mode).text(path)


def write_lines(df: DataFrame, line: str | Column, path: str, *, mode: str = "errorifexists") -> None:
    df.select(_as_col(line).alias("value")).write.mode(mode).text(path)


def write_single_text_file(
    df: DataFrame,
    line: str | Column,
    path: str,
    order_by: Sequence[str | Column] = (),
    *,
    mode: str = "errorifexists",
) -> None:
    """Write a report as one text file whose lines follow ``order_by``.

    All rows go to one task, which sorts and writes them, so this is for results of report
    size. Sorting inside the single partition keeps the order whatever order its input
    arrives in.
    """
    single = df.repartition(1)
    ordered = single.sortWithinPartitions(*order_by) if order_by else single
    ordered.select(_as_col(line).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
