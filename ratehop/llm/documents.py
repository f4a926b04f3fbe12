"""Document tables as the text operators read and return them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (bigint) and ``text`` (string) alone, without rows that have no id."""
    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return docs.where(F.col("doc_id").isNotNull()).select(columns)


def rows_of(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Whole rows of ``docs`` whose ``doc_id`` is in ``ids`` (or is not, with ``left_anti``), whatever else they hold."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(ids.select("doc_id"), "doc_id", how).select("row.*")
