"""Parsed inputs shared by the jobs: each reads only the columns it needs from the line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratehop.functions.numbers import year_or_unknown
from ratehop.sources.edges import parse_edges
from ratehop.sources.ratings import parse_ratings
from ratehop.sources.tables import read_follow_lines, read_rating_lines, read_title_lines
from ratehop.sources.titles import parse_titles


def ratings(
    spark: SparkSession,
    tables_dir: str,
    rule: str,
    *,
    keep: Sequence[str] = (),
    strip: bool = False,
    strict: bool = False,
    id_type: str = "bigint",
) -> DataFrame:
    """Ratings parsed under ``rule``; ``strict`` stops the job on the first bad line."""
    columns = ["line", *keep]
    if strict and "file_name" not in columns:
        columns.append("file_name")
    lines = read_rating_lines(spark, tables_dir, columns)
    return parse_ratings(lines, rule, strip=strip, on_error="fail" if strict else "drop", keep=keep, id_type=id_type)


def titles(
    spark: SparkSession,
    tables_dir: str,
    *,
    encoding: str = "utf-8",
    strip: bool = False,
    require_title: bool = False,
    strip_leading_commas: bool = False,
    missing_year: str | None = "NULL",
    keep: Sequence[str] = (),
    id_type: str = "bigint",
) -> DataFrame:
    lines = read_title_lines(spark, tables_dir, ["line", *keep])
    return parse_titles(
        lines,
        encoding=encoding,
        strip=strip,
        require_title=require_title,
        strip_leading_commas=strip_leading_commas,
        missing_year=missing_year,
        keep=keep,
        id_type=id_type,
    )


def labelled_titles(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """UTF-8 titles with a missing year shown as ``Unknown``."""
    t = titles(spark, tables_dir, **options)
    return t.withColumn("release_year", year_or_unknown("release_year"))


def edges(spark: SparkSession, tables_dir: str, *, keep: Sequence[str] = ()) -> DataFrame:
    """Directed edges follower → followed; a malformed line stops the job."""
    lines = read_follow_lines(spark, tables_dir, ["line", "file_name", *[k for k in keep if k != "file_name"]])
    return parse_edges(lines, on_error="fail", keep=keep)
