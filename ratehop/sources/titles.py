"""Catalogue lines to typed titles.

A catalogue line is ``movie_id,year,title``: the title runs to the end of the line and
may contain commas; the year may be the text ``NULL``. Lines arrive as raw bytes, so
the reader chooses the decoding: UTF-8 (invalid bytes become U+FFFD) or Latin-1
(every byte is a character).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.functions.text import decode_bytes, field, is_int_text, split_fields, strip_outer
from ratehop.sources.ratings import ID_TYPES, fail_unless

MISSING_YEAR_TEXT = "NULL"


def decoded_title_lines(lines: DataFrame, *, encoding: str = "utf-8", strip: bool = False, line_col: str = "line") -> DataFrame:
    """Replace the byte column ``line`` with its decoded text (optionally stripped of outer white space)."""
    text = decode_bytes(F.col(line_col), encoding)
    if strip:
        text = strip_outer(text)
    return lines.withColumn(line_col, text)


def parse_titles(
    lines: DataFrame,
    *,
    encoding: str = "utf-8",
    strip: bool = False,
    require_title: bool = False,
    strip_leading_commas: bool = False,
    missing_year: str | None = MISSING_YEAR_TEXT,
    keep: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
    on_error: str = "drop",
    id_type: str = "bigint",
) -> DataFrame:
    """Typed titles ``movie_id BIGINT, release_year STRING, title STRING`` plus ``keep`` columns.

    * Lines whose first field is not an integer are dropped. With ``id_type='string'`` the id is
      any text, kept as written, and only lines without a comma are dropped.
    * ``require_title``: also drop lines with fewer than three fields; otherwise their
      title is the empty string.
    * ``strip_leading_commas``: remove commas at the start of the title (``,,Odd`` → ``Odd``).
    * ``missing_year``: the year text that means "no year", read as NULL; ``None``
      keeps the year exactly as written.
    * ``on_error='fail'``: stop the job at the first line that would be dropped,
      quoting it and its file, instead of dropping it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    if id_type not in ID_TYPES:
        raise ValueError(f"id_type must be one of {ID_TYPES}")
    text = decode_bytes(F.col(line_col), encoding)
    if strip:
        text = strip_outer(text)
    parts = split_fields(text, 3)
    f1, f2, f3 = field(parts, 1), field(parts, 2), field(parts, 3)
    shape = r"(?s)^-?[0-9]+,[^,]*,.*\z" if require_title else r"(?s)^-?[0-9]+(,.*)?\z"
    ok = F.coalesce(text.rlike(shape) & (~f1.rlike("[0-9]{19}") | f1.try_cast("bigint").isNotNull()), F.lit(False))
    if id_type == "string":
        ok = F.coalesce(F.size(parts) >= (3 if require_title else 2), F.lit(False))
    year = f2 if missing_year is None else F.when(f2 == F.lit(missing_year), F.lit(None).cast("string")).otherwise(f2)
    title = F.coalesce(f3, F.lit(""))
    if strip_leading_commas:
        title = F.regexp_replace(title, "^,+", "")
    if on_error == "fail":
        where = F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in lines.columns else F.lit("?")
        valid = fail_unless(lines, ok, F.concat(F.lit("malformed catalogue line in "), where, F.lit(": "), F.coalesce(text, F.lit("<null>"))))
    else:
        valid = lines.where(ok)
    return valid.select(
        (f1 if id_type == "string" else f1.try_cast("bigint")).alias("movie_id"),
        year.alias("release_year"),
        title.alias("title"),
        *keep,
    )


def title_line_problems(lines: DataFrame, *, encoding: str = "latin-1", line_col: str = "line") -> DataFrame:
    """Add ``text`` (the decoded line) and ``reason``: ``bad_id``, ``no_title``,
    ``empty_title`` or NULL for a usable catalogue line."""
    text = decode_bytes(F.col(line_col), encoding)
    parts = split_fields(text, 3)
    f1, f3 = field(parts, 1), field(parts, 3)
    reason = (
        F.when(~is_int_text(f1), F.lit("bad_id"))
        .when(F.size(parts) < 3, F.lit("no_title"))
        .when(f3.rlike(r"^[, \t\n\x0B\f\r]*\z"), F.lit("empty_title"))
    )
    return lines.withColumn("text", text).withColumn("reason", reason)
