"""Follower lines to directed edges.

A follower line is ``user_id,follower_id``: the second account follows the first. Walks
run from the follower to the followed account, so the edge is ``src = follower_id``,
``dst = user_id``. Lines may carry outer white space; anything else that is not two
unsigned integers is malformed and, by default, stops the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.functions.text import WHITESPACE_CLASS, has_outer_whitespace, strip_outer
from ratehop.sources.ratings import fail_unless

# Two unsigned integers separated by one comma, optionally wrapped in white space.
EDGE_LINE_PATTERN = rf"^{WHITESPACE_CLASS}*[0-9]+,[0-9]+{WHITESPACE_CLASS}*\z"
# The same with at most 18 digits per id, which always fit in 64 bits.
SHORT_EDGE_LINE_PATTERN = rf"^{WHITESPACE_CLASS}*[0-9]{{1,18}},[0-9]{{1,18}}{WHITESPACE_CLASS}*\z"


def _edge_parts(line_col: str):
    line = F.col(line_col)
    text = strip_outer(line)
    # Read only after the shape test, so each line holds exactly one comma.
    a, b = F.substring_index(text, ",", 1), F.substring_index(text, ",", -1)
    # Only ids of 19 or more digits can overflow 64 bits; only those lines cast their ids.
    fits = a.try_cast("bigint").isNotNull() & b.try_cast("bigint").isNotNull()
    ok = F.when(line.rlike(SHORT_EDGE_LINE_PATTERN), F.lit(True)).when(line.rlike(EDGE_LINE_PATTERN), fits)
    ok = F.coalesce(ok, F.lit(False))
    return a, b, ok


def parse_edges(
    lines: DataFrame,
    *,
    on_error: str = "fail",
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """Edges ``src BIGINT, dst BIGINT``, one per line occurrence (repeats and self-loops kept)."""
    a, b, ok = _edge_parts(line_col)
    if on_error == "fail":
        where = F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in lines.columns else F.lit("?")
        message = F.concat(F.lit("malformed edge line in "), where, F.lit(": "), F.coalesce(F.col(line_col), F.lit("<null>")))
        valid = fail_unless(lines, ok, message)
    elif on_error == "drop":
        valid = lines.where(ok)
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return valid.select(b.try_cast("bigint").alias("src"), a.try_cast("bigint").alias("dst"), *keep)


def edge_line_padding(line_col: str = "line"):
    """True where the raw line has white space at either end."""
    return has_outer_whitespace(F.col(line_col))
