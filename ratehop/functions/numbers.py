"""Rounding, fixed-point text and report labels.

Means are computed in double precision and only narrowed or rounded at the end.
Rounding works on the exact binary value of the double, like ``BigDecimal(double)``
in Java or ``f"{x:.2f}"`` in Python, rather than on its shortest decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehop.functions.text import col_of

UNKNOWN_YEAR = "Unknown"


def format_fixed(c: str | Column, places: int) -> Column:
    """Text with ``places`` decimals, rounded from the exact binary value, exact ties to even.

    ``format_number`` with a pattern uses half-even rounding of the exact value and no
    grouping separators; ``format_string('%.2f')`` would round the shortest text instead.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", col_of(c), F.lit(pattern))


def round_half_up(c: str | Column, places: int = 7) -> Column:
    """Round half-up to ``places`` decimals from the exact binary value.

    A double can only sit exactly on a tie at 7 places when it is a multiple of 1/256,
    where ``round`` (which rounds half-up) sees its exact digits. Every other value has
    no exact tie, so half-even and half-up agree and ``format_number`` gives the result.
    """
    x = col_of(c)
    scale = 2 ** (places + 1)
    exact_tie_possible = (x * scale) == F.floor(x * scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        exact_tie_possible, F.round(x, places)
    ).otherwise(format_fixed(x, places).cast("double"))


def to_float32(c: str | Column) -> Column:
    """Narrow a double to a 32-bit float (the last step of a single-precision report)."""
    return col_of(c).cast("float")


def year_or_unknown(c: str | Column, label: str = UNKNOWN_YEAR) -> Column:
    """A missing release year shown as a label ('Unknown' by default)."""
    return F.coalesce(col_of(c), F.lit(label))


def title_label(year: str | Column, title: str | Column) -> Column:
    """The report label 'year: title'."""
    return F.concat(col_of(year), F.lit(": "), col_of(title))
