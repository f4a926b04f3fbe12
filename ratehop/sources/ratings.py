"""Rating lines to typed ratings under the four line rules.

A rating line is ``movie_id,user_id,rating,YYYY-MM-DD``. The jobs disagree on which
lines are acceptable, so each rule is a named, explicit predicate:

========  =========  ==========  ============  ==========================  =============
rule      fields     movie_id    user_id       rating                      date
========  =========  ==========  ============  ==========================  =============
whole     3 or more  integer     integer       integer                     not read
dated     4 or more  integer     integer       decimal, no blanks          4+ characters
exact     exactly 4  integer     any text      decimal, blanks trimmed     any text
loose     3 or more  integer     not read      decimal, blanks trimmed     not read
========  =========  ==========  ============  ==========================  =============

Integers are an optional minus and digits (``0017`` is movie 17) within 64 bits;
decimals are digits with an optional fraction (``NaN``, ``inf``, ``?`` and empty are not).

Validation is always a *filter* on the line, never a projected column, so it still
runs when a query reads only some of the parsed columns (Catalyst prunes unused
projections, including any error they would raise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehop.functions.text import nth_field, strip_outer, trim_blanks

RULES = ("whole", "dated", "exact", "loose")


_INT = r"-?[0-9]+"
_SHORT_INT = r"-?[0-9]{1,18}"
_NUM = r"-?[0-9]+(\.[0-9]+)?"
_SHORT_NUM = r"-?[0-9]{1,300}(\.[0-9]+)?"
_REST = r"(,.*)?"


def _rule_patterns(i: str, num: str, movie: str) -> dict[str, str]:
    # One anchored pattern per rule describes the fields it needs; ``(?s)`` lets the rest of
    # the line hold any character and ``\z`` ends it, where ``$`` would let a line terminator
    # pass. The movie id of the whole rule is always an integer.
    return {
        "whole": rf"(?s)^{i},{i},{i}{_REST}\z",
        "dated": rf"(?s)^{movie},{i},{num},[^,]{{4,}}{_REST}\z",
        "exact": rf"(?s)^{movie},[^,]*, *{num} *,[^,]*\z",
        "loose": rf"(?s)^{movie},[^,]*, *{num} *{_REST}\z",
    }


RULE_PATTERNS = _rule_patterns(_INT, _NUM, _INT)
# The same shapes with integers of at most 18 digits, which always fit in 64 bits, and decimals
# of at most 300 digits before the point, which are always finite as doubles.
SHORT_RULE_PATTERNS = _rule_patterns(_SHORT_INT, _SHORT_NUM, _SHORT_INT)
# With text movie ids (``id_type='string'``) any first field is accepted, except by ``whole``.
TEXT_ID_RULE_PATTERNS = _rule_patterns(_INT, _NUM, "[^,]*")
SHORT_TEXT_ID_RULE_PATTERNS = _rule_patterns(_SHORT_INT, _SHORT_NUM, "[^,]*")
# Integer fields of each rule that must fit in 64 bits.
RULE_INT_FIELDS = {"whole": (1, 2, 3), "dated": (1, 2), "exact": (1,), "loose": (1,)}
ID_TYPES = ("bigint", "string")


def rule_check(rule: str, line: str | Column = "line", *, strip: bool = False, id_type: str = "bigint") -> Column:
    """Boolean column: does the line pass ``rule``? Never NULL (a NULL line fails).

    Checking the shape with one regular expression is several times cheaper than
    splitting the line and testing each field. A line whose integers have at most 18
    digits passes on that one test; only longer numbers are cast to check their range.
    With ``id_type='string'`` the movie id may be any text (``032`` and ``32`` differ),
    except under the whole rule.
    """
    if rule not in RULE_PATTERNS:
        raise ValueError(f"unknown rating rule {rule!r}; expected one of {RULES}")
    if id_type not in ID_TYPES:
        raise ValueError(f"id_type must be one of {ID_TYPES}")
    text_ids = id_type == "string" and rule != "whole"
    text = F.col(line) if isinstance(line, str) else line
    if strip:
        text = strip_outer(text)
    fits = F.lit(True)
    for i in RULE_INT_FIELDS[rule]:
        if not (text_ids and i == 1):
            fits = fits & nth_field(text, i).try_cast("bigint").isNotNull()
    if rule != "whole":
        fits = fits & (F.abs(trim_blanks(nth_field(text, 3)).try_cast("double")) < F.lit(float("inf")))
    short = (SHORT_TEXT_ID_RULE_PATTERNS if text_ids else SHORT_RULE_PATTERNS)[rule]
    full = (TEXT_ID_RULE_PATTERNS if text_ids else RULE_PATTERNS)[rule]
    # A CASE keeps the rare path conditional: its subexpressions are evaluated only for
    # lines that miss the fast pattern.
    ok = F.when(text.rlike(short), F.lit(True)).when(text.rlike(full), fits).otherwise(F.lit(False))
    return F.coalesce(ok, F.lit(False))


def _typed_columns(rule: str, line: Column, strip: bool, id_type: str = "bigint") -> list[Column]:
    # Only called on lines that passed the rule, so every field read here exists.
    text = strip_outer(line) if strip else line
    f1, f2, f3, f4 = (nth_field(text, i) for i in (1, 2, 3, 4))
    text_ids = id_type == "string" and rule != "whole"
    movie_id = (f1 if text_ids else f1.try_cast("bigint")).alias("movie_id")
    if rule == "whole":
        return [movie_id, f2.try_cast("bigint").alias("user_id"), f3.try_cast("bigint").alias("rating")]
    if rule == "dated":
        return [
            movie_id,
            f2.try_cast("bigint").alias("user_id"),
            f3.try_cast("double").alias("rating"),
            f4.alias("rated_on"),
            F.substring(f4, 1, 4).alias("rating_year"),
        ]
    if rule == "exact":
        return [movie_id, f2.alias("user_id"), trim_blanks(f3).try_cast("double").alias("rating"), f4.alias("rated_on")]
    if rule == "loose":
        return [movie_id, trim_blanks(f3).try_cast("double").alias("rating")]
    raise ValueError(f"unknown rating rule {rule!r}; expected one of {RULES}")


def fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Keep rows where ``ok`` holds and stop the job at the first row where it does not.

    ``raise_error`` sits in the filter condition, so column pruning cannot remove it.
    """
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def parse_ratings(
    lines: DataFrame,
    rule: str,
    *,
    strip: bool = False,
    on_error: str = "drop",
    keep: Sequence[str] = (),
    line_col: str = "line",
    id_type: str = "bigint",
) -> DataFrame:
    """Typed ratings from raw lines.

    ``on_error='drop'`` silently skips lines that break ``rule``; ``'fail'`` stops the
    job with an error quoting the first bad line and its file. ``strip=True`` removes
    outer white space from each line first. ``keep`` names input columns carried over
    (for example ``file_name`` and ``file_time``). ``id_type='string'`` keeps the movie
    id as written (any text, under every rule but ``whole``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    line = F.col(line_col)
    ok = rule_check(rule, line, strip=strip, id_type=id_type)
    if on_error == "drop":
        valid = lines.where(ok)
    else:
        where = F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in lines.columns else F.lit("?")
        message = F.concat(
            F.lit(f"rating line breaks the {rule} rule in "), where, F.lit(": "), F.coalesce(line, F.lit("<null>"))
        )
        valid = fail_unless(lines, ok, message)
    return valid.select(*_typed_columns(rule, line, strip, id_type), *keep)


def rule_flags(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``bad_whole``, ``bad_dated``, ``bad_exact`` and ``bad_loose``: True where a rule rejects the line."""
    line = F.col(line_col)
    return lines.select("*", *[(~rule_check(r, line)).alias(f"bad_{r}") for r in RULES])
