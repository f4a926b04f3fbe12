"""Column expressions for reading delimited text lines.

Everything here is a native Spark expression, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional minus sign and decimal digits, nothing else.
INT_PATTERN = r"^-?[0-9]+\z"
# A finite decimal number: digits with an optional fraction ("4", "4.0"); no NaN or inf.
NUM_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# White space removed around a whole line: blank, tab, newline, vertical tab, form feed, return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white-space characters as a plain set, for trimming without a regular expression.
WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_outer(c: str | Column) -> Column:
    """Remove white space (blank, tab, newline, vertical tab, form feed, return) at both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def trim_blanks(c: str | Column) -> Column:
    """Remove blanks (spaces only) at both ends."""
    return F.trim(col_of(c))


def has_outer_whitespace(c: str | Column) -> Column:
    return col_of(c).rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}\\z")


def split_fields(c: str | Column, limit: int = -1) -> Column:
    """Split on commas. ``limit=-1`` keeps every field (trailing empty ones too);
    ``limit=n`` stops after n-1 commas so the last field keeps the rest of the line."""
    return F.split(col_of(c), ",", limit)


def field(parts: Column, i: int) -> Column:
    """The i-th (1-based) field of a split line, or NULL when the line is shorter."""
    return F.get(parts, i - 1)


def nth_field(c: str | Column, n: int) -> Column:
    """The n-th (1-based) comma field, for a line already known to have at least n fields.

    ``substring_index`` scans the UTF-8 bytes directly, which is much cheaper than
    splitting the whole line into an array.
    """
    text = col_of(c)
    return F.substring_index(F.substring_index(text, ",", n), ",", -1) if n > 1 else F.substring_index(text, ",", 1)


def is_int_text(c: Column) -> Column:
    """True when the text is an integer that fits in 64 bits; False otherwise (never NULL)."""
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_num_text(c: Column) -> Column:
    """True when the text is a finite decimal number; False otherwise (never NULL)."""
    return F.coalesce(c.rlike(NUM_PATTERN), F.lit(False))


# Well-formed UTF-8 sequences and runs of ASCII, for text that was decoded as Latin-1.
_UTF8_SEQUENCE = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def decode_utf8(c: str | Column) -> Column:
    """Decode bytes as UTF-8, turning every byte outside a valid sequence into U+FFFD.

    ``make_valid_utf8`` would turn the start of a broken sequence into a single U+FFFD however
    many bytes it has. Only text with an invalid byte takes the slower way: seen as Latin-1,
    each stray byte is replaced by the three bytes of U+FFFD.
    """
    text = col_of(c).cast("string")
    stray = rf"\G((?:{_UTF8_SEQUENCE})*+)[\x80-\xFF]"
    mended = F.regexp_replace(decode_latin1(c), stray, "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def decode_latin1(c: str | Column) -> Column:
    """Decode bytes as Latin-1: each byte is the code point of the same value."""
    return F.decode(col_of(c), "ISO-8859-1")


def decode_bytes(c: str | Column, encoding: str) -> Column:
    enc = encoding.lower().replace("_", "-")
    if enc in ("utf-8", "utf8"):
        return decode_utf8(c)
    if enc in ("latin-1", "latin1", "iso-8859-1"):
        return decode_latin1(c)
    raise ValueError(f"unsupported encoding {encoding!r}; use 'utf-8' or 'latin-1'")
