"""Column expressions shared by every job: text fields, number rules, rounding and labels."""

from ratehop.functions.numbers import (
    UNKNOWN_YEAR,
    format_fixed,
    round_half_up,
    title_label,
    to_float32,
    year_or_unknown,
)
from ratehop.functions.text import (
    INT_PATTERN,
    NUM_PATTERN,
    decode_bytes,
    decode_latin1,
    decode_utf8,
    field,
    has_outer_whitespace,
    is_int_text,
    is_num_text,
    split_fields,
    strip_outer,
    trim_blanks,
)

__all__ = [
    "INT_PATTERN",
    "NUM_PATTERN",
    "UNKNOWN_YEAR",
    "decode_bytes",
    "decode_latin1",
    "decode_utf8",
    "field",
    "format_fixed",
    "has_outer_whitespace",
    "is_int_text",
    "is_num_text",
    "round_half_up",
    "split_fields",
    "strip_outer",
    "title_label",
    "to_float32",
    "trim_blanks",
    "year_or_unknown",
]
