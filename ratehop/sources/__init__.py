"""Sources and sinks: raw line tables, parsing rules for ratings, titles and edges, text output."""

from ratehop.sources.edges import parse_edges
from ratehop.sources.ratings import RULES, fail_unless, parse_ratings, rule_check, rule_flags
from ratehop.sources.sinks import (
    key_value_lines,
    write_key_value_text,
    write_lines,
    write_single_text_file,
    write_table,
)
from ratehop.sources.tables import (
    read_follow_lines,
    read_line_table,
    read_rating_lines,
    read_text_lines,
    read_title_lines,
)
from ratehop.sources.titles import decoded_title_lines, parse_titles, title_line_problems

__all__ = [
    "RULES",
    "decoded_title_lines",
    "fail_unless",
    "key_value_lines",
    "parse_edges",
    "parse_ratings",
    "parse_titles",
    "read_follow_lines",
    "read_line_table",
    "read_rating_lines",
    "read_text_lines",
    "read_title_lines",
    "rule_check",
    "rule_flags",
    "title_line_problems",
    "write_key_value_text",
    "write_lines",
    "write_single_text_file",
    "write_table",
]
