"""DuckDB SQL fragments used to state, independently of Spark, what the jobs return.

The jobs themselves run on Spark; these fragments build plain SQL over the raw line
tables (``rating_lines``, ``title_lines``, ``follow_lines``) that the test-suite runs
in DuckDB and compares with the Spark results.
"""

from __future__ import annotations

REPLACEMENT_CHAR = "�"
WS = r"[ \t\n\x0B\f\r]"


def sql_int(x: str) -> str:
    """An optional minus and digits that fit in 64 bits (never NULL)."""
    return f"COALESCE(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, FALSE)"


def sql_num(x: str) -> str:
    """A finite decimal number: digits and an optional fraction (never NULL)."""
    return f"COALESCE(regexp_full_match({x}, '-?[0-9]+([.][0-9]+)?'), FALSE)"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def sql_rule(rule: str, p: str = "p") -> str:
    """Validity of a split rating line ``p`` (a list of fields) under a rule."""
    if rule == "whole":
        return f"(len({p}) >= 3 AND {sql_int(p + '[1]')} AND {sql_int(p + '[2]')} AND {sql_int(p + '[3]')})"
    if rule == "dated":
        return (
            f"(len({p}) >= 4 AND {sql_int(p + '[1]')} AND {sql_int(p + '[2]')} "
            f"AND {sql_num(p + '[3]')} AND COALESCE(length({p}[4]) >= 4, FALSE))"
        )
    if rule == "exact":
        return f"(len({p}) = 4 AND {sql_int(p + '[1]')} AND {sql_num('trim(' + p + '[3])')})"
    if rule == "loose":
        return f"(len({p}) >= 3 AND {sql_int(p + '[1]')} AND {sql_num('trim(' + p + '[3])')})"
    raise ValueError(rule)


def rating_fields(strip: bool = False) -> str:
    """CTE ``rf``: every rating line with its comma-split fields ``p``."""
    text = sql_strip("line") if strip else "line"
    return f"rf AS (SELECT line, file_name, file_time, string_split({text}, ',') AS p FROM rating_lines)"


def decode_utf8(b: str) -> str:
    """Bytes to text as UTF-8, each byte of an invalid line above 0x7F becoming U+FFFD."""
    byte = f"('0x' || substr(hex({b}), 2 * i + 1, 2))::INTEGER"
    fallback = (
        f"array_to_string(list_transform(range(0, octet_length({b})::BIGINT), "
        f"lambda i: CASE WHEN {byte} < 128 THEN chr({byte}) ELSE '{REPLACEMENT_CHAR}' END), '')"
    )
    return f"COALESCE(TRY(decode({b})), {fallback})"


def decode_latin1(b: str) -> str:
    """Bytes to text as Latin-1: each byte is the code point of the same value."""
    byte = f"('0x' || substr(hex({b}), 2 * i + 1, 2))::INTEGER"
    return f"array_to_string(list_transform(range(0, octet_length({b})::BIGINT), lambda i: chr({byte})), '')"


def title_fields(encoding: str = "utf-8", strip: bool = False) -> str:
    """CTEs ``td`` and ``tf``: decoded catalogue lines split at their first two commas.

    ``tf`` has ``s`` (decoded text), ``n`` (1, 2 or 3 fields), ``f1``, ``f2`` and ``f3``.
    """
    dec = decode_utf8("line") if encoding == "utf-8" else decode_latin1("line")
    if strip:
        dec = sql_strip(dec)
    return (
        f"td AS (SELECT file_name, line_no, {dec} AS s FROM title_lines), "
        "tp AS (SELECT *, strpos(s, ',') AS c1, "
        "  CASE WHEN strpos(s, ',') > 0 THEN strpos(substr(s, strpos(s, ',') + 1), ',') ELSE 0 END AS c2 FROM td), "
        "tf AS (SELECT file_name, line_no, s, "
        "  CASE WHEN c1 = 0 THEN 1 WHEN c2 = 0 THEN 2 ELSE 3 END AS n, "
        "  CASE WHEN c1 = 0 THEN s ELSE substr(s, 1, c1 - 1) END AS f1, "
        "  CASE WHEN c1 = 0 THEN NULL WHEN c2 = 0 THEN substr(s, c1 + 1) ELSE substr(s, c1 + 1, c2 - 1) END AS f2, "
        "  CASE WHEN c1 > 0 AND c2 > 0 THEN substr(s, c1 + c2 + 1) END AS f3 FROM tp)"
    )


def parsed_titles(encoding: str = "utf-8", strip: bool = False, require_title: bool = False, year: str = "null") -> str:
    """CTEs up to ``titles``: ``movie_id, release_year, title, file_name, line_no``.

    ``year`` is ``null`` (the text NULL becomes SQL NULL), ``unknown`` (shown as
    Unknown) or ``raw`` (kept as written).
    """
    if year == "null":
        y = "CASE WHEN f2 = 'NULL' THEN NULL ELSE f2 END"
    elif year == "unknown":
        y = "CASE WHEN f2 = 'NULL' OR f2 IS NULL THEN 'Unknown' ELSE f2 END"
    else:
        y = "f2"
    cond = sql_int("f1") + (" AND n >= 3" if require_title else "")
    return (
        title_fields(encoding, strip)
        + f", titles AS (SELECT CAST(f1 AS BIGINT) AS movie_id, {y} AS release_year, "
        f"COALESCE(f3, '') AS title, file_name, line_no FROM tf WHERE {cond})"
    )


def edge_fields() -> str:
    """CTE ``edges``: ``src, dst`` per follower line (outer white space removed)."""
    return (
        f"ep AS (SELECT string_split({sql_strip('line')}, ',') AS p FROM follow_lines), "
        "edges AS (SELECT CAST(p[2] AS BIGINT) AS src, CAST(p[1] AS BIGINT) AS dst FROM ep)"
    )
