"""Line rules: which rating, catalogue and edge lines each job accepts."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ratehop.functions.text import decode_utf8
from ratehop.plans import graph, rankings
from ratehop.sources.ratings import RULES, parse_ratings, rule_check
from ratehop.sources.tables import RATING_LINES_SCHEMA
from ratehop.sources.titles import parse_titles
from tests.conftest import DELIVERED, write_tables

# line -> accepted by (whole, dated, exact, loose)
RULE_CASES = [
    ("7,1,4,2001-02-03", (True, True, True, True)),
    ("7,1,4.5,2001-02-03", (False, True, True, True)),
    ("7,1,4", (True, False, False, True)),
    ("7,1,4,01", (True, False, True, True)),
    ("7,1,4,unknown", (True, True, True, True)),
    ("7,x,4,2001-02-03", (False, False, True, True)),
    ("7,1, 4,2001-02-03", (False, False, True, True)),
    ("7,1,4,2001-02-03,extra", (True, True, False, True)),
    ("0017,1,4,2001-02-03", (True, True, True, True)),
    ("MovieID,CustomerID,Rating,Date", (False, False, False, False)),
    ("", (False, False, False, False)),
    # a line terminator is part of the line, and no number is infinite
    ("7,1,4\r", (False, False, False, False)),
    ("7,1,4\u0085", (False, False, False, False)),
    ("7,1,4,2001-02-03\n", (True, True, True, True)),
    (f"7,1,{'9' * 400},2001-02-03", (False, False, False, False)),
    (f"7,1,{'0' * 400}4,2001-02-03", (True, True, True, True)),
    ("   ", (False, False, False, False)),
    ("7,1,NaN,2001-02-03", (False, False, False, False)),
    ("7,1,nan,2001-02-03", (False, False, False, False)),
    ("7,1,inf,2001-02-03", (False, False, False, False)),
    ("7,1,?,2001-02-03", (False, False, False, False)),
    ("7,1,,2001-02-03", (False, False, False, False)),
    (",7,1,4", (False, False, False, False)),
    ("7,1,4,", (True, False, True, True)),
    ("99999999999999999999,1,4,2001-02-03", (False, False, False, False)),
]


def lines_frame(spark, lines):
    return spark.createDataFrame([(x, "f.txt", DELIVERED) for x in lines], RATING_LINES_SCHEMA)


def test_rule_table(spark):
    df = lines_frame(spark, [c[0] for c in RULE_CASES])
    got = {r["line"]: tuple(r[k] for k in RULES) for r in df.select("line", *[rule_check(k).alias(k) for k in RULES]).collect()}
    for line, expected in RULE_CASES:
        assert got[line] == expected, line


def test_parsed_values(spark):
    df = lines_frame(spark, ["0017,12,4,2001-02-03", "7,1, 4.5,2001-02-03", "7,x,4,unknown"])
    whole = parse_ratings(df, "whole").collect()
    assert [(r.movie_id, r.user_id, r.rating) for r in whole] == [(17, 12, 4)]
    dated = parse_ratings(df, "dated").collect()
    assert [(r.movie_id, r.rating_year, r.rated_on) for r in dated] == [(17, "2001", "2001-02-03")]
    exact = sorted((r.movie_id, r.user_id, r.rating) for r in parse_ratings(df, "exact").collect())
    assert exact == [(7, "1", 4.5), (7, "x", 4.0), (17, "12", 4.0)]


def test_validation_survives_column_pruning(spark):
    df = lines_frame(spark, ["7,1,4,2001-02-03", "bad line", "7,1,5,2001-02-04"])
    parsed = parse_ratings(df, "whole")
    assert parsed.count() == 2
    assert parsed.select("movie_id").count() == 2
    assert parsed.groupBy().count().first()[0] == 2


def test_strict_mode_fails_on_bad_line(spark):
    df = lines_frame(spark, ["7,1,4,2001-02-03", "MovieID,CustomerID,Rating,Date"])
    strict = parse_ratings(df, "exact", on_error="fail")
    with pytest.raises(PySparkException, match="MovieID,CustomerID,Rating,Date"):
        strict.select("movie_id").count()


def title_frame(spark, lines):
    rows = [(x if isinstance(x, bytes) else x.encode("latin-1"), "t.csv", i + 1) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "line binary, file_name string, line_no bigint")


def test_title_fields(spark):
    df = title_frame(spark, ["8,NULL,Red, White, Blue", "9,2000", "9,2000,,,Odd", "x,2000,Bad", "10,1999,Caf\xe9 "])
    rows = {(r.line_no): (r.movie_id, r.release_year, r.title) for r in parse_titles(df).collect()}
    assert rows[1] == (8, None, "Red, White, Blue")
    assert rows[2] == (9, "2000", "")
    assert rows[3] == (9, "2000", ",,Odd")
    assert 4 not in rows
    assert rows[5] == (10, "1999", "Caf� ")


def test_title_options(spark):
    df = title_frame(spark, ["9,2000", "9,2000,,,Odd", " 10,1999,Caf\xe9 \t"])
    strict = parse_titles(df, require_title=True, strip_leading_commas=True, missing_year=None).collect()
    assert [(r.movie_id, r.title) for r in strict] == [(9, "Odd")]
    latin = parse_titles(df, encoding="latin-1", strip=True, require_title=True).collect()
    assert sorted((r.movie_id, r.title) for r in latin) == [(9, ",,Odd"), (10, "Caf\xe9")]


def test_edges_orientation_and_padding(spark, workdir):
    tables = write_tables(spark, workdir, [], [], ["2,1", " 3,1\t", "4,4\r"])
    rows = sorted(tuple(r) for r in graph.scan_edges(spark, tables).collect())
    assert rows == [(1, 2), (1, 3), (4, 4)]


@pytest.mark.parametrize("bad", ["1,2,3", "1;2", "a,b", "-1,2", "", "1,", "3,1\u0085"])
def test_malformed_edge_fails(spark, workdir, bad):
    tables = write_tables(spark, workdir, [], [], ["2,1", bad])
    with pytest.raises(PySparkException, match="malformed edge line"):
        graph.scan_edges(spark, tables).count()


def test_text_movie_ids(spark):
    df = lines_frame(spark, ["07,1,4,2001-02-03", "7,1,4,2001-02-03", "x7,1,4,2001-02-03"])
    as_numbers = sorted(r.movie_id for r in parse_ratings(df, "dated").collect())
    assert as_numbers == [7, 7]
    as_text = sorted(r.movie_id for r in parse_ratings(df, "dated", id_type="string").collect())
    assert as_text == ["07", "7", "x7"]
    assert parse_ratings(df, "whole", id_type="string").count() == 2


def test_strict_titles(spark):
    df = title_frame(spark, ["9,2000,Fine", "9,2000"])
    assert parse_titles(df).count() == 2
    with pytest.raises(PySparkException, match="malformed catalogue line"):
        parse_titles(df, require_title=True, on_error="fail").count()


@pytest.mark.parametrize("data, text", [
    (b"caf\xe9", "caf\ufffd"),
    (b"\xe9\xbb", "\ufffd\ufffd"),
    (b"\xe9\xbb\xa0 \xf0\x9f\x98 \xc3\xa9", "\u9ee0 \ufffd\ufffd\ufffd \u00e9"),
    (b"\xed\xa0\x80", "\ufffd\ufffd\ufffd"),
    (b"a" * 5000 + b"\xff" + "\u00e9".encode() * 3000, "a" * 5000 + "\ufffd" + "\u00e9" * 3000),
])
def test_each_stray_byte_becomes_one_replacement(spark, data, text):
    frame = spark.createDataFrame([(bytearray(data),)], "line binary")
    assert frame.select(decode_utf8("line")).first()[0] == text


def test_mean_of_ratings_beyond_32_bits(spark, workdir):
    tables = write_tables(spark, workdir, ["7,1,5000000000", "7,2,1000000000"], ["7,2001,Big"])
    assert rankings.titled_averages(spark, tables).first().avg_rating == 3e9
