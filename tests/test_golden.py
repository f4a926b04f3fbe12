"""Small worked examples with hand-checked answers, end to end through every job."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ratehop.plans import graph, rankings
from tests.conftest import write_tables

RATINGS = {32: [4, 3, 1], 45: [2, 4, 4, 5, 2], 67: [3, 4, 2, 2, 1, 2, 2]}
TITLES = [
    "31,1999,Classic Albums: Meat Loaf: Bat Out of Hell",
    "32,2004,ABC Primetime: Mel Gibson's The Passion of the Christ",
    "45,1999,The Love Letter",
    "46,1964,Rudolph the Red-Nosed Reindeer",
    "67,1997,Vampire Journals",
]
# src -> dst: 1->2, 1->3, 2->3, 2->4, 3->4, 3->5, 4->6, 5->1, 7->3, written "dst,src".
FOLLOWS = ["2,1", "3,1", "3,2", "4,2", "4,3", "5,3", "6,4", "1,5", "3,7"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    lines = [f"{m},{10 + i},{r},2022-08-05" for m, rs in RATINGS.items() for i, r in enumerate(rs)]
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), lines, TITLES, FOLLOWS)


def test_titled_averages_are_single_precision(spark, tables):
    rows = rankings.titled_averages(spark, tables).collect()
    assert [r.label for r in rows] == [
        "2004: ABC Primetime: Mel Gibson's The Passion of the Christ",
        "1999: The Love Letter",
        "1997: Vampire Journals",
    ]
    assert [str(np.float32(r.avg_rating)) for r in rows] == ["2.6666667", "3.4", "2.2857144"]


def test_ranked_titles(spark, tables):
    rows = rankings.ranked_titles(spark, tables).collect()
    assert [r.movie_id for r in rows] == [45, 32, 67]
    lines = [r.line for r in rankings.ranked_title_lines(rankings.ranked_titles(spark, tables)).collect()]
    assert lines[0] == "3.400\t1999   The Love Letter"
    assert [line.split("\t")[0] for line in lines] == ["3.400", "2.667", "2.286"]


def test_ranked_titles_sql_matches(spark, tables):
    a = [tuple(r) for r in rankings.ranked_titles(spark, tables).collect()]
    b = [tuple(r) for r in rankings.ranked_titles_sql(spark, tables).collect()]
    assert a == b


def test_report_lines(spark, tables, workdir):
    out = os.path.join(workdir, "report")
    rows = rankings.ranked_titles_report(spark, tables, out).collect()
    assert [r.avg_text for r in rows] == ["3.40", "2.67", "2.29"]
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == [
            "3.40    1999: The Love Letter",
            "2.67    2004: ABC Primetime: Mel Gibson's The Passion of the Christ",
            "2.29    1997: Vampire Journals",
        ]


def test_first_title_averages(spark, tables):
    rows = rankings.first_title_averages(spark, tables).collect()
    assert [(r.movie_id, r.avg_text) for r in rows] == [(32, "2.667"), (45, "3.400"), (67, "2.286")]


def test_unrated_titles(spark, tables):
    assert sorted(r.movie_id for r in rankings.unrated_titles(spark, tables).collect()) == [31, 46]
    assert sorted(r.movie_id for r in rankings.rated_titles(spark, tables).collect()) == [32, 45, 67]


def test_shortest_distances(spark, tables):
    rows = graph.shortest_distances(spark, tables).collect()
    assert [(r.vertex, r.distance) for r in rows] == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3)]


def test_distance_histogram(spark, tables):
    rows = graph.distance_histogram(spark, tables).collect()
    assert [(r.distance, r.vertices) for r in rows] == [(0, 1), (1, 2), (2, 2), (3, 1)]


def test_rank_by_average_breaks_ties_by_id(spark):
    from ratehop.operators.ranking import rank_by_average

    df = spark.createDataFrame([(10, 3.0), (2, 3.0), (5, 4.0)], "movie_id bigint, avg_rating double")
    assert [r.movie_id for r in rank_by_average(df).collect()] == [5, 2, 10]


def read_parts(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    return lines
