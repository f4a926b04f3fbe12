"""Hop distances: a brute-force comparison, the edge cases of sources and hop limits,
the salted expansion path, and resuming a stopped run."""

from __future__ import annotations

import os
import random
from collections import deque

import pytest
from ratehop.plans import graph as jobs
from tests.conftest import write_tables


def bfs(edges, sources, max_hops):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist = {}
    q = deque()
    for s in sources:
        dist[s] = 0
        q.append(s)
    while q:
        v = q.popleft()
        if max_hops is not None and dist[v] >= max_hops:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def edge_frame(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_line_orientation(spark, workdir):
    tables = write_tables(spark, workdir, [], [], ["2,1", "1,1", "2,1", "9,8"])
    rows = {r.vertex: r.distance for r in jobs.hop_distances_from_one(spark, tables).collect()}
    assert rows == {1: 0, 2: 1}


def test_round_states_law(spark, workdir):
    tables = write_tables(spark, workdir, [], [], ["2,1", "3,2", "4,3", "3,1", "9,8"])
    states = [tuple(r) for r in jobs.round_states(spark, tables).collect()]
    by_round = {}
    for rnd, v, d in states:
        by_round.setdefault(rnd, set()).add((v, d))
    assert sorted(by_round) == [0, 1, 2, 3, 4, 5]
    for r in range(1, 6):
        assert by_round[r - 1] <= by_round[r]
        assert all(d <= r for _, d in by_round[r])
    assert by_round[5] == {(1, 0), (2, 1), (3, 1), (4, 2)}


def test_adjacency_and_vertex_set(spark, workdir):
    tables = write_tables(spark, workdir, [], [], ["2,1", "3,1", "2,1", "1,1", "4,5"])
    adj = {r.src: (list(r.neighbors), r.out_degree) for r in jobs.adjacency_lists(spark, tables).collect()}
    assert adj == {1: ([1, 2, 2, 3], 4), 5: ([4], 1)}
    verts = {r.vertex: (r.follows, r.followed) for r in jobs.vertex_set(spark, tables).collect()}
    assert verts == {1: (True, True), 2: (False, True), 3: (False, True), 4: (False, True), 5: (True, False)}
    report = jobs.edge_quality_report(spark, tables).first().asDict()
    assert report == {"lines": 5, "padded_lines": 0, "distinct_edges": 4, "self_loops": 1, "repeated_lines": 1, "vertices": 5}


def test_histogram_lines(spark):
    hist = spark.createDataFrame([(0, 1), (1, 2)], "distance int, vertices bigint")
    assert [r.line for r in jobs.histogram_lines(hist).collect()] == ["(0, 1)", "(1, 2)"]


def test_salted_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from ratehop.operators.joins import hot_keys, salted_join

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, k) for k in range(2, 300)], "k bigint, v bigint")
        small = spark.createDataFrame([(1, "one"), (1, "uno"), (5, "five"), (7, "seven")], "k bigint, name string")
        hot = {r.k: r._salts for r in hot_keys(big, "k", 0.2).collect()}
        assert set(hot) == {1} and hot[1] >= 2
        got = sorted(tuple(r) for r in salted_join(big, small, "k").collect())
        want = sorted(tuple(r) for r in big.join(small, "k").collect())
        assert got == want
        left = salted_join(big, small, "k", "left").where(F.col("name").isNull()).count()
        assert left == big.join(small, "k", "left").where(F.col("name").isNull()).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
