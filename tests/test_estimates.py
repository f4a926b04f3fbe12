"""Sketch accuracy against exact answers, and prediction quality on held-out rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ratehop.operators.sketches import approx_distinct, approx_median, heavy_hitters
from ratehop.plans import estimates
from ratehop.operators.prediction import rmse
from tests.conftest import write_tables


def test_approx_distinct_close_to_exact(spark):
    rng = random.Random(3)
    rows = [(m, rng.randrange(10 * m * m + 1)) for m in range(1, 40) for _ in range(20 * m * m)]
    df = spark.createDataFrame(rows, "movie_id bigint, user_id bigint")
    est = {r.movie_id: r.raters for r in approx_distinct(df, "movie_id", "user_id", "raters").collect()}
    exact = {r.movie_id: r.n for r in df.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    for m, n in exact.items():
        if n <= 100:
            assert abs(est[m] - n) <= 1
        else:
            assert abs(est[m] - n) <= 0.05 * n


def test_approx_median_rank(spark):
    rng = random.Random(5)
    rows = [(m, float(rng.randint(1, 5))) for m in range(1, 30) for _ in range(rng.randint(1, 3000))]
    df = spark.createDataFrame(rows, "movie_id bigint, rating double")
    med = {r.movie_id: r.m for r in approx_median(df, "movie_id", "rating", "m").collect()}
    by_movie = {}
    for m, r in rows:
        by_movie.setdefault(m, []).append(r)
    for m, values in by_movie.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == med[m]]
        assert any(abs(k - n / 2) <= n / 100 + 1 for k in ranks)


def test_heavy_hitters_guarantee(spark):
    rng = random.Random(9)
    weights = {17: 0.10, 3: 0.02, 4: 0.0115, 5: 0.0105, 6: 0.0085}
    rows = []
    for m, w in weights.items():
        rows += [(m,)] * int(w * 100_000)
    rows += [(rng.randrange(100, 5000),) for _ in range(100_000 - len(rows))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "movie_id bigint").repartition(7)
    got = {r.movie_id: r.est_count for r in heavy_hitters(df, "movie_id", max_items=4000).collect()}
    exact = {r.movie_id: r["count"] for r in df.groupBy("movie_id").count().collect()}
    n = len(rows)
    for m, c in exact.items():
        if c >= 0.011 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, e in got.items():
        assert abs(e - exact[m]) <= 0.001 * n


def test_prediction_uses_effects_and_split(spark, workdir):
    # Made-up ratings with a real per-user offset, so user effects should help.
    rng = random.Random(21)
    user_bias = {u: rng.choice([-1.0, 0.0, 1.0]) for u in range(200)}
    movie_mean = {m: rng.uniform(2.0, 4.0) for m in range(50)}
    lines = []
    for year in range(2015, 2020):
        when = dt.datetime(year, 6, 1)
        for _ in range(3000):
            u, m = rng.randrange(200), rng.randrange(50)
            r = min(5, max(1, round(movie_mean[m] + user_bias[u] + rng.gauss(0, 0.5))))
            lines.append((f"{m},{u},{r},{year}-05-0{rng.randint(1, 9)}", f"ratings/{year}.txt", when))
    tables = write_tables(spark, workdir, lines)
    pred = estimates.predict_ratings(spark, tables).cache()
    assert pred.count() == 3000
    assert pred.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).count() == 0
    train = spark.createDataFrame([(int(x[0].split(",")[0]), float(x[0].split(",")[2])) for x in lines if x[2].year < 2019], "movie_id bigint, r double")
    means = train.groupBy("movie_id").agg(F.avg("r").alias("mm"))
    base = pred.join(means, "movie_id", "left")
    assert rmse(pred, "rating", "predicted") <= 0.8 * rmse(base, "rating", "mm")


def test_estimates_on_sample_tables(spark, sample_tables):
    from ratehop.plans import inputs

    rated = inputs.ratings(spark, sample_tables, "whole")
    exact = {r.movie_id: r.n for r in rated.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    raters = {r.movie_id: r.raters for r in estimates.approx_distinct_raters(spark, sample_tables).collect()}
    assert set(raters) == set(exact)
    for m, n in exact.items():
        assert abs(raters[m] - n) <= (1 if n <= 100 else 0.05 * n)
    counts = {r.movie_id: r["count"] for r in rated.groupBy("movie_id").count().collect()}
    total = sum(counts.values())
    heavy = {r.movie_id: r.est_count for r in estimates.approx_heavy_movies(spark, sample_tables).collect()}
    assert 17 in heavy
    for m, c in counts.items():
        if c >= 0.011 * total:
            assert m in heavy
        if c < 0.009 * total:
            assert m not in heavy
    assert all(abs(heavy[m] - counts[m]) <= 0.001 * total for m in heavy)


def test_prediction_law_on_sample_tables(spark, sample_tables):
    """No worse than 1.02 times the error of each movie's training mean."""
    predicted = estimates.predict_ratings(spark, sample_tables).cache()
    from ratehop.plans import inputs

    older = inputs.ratings(spark, sample_tables, "whole", keep=("file_time",)).where("file_time < TIMESTAMP_NTZ '2019-01-01 00:00:00'")
    means = older.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    known = predicted.join(means, "movie_id")
    assert rmse(known, "rating", "predicted") <= 1.02 * rmse(known, "rating", "mean")


def test_prediction_from_a_single_year(spark, workdir):
    lines = [(f"{m},{u},{1 + (m + u) % 5},{y}-05-01", f"ratings/{y}.txt", dt.datetime(y, 6, 1)) for y in (2018, 2019) for m in range(4) for u in range(5)]
    rows = estimates.predict_ratings(spark, write_tables(spark, workdir, lines)).collect()
    assert len(rows) == 20 and all(1 <= r.predicted <= 5 for r in rows)


def test_recommendations_on_sample_tables(spark, sample_tables):
    lists = estimates.recommend_movies(spark, sample_tables).cache()
    split = F.col("file_time") < F.expr("TIMESTAMP_NTZ '2019-01-01 00:00:00'")
    rows = estimates.typed_ratings(spark, sample_tables)
    older, later = rows.where(split), rows.where(~split)
    assert lists.join(older, ["user_id", "movie_id"], "left_semi").count() == 0
    ranks = lists.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id", "predicted"))).alias("own"))
    for row in ranks.collect():
        assert [x.rank for x in row.own] == list(range(1, 11))
        assert len({x.movie_id for x in row.own}) == 10
        assert all(a.predicted >= b.predicted and 1 <= b.predicted <= 5 for a, b in zip(row.own, row.own[1:]))
    liked = later.join(lists, ["user_id", "movie_id"]).agg(F.avg("rating")).first()[0]
    assert liked is None or liked >= 0.9 * later.agg(F.avg("rating")).first()[0]
