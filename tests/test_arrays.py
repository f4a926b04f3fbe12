"""Array helpers over grouped bags."""

from __future__ import annotations

from ratehop.functions.arrays import bag_head, bag_mean, bag_size, bag_sum, explode_bag
from ratehop.operators.aggregate import sorted_bag


def test_bag_statistics(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 3.0), (1, 4.0), (2, 5.0)], "movie_id bigint, rating double")
    bags = sorted_bag(df, "movie_id", "rating", "ratings")
    empty = spark.createDataFrame([(3, [])], "movie_id bigint, ratings array<double>")
    rows = {
        r.movie_id: (r.n, r.total, r.mean, r.head)
        for r in bags.unionByName(empty)
        .select("movie_id", bag_size("ratings").alias("n"), bag_sum("ratings").alias("total"),
                bag_mean("ratings").alias("mean"), bag_head("ratings").alias("head"))
        .collect()
    }
    assert rows == {1: (3, 11.0, 11.0 / 3, 3.0), 2: (1, 5.0, 5.0, 5.0), 3: (0, 0.0, None, None)}
    back = sorted(tuple(r) for r in explode_bag(bags, "movie_id", "ratings", "rating").collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_bag_runs_and_cogroup(spark):
    from ratehop.operators.joins import cogroup

    ratings = spark.createDataFrame([(1, 4.0), (1, 3.0), (1, 4.0), (2, 5.0)], "movie_id bigint, rating double")
    titles = spark.createDataFrame([(1, "B"), (1, "A"), (3, "C")], "movie_id bigint, title string")
    runs = {r.movie_id: [tuple(x) for x in r.ratings] for r in sorted_bag(ratings, "movie_id", "rating", "ratings", expand=False).collect()}
    assert runs == {1: [(3.0, 1), (4.0, 2)], 2: [(5.0, 1)]}
    full = {r.movie_id: (list(r.ratings), list(r.titles)) for r in cogroup(ratings, titles, "movie_id", "rating", "title", "ratings", "titles").collect()}
    assert full == {1: ([3.0, 4.0, 4.0], ["A", "B"]), 2: ([5.0], []), 3: ([], ["C"])}
    compact = {r.movie_id: len(r.ratings) for r in cogroup(ratings, titles, "movie_id", "rating", "title", "ratings", "titles", expand=False).collect()}
    assert compact == {1: 2, 2: 1, 3: 0}
