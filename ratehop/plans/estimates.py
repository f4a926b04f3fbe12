"""Estimates over the rating files: approximate distinct raters, medians, heavy movies,
and predicted ratings for the most recent deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.functions.text import field, split_fields
from ratehop.operators.joins import salted_join
from ratehop.operators.prediction import HotKeys, choose_shrinkage, fit_baseline
from ratehop.operators.running import numbered
from ratehop.operators.sketches import approx_distinct, approx_median, heavy_hitters
from ratehop.plans import inputs
from ratehop.session import scratch_dir
from ratehop.sources.ratings import parse_ratings
from ratehop.sources.tables import read_rating_lines


def approx_distinct_raters(spark: SparkSession, tables_dir: str, *, lg_k: int = 14) -> DataFrame:
    """Estimated number of different users per movie (whole-rule lines), from a HyperLogLog sketch per movie."""
    return approx_distinct(inputs.ratings(spark, tables_dir, "whole"), "movie_id", "user_id", "raters", lg_k=lg_k)


def approx_rating_median(spark: SparkSession, tables_dir: str, *, accuracy: int = 1000) -> DataFrame:
    """A median rating per movie (loose-rule lines) from a quantile summary; rank error at most n/accuracy."""
    return approx_median(inputs.ratings(spark, tables_dir, "loose"), "movie_id", "rating", "median_rating", accuracy=accuracy)


def approx_heavy_movies(spark: SparkSession, tables_dir: str, *, min_share: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """Movies holding about one percent or more of all valid (whole-rule) lines, with estimated counts."""
    return heavy_hitters(inputs.ratings(spark, tables_dir, "whole"), "movie_id", min_share=min_share, max_items=max_items)


# Files delivered from this moment on form the held-out test set.
TEST_FROM = dt.datetime(2019, 1, 1)


def typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number ratings that carry a date, with the delivery time of their file.

    Parsed once and stored as a Parquet table in the shared checkpoint folder: the passes
    over them read typed, compressed columns instead of re-parsing text, and the lineage
    stops at the table.
    """
    lines = read_rating_lines(spark, tables_dir, ["line", "file_time"])
    parts = split_fields(F.col("line"))
    dated = (F.size(parts) >= 4) & F.coalesce(F.length(field(parts, 4)) >= 4, F.lit(False))
    typed = scratch_dir(spark, "typed-ratings")
    rated = parse_ratings(lines.where(dated), "whole", keep=("file_time",))
    rated.withColumn("rating", F.col("rating").try_cast("int")).write.parquet(typed)
    return spark.read.parquet(typed)


def predict_ratings(spark: SparkSession, tables_dir: str, *, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """Predict the ratings delivered from ``test_from`` on, from a model trained on earlier files.

    Lines need four or more fields, integer movie, user and rating, and a date of at
    least four characters. Files delivered before ``test_from`` train a regularised
    user-and-movie-effects model, its shrinkage chosen on the last training year held
    out; every line occurrence of the later files is predicted. Test labels are never
    read before prediction.
    """
    rows = typed_ratings(spark, tables_dir)
    cutoff = F.lit(test_from).cast("timestamp_ntz")
    train = rows.where(F.col("file_time") < cutoff)
    test = rows.where(F.col("file_time") >= cutoff).select("movie_id", "user_id", "rating")
    hot = HotKeys(train)
    # Shrinkage is chosen on the last training year, held out from a fit on earlier files.
    holdout_from = cutoff - F.expr("INTERVAL 1 YEAR")
    movie_shrinkage, user_shrinkage = choose_shrinkage(
        train.where(F.col("file_time") < holdout_from), train.where(F.col("file_time") >= holdout_from), hot
    )
    model = fit_baseline(train, hot, movie_shrinkage=movie_shrinkage, user_shrinkage=user_shrinkage)
    return model.predict(test).select("movie_id", "user_id", "rating", "predicted")


def recommend_movies(
    spark: SparkSession, tables_dir: str, per_user: int = 10, *, test_from: dt.datetime = TEST_FROM
) -> DataFrame:
    """For every user, the movies they have not rated yet and would rate highest.

    A movie-and-user-effects model learns from files delivered before ``test_from``. A user's effect
    moves all movies alike, so everybody's list follows one ranking of the movies, less those
    they have rated: the first ``per_user`` free places of it. No user meets every movie.
    """
    train = typed_ratings(spark, tables_dir).where(F.col("file_time") < F.lit(test_from).cast("timestamp_ntz"))
    if train.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, predicted double")
    hot = HotKeys(train)
    model = fit_baseline(train, hot)
    path = scratch_dir(spark, "ranked-movies")
    effects = model.movie_effects.withColumn("worst", -F.col("b_movie"))
    numbered(effects, [], ["worst", "movie_id"]).select("movie_id", "b_movie", F.col("place").cast("int")).write.parquet(path)
    ranked = spark.read.parquet(path)
    n_movies = ranked.count()
    rated = salted_join(train.select("user_id", "movie_id").distinct(), ranked.select("movie_id", "place"), "movie_id", hot=hot.movies)
    seen = rated.groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    enough = F.least(F.size("seen") + per_user, F.lit(n_movies))
    free = F.slice(F.array_except(F.sequence(F.lit(1), enough), "seen"), 1, per_user)
    lists = seen.select("user_id", F.posexplode(free).alias("rank", "place"))
    lists = salted_join(salted_join(lists, ranked, "place"), model.user_effects, "user_id")
    predicted = F.least(F.greatest(F.lit(model.mean) + F.col("b_movie") + F.col("b_user"), F.lit(model.low)), F.lit(model.high))
    return lists.select("user_id", (F.col("rank") + 1).cast("int").alias("rank"), "movie_id", predicted.alias("predicted"))
