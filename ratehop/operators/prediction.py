"""Rating prediction from user and movie effects (a regularised baseline model).

The model predicts ``mu + b_movie + b_user``, clipped to the rating scale, where

* ``mu`` is the mean training rating,
* ``b_movie = sum(r - mu) / (n_movie + movie_shrinkage)``, and
* ``b_user = sum(r - mu - b_movie) / (n_user + user_shrinkage)``.

The shrinkage terms pull effects estimated from few ratings towards zero; they are
chosen on held-out rows by :func:`choose_shrinkage`. Training is a handful of grouped
aggregates and joins. Rating rows meet the per-movie and per-user tables through
:func:`ratehop.operators.joins.salted_join`, because one movie or one heavy user can hold
a large share of the rows; the hot keys are found once and reused by every join.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.operators.joins import hot_keys, salted_join
from ratehop.session import checkpoint_root


DEFAULT_SHRINKAGE = (25.0, 100.0)


class HotKeys:
    """Hot movie and user ids of a rating table: at most ``1/min_share`` rows each.

    Each list is looked for when a join first has to salt its key, and then kept.
    """

    def __init__(self, rows: DataFrame, min_share: float = 0.002):
        self._rows, self._min_share = rows, min_share

    @functools.cached_property
    def _movies(self) -> DataFrame:
        return hot_keys(self._rows, "movie_id", self._min_share)

    @functools.cached_property
    def _users(self) -> DataFrame:
        return hot_keys(self._rows, "user_id", self._min_share)

    def movies(self) -> DataFrame:
        return self._movies

    def users(self) -> DataFrame:
        return self._users


def _ratings(rows: DataFrame) -> DataFrame:
    return rows.select("movie_id", "user_id", F.col("rating").cast("double").alias("rating"))


def _mean(rated: DataFrame) -> float:
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("no rows to fit")
    return float(mean)


def _movie_effects(rated: DataFrame, mu, shrinkage: float) -> DataFrame:
    return rated.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("b_movie")
    )


def _user_sums(rated: DataFrame, movie_effects: DataFrame, mu, hot: HotKeys) -> DataFrame:
    with_movie = salted_join(rated, movie_effects, "movie_id", hot=hot.movies)
    return with_movie.groupBy("user_id").agg(
        F.sum(F.col("rating") - mu - F.col("b_movie")).alias("s_user"), F.count(F.lit(1)).alias("n_user")
    )


def _clip(x, low: float, high: float):
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


@dataclass
class BaselineModel:
    mean: float
    movie_effects: DataFrame  # movie_id, b_movie
    user_effects: DataFrame  # user_id, b_user
    hot: HotKeys
    low: float = 1.0
    high: float = 5.0

    def predict(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a prediction column to rows with ``movie_id`` and ``user_id``."""
        with_movie = salted_join(rows, self.movie_effects, "movie_id", "left", hot=self.hot.movies)
        with_user = salted_join(with_movie, self.user_effects, "user_id", "left", hot=self.hot.users)
        raw = F.lit(self.mean) + F.coalesce(F.col("b_movie"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0))
        return with_user.withColumn(name, _clip(raw, self.low, self.high)).drop("b_movie", "b_user")


def fit_baseline(
    train: DataFrame,
    hot: HotKeys,
    *,
    movie_shrinkage: float = DEFAULT_SHRINKAGE[0],
    user_shrinkage: float = DEFAULT_SHRINKAGE[1],
    low: float = 1.0,
    high: float = 5.0,
) -> BaselineModel:
    """Fit the model on rows with ``movie_id``, ``user_id`` and ``rating``.

    The two effect tables are written as reliable checkpoints in the shared checkpoint
    folder, which cuts the training lineage out of every later prediction.
    """
    rated = _ratings(train)
    mean = _mean(rated)
    mu = F.lit(mean)
    checkpoint_root(train.sparkSession)
    movie_effects = _movie_effects(rated, mu, movie_shrinkage).checkpoint(eager=True)
    user_effects = (
        _user_sums(rated, movie_effects, mu, hot)
        .select("user_id", (F.col("s_user") / (F.col("n_user") + F.lit(user_shrinkage))).alias("b_user"))
        .checkpoint(eager=True)
    )
    return BaselineModel(mean, movie_effects, user_effects, hot, low, high)


def choose_shrinkage(
    fit_rows: DataFrame,
    holdout_rows: DataFrame,
    hot: HotKeys,
    *,
    movie_grid: tuple[float, ...] = (25.0,),
    user_grid: tuple[float, ...] = (10.0, 100.0, 1000.0, 1e12),
    low: float = 1.0,
    high: float = 5.0,
) -> tuple[float, float]:
    """Pick (movie_shrinkage, user_shrinkage) with the lowest squared error on held-out rows.

    For one movie shrinkage, every user shrinkage shares the same per-user residual sums
    and counts, so the whole user grid is scored in a single aggregate over the held-out
    rows: the search costs one pass per movie shrinkage. Without rows on either side there is
    nothing to choose from, and the result is ``DEFAULT_SHRINKAGE``.
    """
    rated, held = _ratings(fit_rows), _ratings(holdout_rows)
    if rated.isEmpty() or held.isEmpty():
        return DEFAULT_SHRINKAGE
    mu = F.lit(_mean(rated))
    checkpoint_root(fit_rows.sparkSession)
    best: tuple[float, float, float] | None = None
    for ms in movie_grid:
        # Stored once: the joins below first measure these small sides and then read them.
        movie_effects = _movie_effects(rated, mu, ms).checkpoint(eager=True)
        user_sums = _user_sums(rated, movie_effects, mu, hot).checkpoint(eager=True)
        with_movie = salted_join(held, movie_effects, "movie_id", "left", hot=hot.movies)
        scored = salted_join(with_movie, user_sums, "user_id", "left", hot=hot.users)
        base = mu + F.coalesce(F.col("b_movie"), F.lit(0.0))
        errors = []
        for i, us in enumerate(user_grid):
            b_user = F.coalesce(F.col("s_user") / (F.col("n_user") + F.lit(us)), F.lit(0.0))
            errors.append(F.avg((F.col("rating") - _clip(base + b_user, low, high)) ** 2).alias(f"e{i}"))
        row = scored.agg(*errors).first()
        for i, us in enumerate(user_grid):
            err = row[f"e{i}"]
            if err is not None and (best is None or err < best[0]):
                best = (err, ms, us)
    return best[1:] if best else DEFAULT_SHRINKAGE


def rmse(df: DataFrame, label: str, prediction: str) -> float:
    return df.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).first()[0]
