"""Further questions over the same tables: star distributions, yearly leaders, most-followed accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehop.operators import graph as g
from ratehop.operators.aggregate import first_per_key
from ratehop.operators.joins import shuffle_width
from ratehop.operators.ranking import top_k
from ratehop.plans import inputs
from ratehop.plans.ratings import DATE_PATTERN
from ratehop.plans.sql_fragments import edge_fields, parsed_titles, rating_fields, sql_rule
from ratehop.session import scratch_dir
from ratehop.sources.tables import read_rating_lines

STARS = (1, 2, 3, 4, 5)


def rating_star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, how many valid (whole-rule) ratings gave each star from 1 to 5, and how many gave
    any other value. A pivot over a fixed list of values, so no pass is spent finding them."""
    rated = inputs.ratings(spark, tables_dir, "whole").select(
        "movie_id", F.when(F.col("rating").isin(*STARS), F.col("rating")).otherwise(F.lit(0)).alias("star")
    )
    pivoted = rated.groupBy("movie_id").pivot("star", [*STARS, 0]).agg(F.count(F.lit(1)))
    return pivoted.select(
        "movie_id",
        *[F.coalesce(F.col(str(s)), F.lit(0)).cast("bigint").alias(f"stars_{s}") for s in STARS],
        F.coalesce(F.col("0"), F.lit(0)).cast("bigint").alias("other"),
    )


RATING_STAR_DISTRIBUTION_SQL = f"""
WITH {rating_fields()},
r AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, CAST(p[3] AS BIGINT) AS rating FROM rf WHERE {sql_rule("whole")})
SELECT movie_id,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1, COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3, COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5, COUNT(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS other
FROM r GROUP BY movie_id
"""

YEARLY_TOP = 10
YEARLY_MIN_RATINGS = 20


def yearly_top_titles(spark: SparkSession, tables_dir: str, k: int = YEARLY_TOP, min_ratings: int = YEARLY_MIN_RATINGS) -> DataFrame:
    """For each rating year, the ``k`` titled movies with the best mean among those rated at
    least ``min_ratings`` times that year (dated rule), with the title of the movie's first
    catalogue line. Ties go to the smaller movie id.

    ``row_number() <= k`` over a window per year lets Spark keep only the best ``k`` rows per
    year in every task before the shuffle (a window group limit), so a year never gathers all
    of its movies in one place.
    """
    stats = (
        inputs.ratings(spark, tables_dir, "dated")
        .groupBy("rating_year", "movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
        .where(F.col("review_count") >= min_ratings)
    )
    titles = inputs.titles(spark, tables_dir, keep=("file_name", "line_no"))
    first = first_per_key(titles, "movie_id", ["file_name", "line_no"], ["title"])
    titled = stats.join(first, "movie_id")
    in_year = Window.partitionBy("rating_year").orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
    ranked = titled.withColumn("rank", F.row_number().over(in_year)).where(F.col("rank") <= k)
    return ranked.select(
        "rating_year", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating", "review_count"
    ).orderBy("rating_year", "rank")


YEARLY_TOP_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8")},
firsts AS (SELECT movie_id, arg_min(title, (file_name, line_no)) AS title FROM titles GROUP BY movie_id),
s AS (SELECT substr(p[4], 1, 4) AS rating_year, CAST(p[1] AS BIGINT) AS movie_id,
             AVG(CAST(p[3] AS DOUBLE)) AS avg_rating, COUNT(*) AS review_count
      FROM rf WHERE {sql_rule("dated")} GROUP BY 1, 2 HAVING COUNT(*) >= {YEARLY_MIN_RATINGS})
SELECT rating_year, CAST(row_number() OVER (PARTITION BY rating_year ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_rating, review_count
FROM s JOIN firsts USING (movie_id)
QUALIFY rank <= {YEARLY_TOP}
ORDER BY rating_year, rank
"""

MOST_FOLLOWED = 100


def most_followed_accounts(spark: SparkSession, tables_dir: str, k: int = MOST_FOLLOWED) -> DataFrame:
    """The ``k`` accounts with the most distinct followers (self-follows not counted), ties to
    the smaller id. Follower counts are partial aggregates, so an account followed from
    everywhere costs one row per task in the shuffle."""
    edges = g.distinct_edges(inputs.edges(spark, tables_dir))
    followers = edges.groupBy(F.col("dst").alias("account")).agg(F.count(F.lit(1)).alias("followers"))
    return top_k(followers, k, [F.col("followers").desc(), F.col("account").asc()])


MOST_FOLLOWED_ACCOUNTS_SQL = f"""
WITH {edge_fields()}
SELECT dst AS account, COUNT(DISTINCT src) AS followers FROM edges WHERE src <> dst
GROUP BY dst ORDER BY followers DESC, account LIMIT {MOST_FOLLOWED}
"""


RATINGS_A_TASK = 1 << 20


def _dealt(spark: SparkSession, tables_dir: str, rated: DataFrame) -> DataFrame:
    """``rated`` with all ratings of a movie by a user in one task, and about a million lines in each task.

    The number of tasks follows the number of lines, so what one task groups in memory does not grow with the table.
    """
    lines = read_rating_lines(spark, tables_dir, ["line"]).count()
    return rated.repartition(max(shuffle_width(spark), -(-lines // RATINGS_A_TASK)), "user_id", "movie_id")


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: valid (whole-rule) ratings, distinct movies rated, and the share of all valid
    ratings, heaviest raters first. Heavy raters are what skews joins on the user id; the
    per-user counts are partial aggregates, so they never gather one user's rows in a task."""
    rated = _dealt(spark, tables_dir, inputs.ratings(spark, tables_dir, "whole").select("user_id", "movie_id"))
    # Two grouped steps instead of a distinct aggregate: (user, movie) counts are
    # complete in each task, then each user sums them and counts its movie rows.
    per_pair = rated.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("ratings"), F.count(F.lit(1)).alias("movies")
    )
    total = per_user.select(F.sum("ratings")).scalar()
    return per_user.select(
        "user_id", "ratings", "movies", (F.col("ratings") / total).alias("share")
    ).orderBy(F.col("ratings").desc(), F.col("user_id").asc())


USER_ACTIVITY_SQL = f"""
WITH {rating_fields()},
r AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, CAST(p[2] AS BIGINT) AS user_id FROM rf WHERE {sql_rule("whole")})
SELECT user_id, COUNT(*) AS ratings, COUNT(DISTINCT movie_id) AS movies,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM r GROUP BY user_id ORDER BY ratings DESC, user_id
"""


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per following account: how many accounts it follows (self-follows not counted), how
    many of those follow it back, and the mutual share.

    The reverse-edge test joins the distinct edges with themselves on the ordered pair,
    which is unique per row, so even an account that follows everyone spreads evenly.
    """
    edges = g.distinct_edges(inputs.edges(spark, tables_dir))
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("_back"))
    marked = edges.join(reverse, ["src", "dst"], "left")
    per_account = marked.groupBy(F.col("src").alias("account")).agg(
        F.count(F.lit(1)).alias("follows"), F.count("_back").alias("mutual")
    )
    return per_account.withColumn("mutual_share", F.col("mutual") / F.col("follows"))


MUTUAL_FOLLOWS_SQL = f"""
WITH {edge_fields()},
d AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT a.src AS account, COUNT(*) AS follows, COUNT(b.src) AS mutual, COUNT(b.src) / COUNT(*) AS mutual_share
FROM d a LEFT JOIN d b ON a.src = b.dst AND a.dst = b.src
GROUP BY a.src
"""


MIN_YEAR_RATINGS = 20


def movie_year_trend(spark: SparkSession, tables_dir: str, min_ratings: int = MIN_YEAR_RATINGS) -> DataFrame:
    """Per movie, how its mean rating changed between its first and last year with enough ratings.

    Years are those of the rating dates; a year counts from ``min_ratings`` valid (dated-rule) lines,
    and a movie needs two such years. Years between them have no influence.
    """
    rated = inputs.ratings(spark, tables_dir, "dated").where(F.col("rating_year").rlike(r"^[0-9]{4}\z"))
    years = (
        rated.where("rating_year <> '0000'")
        .groupBy("movie_id", F.col("rating_year").cast("int").alias("year"))
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
        .where(F.col("n") >= min_ratings)
    )
    ends = years.groupBy("movie_id").agg(
        F.min(F.struct("year", "n", "mean")).alias("first"), F.max(F.struct("year", "n", "mean")).alias("last")
    )
    return ends.where("first.year < last.year").select(
        "movie_id",
        F.col("first.year").alias("first_year"),
        F.col("last.year").alias("last_year"),
        F.col("first.n").alias("first_ratings"),
        F.col("last.n").alias("last_ratings"),
        F.col("first.mean").alias("first_avg"),
        F.col("last.mean").alias("last_avg"),
        (F.col("last.mean") - F.col("first.mean")).alias("change"),
    )


MOVIE_YEAR_TREND_SQL = f"""
WITH {rating_fields()},
y AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, CAST(p[4][1:4] AS INTEGER) AS year, COUNT(*) AS n, AVG(CAST(p[3] AS DOUBLE)) AS mean
      FROM rf WHERE {sql_rule("dated")} AND regexp_full_match(p[4][1:4], '[0-9]{{4}}') AND p[4][1:4] <> '0000'
      GROUP BY ALL HAVING COUNT(*) >= {MIN_YEAR_RATINGS})
SELECT a.movie_id, a.year AS first_year, b.year AS last_year, a.n AS first_ratings, b.n AS last_ratings,
       a.mean AS first_avg, b.mean AS last_avg, b.mean - a.mean AS change
FROM y a JOIN y b USING (movie_id)
WHERE a.year < b.year
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY a.year, b.year DESC) = 1
"""


def latest_ratings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Each user's latest rating of each movie, stored as a Parquet table that other jobs can read.

    Lines need four fields, integer ids, a decimal rating and a real date ``YYYY-MM-DD``. The
    latest date wins, and of several ratings on it the highest, so lines delivered again change
    nothing. The table goes to the new folder ``output_path``, by default below the checkpoint root.
    """
    rated = inputs.ratings(spark, tables_dir, "dated")
    day = F.try_to_date("rated_on", "yyyy-MM-dd")
    rated = rated.where(F.col("rated_on").rlike(DATE_PATTERN)).select("movie_id", "user_id", "rating", day.alias("rated_on"))
    rated = _dealt(spark, tables_dir, rated.where("rated_on IS NOT NULL"))
    # The highest rating of a day is a plain maximum; only one row per day competes for the latest.
    days = rated.groupBy("movie_id", "user_id", "rated_on").agg(F.max("rating").alias("rating"))
    latest = days.groupBy("movie_id", "user_id").agg(F.max(F.struct("rated_on", "rating")).alias("latest"))
    path = output_path or scratch_dir(spark, "latest-ratings")
    latest.select("movie_id", "user_id", "latest.rating", "latest.rated_on").write.parquet(path)
    return spark.read.parquet(path)


LATEST_RATINGS_SQL = f"""
WITH {rating_fields()},
d AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, CAST(p[2] AS BIGINT) AS user_id, CAST(p[3] AS DOUBLE) AS rating,
             TRY_CAST(p[4] AS DATE) AS rated_on
      FROM rf WHERE {sql_rule("dated")} AND regexp_full_match(p[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT movie_id, user_id, rating, rated_on FROM d WHERE rated_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_on DESC, rating DESC) = 1
"""
