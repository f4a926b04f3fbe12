"""Jobs that combine ratings with the catalogue: rankings, labelled means, joins.

Every job averages the ratings *before* joining: the per-movie aggregate is planned as a
partial (map-side) hash aggregate, so the join only meets one row per movie, however
skewed the ratings are. The catalogue side is small per movie, and the join strategy
(broadcast or shuffle) is left to Spark's size estimates and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.functions.numbers import format_fixed, title_label, to_float32
from ratehop.operators.aggregate import first_per_key, mean_by_key, rating_stats
from ratehop.operators.joins import anti_join, cogroup, salted_join, semi_join
from ratehop.operators.ranking import best_first, top_k
from ratehop.plans import inputs
from ratehop.plans.sql_fragments import parsed_titles, rating_fields, sql_int, sql_num, sql_rule, title_fields
from ratehop.sources.sinks import write_key_value_text, write_single_text_file

RANKED_COLUMNS = ["movie_id", "avg_rating", "release_year", "title"]


def ranked_titles(spark: SparkSession, tables_dir: str, *, strict: bool = False) -> DataFrame:
    """The flagship ranking: each movie's mean rating joined to its catalogue lines, best first.

    Ratings follow the loose rule (``strict=True`` stops on the first bad line); a
    missing year is shown as ``Unknown``. A movie listed on two catalogue lines gives two
    rows; movies without a title and titles without a rating give none. Ties on the
    mean are broken by ``movie_id``.
    """
    means = mean_by_key(inputs.ratings(spark, tables_dir, "loose", strict=strict))
    titles = inputs.labelled_titles(spark, tables_dir)
    return means.join(titles, "movie_id").select(*RANKED_COLUMNS).orderBy(*best_first())


def ranked_title_lines(ranked: DataFrame) -> DataFrame:
    """Report lines ``0.000<TAB>year···title`` (three spaces) in ranking order."""
    return ranked.select(
        F.concat(format_fixed("avg_rating", 3), F.lit("\t"), F.col("release_year"), F.lit("   "), F.col("title")).alias("line")
    )


RANKED_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8", year="unknown")},
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("loose")} GROUP BY 1)
SELECT m.movie_id, m.avg_rating, t.release_year, t.title
FROM means m JOIN titles t USING (movie_id)
ORDER BY m.avg_rating DESC, m.movie_id
"""

# The single SQL statement answered over the registered ``ratings`` and ``titles`` views.
RANKED_TITLES_STATEMENT = """
WITH means AS (SELECT movie_id, AVG(rating) AS avg_rating FROM ratings GROUP BY movie_id),
     entries AS (SELECT DISTINCT movie_id, release_year, title FROM titles)
SELECT m.movie_id, m.avg_rating, e.release_year, e.title
FROM means m JOIN entries e ON m.movie_id = e.movie_id
ORDER BY m.avg_rating DESC, m.movie_id
"""


def ranked_titles_sql(spark: SparkSession, tables_dir: str, *, strict: bool = False) -> DataFrame:
    """The flagship ranking as one SQL statement over the views ``ratings`` and ``titles``.

    Identical catalogue rows of a movie collapse into one. The statement averages
    before it joins, which keeps the join at one row per movie.
    """
    inputs.ratings(spark, tables_dir, "loose", strict=strict).createOrReplaceTempView("ratings")
    inputs.labelled_titles(spark, tables_dir).select("movie_id", "release_year", "title").createOrReplaceTempView("titles")
    return spark.sql(RANKED_TITLES_STATEMENT)


RANKED_TITLES_SQL_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8", year="unknown")},
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("loose")} GROUP BY 1),
entries AS (SELECT DISTINCT movie_id, release_year, title FROM titles)
SELECT m.movie_id, m.avg_rating, e.release_year, e.title
FROM means m JOIN entries e USING (movie_id)
ORDER BY m.avg_rating DESC, m.movie_id
"""


def top_k_titles(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The first ``k`` rows of the flagship ranking, ties broken by movie id then title."""
    means = mean_by_key(inputs.ratings(spark, tables_dir, "loose"))
    rows = means.join(inputs.labelled_titles(spark, tables_dir), "movie_id").select(*RANKED_COLUMNS)
    return top_k(rows, k, best_first("avg_rating", ("movie_id", "title")))


TOP_K_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8", year="unknown")},
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("loose")} GROUP BY 1)
SELECT m.movie_id, m.avg_rating, t.release_year, t.title
FROM means m JOIN titles t USING (movie_id)
ORDER BY m.avg_rating DESC, m.movie_id, t.title
LIMIT 100
"""


def ranked_titles_text_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking with movie ids matched as text: ``0017`` and ``17`` are different movies."""
    means = mean_by_key(inputs.ratings(spark, tables_dir, "loose", id_type="string"))
    titles = inputs.labelled_titles(spark, tables_dir, id_type="string")
    rows = means.join(titles, "movie_id").select(*RANKED_COLUMNS)
    return rows.orderBy(F.desc("avg_rating"), "movie_id")


RANKED_TITLES_TEXT_IDS_SQL = f"""
WITH {rating_fields()},
{title_fields("utf-8")},
means AS (SELECT p[1] AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE len(p) >= 3 AND {sql_num("trim(p[3])")} GROUP BY 1)
SELECT m.movie_id, m.avg_rating, CASE WHEN f2 = 'NULL' THEN 'Unknown' ELSE f2 END AS release_year, COALESCE(f3, '') AS title
FROM means m JOIN tf ON tf.f1 = m.movie_id AND n >= 2
ORDER BY m.avg_rating DESC, m.movie_id
"""


def ranked_titles_report(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Mean per titled movie, best first, as fixed two-decimal report lines.

    Ratings follow the exact rule (exactly four fields). ``line`` is
    ``avg_text····year: title``. With ``output_path`` the lines are written, in order,
    as a single text file.
    """
    means = mean_by_key(inputs.ratings(spark, tables_dir, "exact", strict=strict))
    titles = inputs.labelled_titles(spark, tables_dir)
    avg_text = format_fixed("avg_rating", 2)
    report = means.join(titles, "movie_id").select(
        "movie_id",
        "avg_rating",
        avg_text.alias("avg_text"),
        F.concat(avg_text, F.lit("    "), title_label("release_year", "title")).alias("line"),
    )
    report = report.orderBy(*best_first())
    if output_path:
        write_single_text_file(report, "line", output_path, best_first())
    return report


RANKED_TITLES_REPORT_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8", year="unknown")},
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("exact")} GROUP BY 1)
SELECT m.movie_id, m.avg_rating, printf('%.2f', m.avg_rating) AS avg_text,
       printf('%.2f', m.avg_rating) || '    ' || t.release_year || ': ' || t.title AS line
FROM means m JOIN titles t USING (movie_id)
ORDER BY m.avg_rating DESC, m.movie_id
"""


def titled_averages(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Mean per movie as a 32-bit float, labelled ``year: title`` for each catalogue line.

    Ratings follow the whole-number rule. Catalogue lines need three fields; leading
    commas of the title are removed and the year is kept as written (``NULL`` stays
    text). The mean is computed in double precision and narrowed at the end. Ordered by
    movie id; with ``output_path`` writes ``label<TAB>mean`` lines.
    """
    means = mean_by_key(inputs.ratings(spark, tables_dir, "whole"))
    titles = inputs.titles(spark, tables_dir, require_title=True, strip_leading_commas=True, missing_year=None)
    out = means.join(titles, "movie_id").select(
        "movie_id",
        title_label("release_year", "title").alias("label"),
        to_float32("avg_rating").alias("avg_rating"),
    )
    out = out.orderBy("movie_id")
    if output_path:
        write_key_value_text(out, "label", "avg_rating", output_path)
    return out


TITLED_AVERAGES_SQL = f"""
WITH {rating_fields()},
{title_fields("utf-8")},
titles AS (SELECT CAST(f1 AS BIGINT) AS movie_id, f2 || ': ' || regexp_replace(f3, '^,+', '') AS label
           FROM tf WHERE {sql_int("f1")} AND n >= 3),
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(p[3] AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("whole")} GROUP BY 1)
SELECT m.movie_id, t.label, CAST(m.avg_rating AS FLOAT) AS avg_rating
FROM means m JOIN titles t USING (movie_id)
ORDER BY m.movie_id
"""


def first_title_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each rated movie with the title of its earliest catalogue line, 3 decimals.

    Rating lines are stripped of outer white space and follow the loose rule. The
    catalogue is read as Latin-1 and stripped; lines need three fields. The first title
    is picked by (file_name, line_no) with a ``min_by`` aggregate. Ordered by movie id.
    """
    means = mean_by_key(inputs.ratings(spark, tables_dir, "loose", strip=True))
    titles = inputs.titles(spark, tables_dir, encoding="latin-1", strip=True, require_title=True, keep=("file_name", "line_no"))
    first = first_per_key(titles, "movie_id", ["file_name", "line_no"], ["title"])
    return (
        means.join(first, "movie_id")
        .select("movie_id", format_fixed("avg_rating", 3).alias("avg_text"), "title")
        .orderBy("movie_id")
    )


def first_title_lines(df: DataFrame) -> DataFrame:
    """Report lines ``avg_text<TAB>title``."""
    return df.select(F.concat(F.col("avg_text"), F.lit("\t"), F.col("title")).alias("line"))


FIRST_TITLE_AVERAGES_SQL = f"""
WITH {rating_fields(strip=True)},
{parsed_titles("latin-1", strip=True, require_title=True)},
firsts AS (SELECT movie_id, arg_min(title, (file_name, line_no)) AS title FROM titles GROUP BY movie_id),
means AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, AVG(CAST(trim(p[3]) AS DOUBLE)) AS avg_rating
          FROM rf WHERE {sql_rule("loose")} GROUP BY 1)
SELECT m.movie_id, printf('%.3f', m.avg_rating) AS avg_text, f.title
FROM means m JOIN firsts f USING (movie_id)
ORDER BY m.movie_id
"""


def cogroup_ratings_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie on either side with its sorted valid ratings and its sorted titles.

    Ratings are counted per (movie, rating) before they are shuffled, so a movie with
    millions of ratings travels as a handful of (value, count) rows.
    """
    ratings = inputs.ratings(spark, tables_dir, "loose").select("movie_id", "rating")
    titles = inputs.titles(spark, tables_dir).select("movie_id", "title")
    return cogroup(ratings, titles, "movie_id", "rating", "title", "ratings", "titles")


COGROUP_RATINGS_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8")},
r AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, list_sort(list(CAST(trim(p[3]) AS DOUBLE))) AS ratings
      FROM rf WHERE {sql_rule("loose")} GROUP BY 1),
t AS (SELECT movie_id, list_sort(list(title)) AS titles FROM titles GROUP BY 1)
SELECT COALESCE(r.movie_id, t.movie_id) AS movie_id,
       COALESCE(r.ratings, CAST([] AS DOUBLE[])) AS ratings,
       COALESCE(t.titles, CAST([] AS VARCHAR[])) AS titles
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
"""


def _rated_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movie ids with a valid (loose) rating; the distinct is pre-aggregated per task."""
    return inputs.ratings(spark, tables_dir, "loose").select("movie_id").distinct()


TITLE_ROW = ["movie_id", "release_year", "title", "file_name", "line_no"]


def rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines whose movie has at least one valid rating (a semi-join)."""
    titles = inputs.titles(spark, tables_dir, keep=("file_name", "line_no"))
    return semi_join(titles, _rated_movie_ids(spark, tables_dir), "movie_id").select(*TITLE_ROW)


def unrated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines whose movie has no valid rating (an anti-join): the titles every ranking loses."""
    titles = inputs.titles(spark, tables_dir, keep=("file_name", "line_no"))
    return anti_join(titles, _rated_movie_ids(spark, tables_dir), "movie_id").select(*TITLE_ROW)


_RATED_IDS_SQL = f"rated AS (SELECT DISTINCT CAST(p[1] AS BIGINT) AS movie_id FROM rf WHERE {sql_rule('loose')})"

RATED_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8")},
{_RATED_IDS_SQL}
SELECT movie_id, release_year, title, file_name, line_no FROM titles
WHERE movie_id IN (SELECT movie_id FROM rated)
"""

UNRATED_TITLES_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8")},
{_RATED_IDS_SQL}
SELECT movie_id, release_year, title, file_name, line_no FROM titles
WHERE movie_id NOT IN (SELECT movie_id FROM rated)
"""


def untitled_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with valid ratings but no catalogue line, with the ratings a join would lose."""
    counts = rating_stats(inputs.ratings(spark, tables_dir, "loose")).select("movie_id", "review_count")
    title_ids = inputs.titles(spark, tables_dir, encoding="latin-1").select("movie_id")
    return anti_join(counts, title_ids, "movie_id").orderBy("movie_id")


UNTITLED_RATED_MOVIES_SQL = f"""
WITH {rating_fields()},
{title_fields("latin-1")},
ids AS (SELECT DISTINCT CAST(f1 AS BIGINT) AS movie_id FROM tf WHERE {sql_int("f1")})
SELECT CAST(p[1] AS BIGINT) AS movie_id, COUNT(*) AS review_count
FROM rf WHERE {sql_rule("loose")} AND CAST(p[1] AS BIGINT) NOT IN (SELECT movie_id FROM ids)
GROUP BY 1 ORDER BY 1
"""


def joined_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating paired with each catalogue line of its movie.

    This is a row-level join, so a movie that holds a large share of the ratings would
    put them all in one task; :func:`salted_join` spreads such movies over salt buckets.
    """
    ratings = inputs.ratings(spark, tables_dir, "loose").select("movie_id", "rating")
    titles = inputs.titles(spark, tables_dir).select("movie_id", "release_year", "title")
    return salted_join(ratings, titles, "movie_id").select("movie_id", "rating", "release_year", "title")


JOINED_RATINGS_SQL = f"""
WITH {rating_fields()},
{parsed_titles("utf-8")},
r AS (SELECT CAST(p[1] AS BIGINT) AS movie_id, CAST(trim(p[3]) AS DOUBLE) AS rating FROM rf WHERE {sql_rule("loose")})
SELECT r.movie_id, r.rating, t.release_year, t.title FROM r JOIN titles t USING (movie_id)
"""

