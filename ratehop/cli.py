"""Command line: load delivered text files into line tables, run jobs, run streams.

    python -m ratehop ingest TABLES_DIR --ratings R.txt... --titles T.csv... --follows G.csv...
    python -m ratehop run JOB TABLES_DIR [--output PATH [--single-file] | --preview N]
    python -m ratehop stream {review_counts,movie_year_averages,rating_quarantine,late_rating_report} LANDING STATE [--continuous]
    python -m ratehop list

Jobs that have a text layout (``movie_review_counts``, ``movie_year_averages``,
``titled_averages``, ``ranked_titles_report``, ``shortest_distances``, report lines of
the rankings and histograms) write it to ``--output``; every other job writes a Parquet
table there. Report lines are written in order as part files, or as one file with
``--single-file``. Without ``--output`` the first ``--preview`` rows are printed. Output folders must
not exist yet.
"""

from __future__ import annotations

import argparse
import functools
import sys

from pyspark.sql import functions as F

from ratehop.plans import catalogue, deliveries, estimates, graph, insights, network, rankings, ratings, suggestions
from ratehop.session import build_session

JOBS = {
    "scan_ratings_whole": ratings.scan_ratings_whole,
    "scan_ratings_dated": ratings.scan_ratings_dated,
    "scan_ratings_exact": ratings.scan_ratings_exact,
    "scan_ratings_loose": ratings.scan_ratings_loose,
    "validate_ratings_strict": ratings.validate_ratings_strict,
    "movie_review_counts": ratings.movie_review_counts,
    "movie_year_averages": ratings.movie_year_averages,
    "movie_averages": ratings.movie_averages,
    "rating_line_quarantine": ratings.rating_line_quarantine,
    "rule_validity_summary": ratings.rule_validity_summary,
    "rating_file_summary": ratings.rating_file_summary,
    "late_rating_report": ratings.late_rating_report,
    "scan_titles": catalogue.scan_titles,
    "scan_titles_latin1": catalogue.scan_titles_latin1,
    "title_line_quarantine": catalogue.title_line_quarantine,
    "first_titles": catalogue.first_titles,
    "duplicate_title_ids": catalogue.duplicate_title_ids,
    "title_labels": catalogue.title_labels,
    "ranked_titles": rankings.ranked_titles,
    "ranked_titles_sql": rankings.ranked_titles_sql,
    "ranked_titles_report": rankings.ranked_titles_report,
    "top_k_titles": rankings.top_k_titles,
    "titled_averages": rankings.titled_averages,
    "first_title_averages": rankings.first_title_averages,
    "cogroup_ratings_titles": rankings.cogroup_ratings_titles,
    "rated_titles": rankings.rated_titles,
    "unrated_titles": rankings.unrated_titles,
    "untitled_rated_movies": rankings.untitled_rated_movies,
    "joined_ratings": rankings.joined_ratings,
    "scan_edges": graph.scan_edges,
    "adjacency_lists": graph.adjacency_lists,
    "vertex_set": graph.vertex_set,
    "edge_quality_report": graph.edge_quality_report,
    "hop_distances_from_one": graph.hop_distances_from_one,
    "distance_histogram": graph.distance_histogram,
    "reachable_distances": graph.reachable_distances,
    "reachable_histogram": graph.reachable_histogram,
    "shortest_distances": graph.shortest_distances,
    "shortest_distances_resumable": graph.shortest_distances_resumable,
    "round_states": graph.round_states,
    "incremental_review_counts": deliveries.incremental_review_counts,
    "approx_distinct_raters": estimates.approx_distinct_raters,
    "approx_rating_median": estimates.approx_rating_median,
    "approx_heavy_movies": estimates.approx_heavy_movies,
    "predict_ratings": estimates.predict_ratings,
    "recommend_movies": estimates.recommend_movies,
    "rating_star_distribution": insights.rating_star_distribution,
    "yearly_top_titles": insights.yearly_top_titles,
    "most_followed_accounts": insights.most_followed_accounts,
    "user_activity": insights.user_activity,
    "mutual_follows": insights.mutual_follows,
    "movie_year_trend": insights.movie_year_trend,
    "latest_ratings": insights.latest_ratings,
    "ranked_titles_text_ids": rankings.ranked_titles_text_ids,
    "account_groups": network.account_groups,
    "account_influence": network.account_influence,
    "account_triangles": network.account_triangles,
    "account_cores": network.account_cores,
    "mutual_reach_groups": network.mutual_reach_groups,
    "similar_movies": suggestions.similar_movies,
    "follow_suggestions": suggestions.follow_suggestions,
    "follower_reach_by_source": network.follower_reach_by_source,
}

# Jobs whose result is printed or written as report lines.
REPORT_LINES = {
    "ranked_titles": rankings.ranked_title_lines,
    "ranked_titles_sql": rankings.ranked_title_lines,
    "ranked_titles_text_ids": rankings.ranked_title_lines,
    "first_title_averages": rankings.first_title_lines,
    "distance_histogram": graph.histogram_lines,
    "reachable_histogram": graph.histogram_lines,
}

# Jobs that accept strict=True: a rating line that breaks the job's rule stops the run.
STRICT_JOBS = {"ranked_titles", "ranked_titles_sql", "ranked_titles_report"}

# Jobs that take an output folder and write their own text (or table) layout.
WRITES_OWN_OUTPUT = {
    "movie_review_counts",
    "movie_year_averages",
    "titled_averages",
    "ranked_titles_report",
    "shortest_distances",
    "shortest_distances_resumable",
    "rating_line_quarantine",
    "title_line_quarantine",
    "latest_ratings",
}


def ingest(spark, tables_dir: str, ratings_paths, titles_paths, follows_paths) -> None:
    """Load delivered text files into the three line tables under ``tables_dir``."""
    from ratehop.sources.tables import read_text_lines

    base = tables_dir.rstrip("/")
    if ratings_paths:
        read_text_lines(spark, ratings_paths).write.parquet(f"{base}/rating_lines.parquet")
    if titles_paths:
        titles = read_text_lines(spark, titles_paths, binary=True, line_numbers=True)
        titles.select("line", "file_name", "line_no").write.parquet(f"{base}/title_lines.parquet")
    if follows_paths:
        follows = read_text_lines(spark, follows_paths).select("line", "file_name")
        follows.where(F.col("line").isNotNull()).write.parquet(f"{base}/follow_lines.parquet")


def show(result, preview: int) -> None:
    """Print the first rows, and say so when there are more."""
    rows = result.take(preview + 1)
    spark, schema = result.sparkSession, result.schema
    spark.createDataFrame(rows[:preview], schema).show(preview, truncate=False)
    if len(rows) > preview:
        print(f"first {preview} rows; --preview N shows more, --output PATH writes all of them")


def run_stream(spark, kind: str, landing: str, state: str, continuous: bool, preview: int) -> None:
    from ratehop.streaming import ratings as stream

    runners = {
        "review_counts": (stream.run_review_counts, stream.review_counts),
        "movie_year_averages": (stream.run_movie_year_sums, stream.movie_year_averages),
        "rating_quarantine": (stream.run_rating_quarantine, stream.quarantined_lines),
        "late_rating_report": (stream.run_late_rating_report, stream.late_rating_report),
    }
    start, result = runners[kind]
    query = start(spark, landing, state, available_now=not continuous)
    if continuous:
        query.awaitTermination()
    else:
        show(result(spark, state), preview)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratehop", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest", help="load delivered text files into line tables")
    p_ingest.add_argument("tables_dir")
    p_ingest.add_argument("--ratings", nargs="*", default=[])
    p_ingest.add_argument("--titles", nargs="*", default=[])
    p_ingest.add_argument("--follows", nargs="*", default=[])
    p_run = sub.add_parser("run", help="run one job over a tables folder")
    p_run.add_argument("job", choices=sorted(JOBS))
    p_run.add_argument("tables_dir")
    p_run.add_argument("--output", default=None)
    p_run.add_argument("--single-file", action="store_true", help="write report lines as one sorted file (one task)")
    p_run.add_argument("--preview", type=int, default=20, metavar="N", help="rows to print without --output")
    p_run.add_argument("--strict", action="store_true", help="stop on the first rating line that breaks the rule")
    p_stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    p_stream.add_argument("kind", choices=["review_counts", "movie_year_averages", "rating_quarantine", "late_rating_report"])
    p_stream.add_argument("landing")
    p_stream.add_argument("state")
    p_stream.add_argument("--continuous", action="store_true")
    p_stream.add_argument("--preview", type=int, default=20, metavar="N", help="rows of the stored result to print")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:30s} {doc}")
        return 0
    spark = build_session("ratehop", args.master)
    if args.command == "ingest":
        ingest(spark, args.tables_dir, args.ratings, args.titles, args.follows)
    elif args.command == "run":
        job = JOBS[args.job]
        if args.strict:
            if args.job not in STRICT_JOBS:
                parser.error(f"--strict applies to {', '.join(sorted(STRICT_JOBS))}")
            job = functools.partial(job, strict=True)
        if args.job in REPORT_LINES:
            lines = REPORT_LINES[args.job](job(spark, args.tables_dir))
            if args.output and args.single_file:
                # Numbered along the sort, so that the one writing task can put them in order.
                numbered = lines.withColumn("at", F.monotonically_increasing_id())
                numbered.repartition(1).sortWithinPartitions("at").select("line").write.text(args.output)
            elif args.output:
                lines.write.text(args.output)
            else:
                show(lines, args.preview)
        elif args.job in WRITES_OWN_OUTPUT:
            df = job(spark, args.tables_dir, args.output)
            if not args.output:
                show(df, args.preview)
        elif args.output:
            job(spark, args.tables_dir).write.parquet(args.output)
        else:
            show(job(spark, args.tables_dir), args.preview)
    else:
        run_stream(spark, args.kind, args.landing, args.state, args.continuous, args.preview)
    return 0


if __name__ == "__main__":
    sys.exit(main())
