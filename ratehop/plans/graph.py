"""Jobs over the follower graph: edge parsing, adjacency, vertex sets and hop distances.

Every job validates all edge lines (a malformed line stops the run with the line and
its file in the error). Hop distances use :class:`ratehop.operators.graph.HopSearch`,
which stores each round durably below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.operators import graph as g
from ratehop.plans import inputs
from ratehop.plans.sql_fragments import edge_fields, sql_strip
from ratehop.session import scratch_dir
from ratehop.sources.edges import edge_line_padding, parse_edges
from ratehop.sources.sinks import write_key_value_text
from ratehop.sources.tables import read_follow_lines

# The two fixed sources of the two-source job, and the single source of the histogram jobs.
TWO_SOURCES = (1, 14701391)
ONE_SOURCE = (1,)
HOP_LIMIT = 5


def scan_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges follower → followed, one per line occurrence; fails on a malformed line."""
    return inputs.edges(spark, tables_dir)


SCAN_EDGES_SQL = f"""
WITH {edge_fields()}
SELECT src, dst FROM edges
"""


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every follower, the accounts it follows (ascending, repeats and self-loops kept) and their number."""
    return g.adjacency_lists(inputs.edges(spark, tables_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {edge_fields()}
SELECT src, list_sort(list(dst)) AS neighbors, COUNT(*) AS out_degree FROM edges GROUP BY src
"""


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account in the graph once, with whether it follows and whether it is followed."""
    return g.vertex_set(inputs.edges(spark, tables_dir))


VERTEX_SET_SQL = f"""
WITH {edge_fields()},
ends AS (SELECT src AS vertex, TRUE AS follows, FALSE AS followed FROM edges
         UNION ALL SELECT dst, FALSE, TRUE FROM edges)
SELECT vertex, bool_or(follows) AS follows, bool_or(followed) AS followed FROM ends GROUP BY vertex
"""


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, padded lines, distinct edges, self-loops, repeated lines and vertices."""
    lines = read_follow_lines(spark, tables_dir, ["line", "file_name"])
    parsed = parse_edges(lines.withColumn("_padded", edge_line_padding()), keep=("_padded",))
    per_pair = parsed.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("_padded").cast("long")).alias("_padded")
    )
    # Both summaries below read the pairs, so the lines are scanned once and the pairs stored.
    pairs = scratch_dir(spark, "edge-pairs")
    per_pair.write.parquet(pairs)
    per_pair = spark.read.parquet(pairs)
    vertices = g.vertex_set(per_pair).select(F.count(F.lit(1))).scalar()
    totals = per_pair.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_padded"), F.lit(0)).cast("bigint").alias("padded_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_edges"),
        F.coalesce(F.sum((F.col("src") == F.col("dst")).cast("long")), F.lit(0)).cast("bigint").alias("self_loops"),
    )
    return totals.select(
        "lines",
        "padded_lines",
        "distinct_edges",
        "self_loops",
        (F.col("lines") - F.col("distinct_edges")).alias("repeated_lines"),
        vertices.cast("bigint").alias("vertices"),
    )


EDGE_QUALITY_REPORT_SQL = f"""
WITH {edge_fields()},
raw AS (SELECT COUNT(*) AS lines,
               COUNT(*) FILTER (WHERE line <> {sql_strip("line")}) AS padded_lines FROM follow_lines),
pairs AS (SELECT COUNT(*) AS distinct_edges, COUNT(*) FILTER (WHERE src = dst) AS self_loops
          FROM (SELECT DISTINCT src, dst FROM edges)),
verts AS (SELECT COUNT(*) AS vertices FROM (SELECT src FROM edges UNION SELECT dst FROM edges))
SELECT raw.lines, raw.padded_lines, pairs.distinct_edges, pairs.self_loops,
       raw.lines - pairs.distinct_edges AS repeated_lines, verts.vertices
FROM raw, pairs, verts
"""


def _search(spark: SparkSession, tables_dir: str, sources, *, max_hops, require_out_edge=False, state_dir=None) -> g.HopSearch:
    return g.HopSearch(
        spark,
        inputs.edges(spark, tables_dir),
        sources,
        max_hops=max_hops,
        require_out_edge=require_out_edge,
        state_dir=state_dir,
    )


def hop_distances_from_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop distance from account 1 to every account within five hops."""
    return _search(spark, tables_dir, ONE_SOURCE, max_hops=HOP_LIMIT).run()


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts at each hop distance 0..5 from account 1."""
    return g.distance_histogram(hop_distances_from_one(spark, tables_dir))


def histogram_lines(histogram: DataFrame) -> DataFrame:
    """Report lines ``(distance, count)``."""
    return histogram.select(F.format_string("(%d, %d)", F.col("distance"), F.col("vertices")).alias("line"))


def reachable_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hop distance from account 1 to every account it reaches, with no hop limit."""
    return _search(spark, tables_dir, ONE_SOURCE, max_hops=None).run()


def reachable_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts at each hop distance from account 1, with no hop limit."""
    return g.distance_histogram(reachable_distances(spark, tables_dir))


def shortest_distances(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    *,
    state_dir: str | None = None,
    stop_after_round: int | None = None,
) -> DataFrame:
    """Hop distance from the nearer of accounts 1 and 14701391 (each counted only if it
    follows someone) to every account within five hops, ordered by vertex.

    Each round is stored durably under ``state_dir`` (a fresh folder below the
    checkpoint root when not given). Passing the same ``state_dir`` again resumes a
    run that stopped, so ``stop_after_round`` followed by a second call gives the
    same rows as one uninterrupted call. With ``output_path`` writes ``vertex<TAB>distance``.
    """
    search = _search(spark, tables_dir, TWO_SOURCES, max_hops=HOP_LIMIT, require_out_edge=True, state_dir=state_dir)
    search.run(stop_after_round=stop_after_round)
    out = search.distances().orderBy("vertex")
    if output_path and stop_after_round is None:
        write_key_value_text(out, "vertex", "distance", output_path)
    return out


def shortest_distances_resumable(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The two-source job interrupted after round 2 and resumed from its stored state.

    Demonstrates the restart path end to end: the second call finds rounds 0..2 in the
    state folder and only computes rounds 3..5.
    """
    state = scratch_dir(spark, "shortest-distances")
    shortest_distances(spark, tables_dir, state_dir=state, stop_after_round=2)
    return shortest_distances(spark, tables_dir, output_path, state_dir=state)


def round_states(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The two-source distance table after each round 0..5.

    The whole table after round ``r`` is stored as ``round=<r>`` in ``state_dir`` (a new folder;
    by default one below the checkpoint root), and all of them are returned.
    """
    search = _search(spark, tables_dir, TWO_SOURCES, max_hops=HOP_LIMIT, require_out_edge=True)
    return g.store_round_states(search, HOP_LIMIT, state_dir or scratch_dir(spark, "round-states"))


def _bfs_sql(seeds: str, limit: int | None) -> str:
    cap = f" AND b.distance < {limit}" if limit is not None else ""
    return f"""
WITH RECURSIVE {edge_fields()},
seeds AS ({seeds}),
bfs(vertex, distance) USING KEY (vertex) AS (
  SELECT vertex, 0 FROM seeds
  UNION
  SELECT e.dst, b.distance + 1 FROM bfs b JOIN edges e ON e.src = b.vertex
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.vertex = e.dst AND r.distance <= b.distance + 1){cap}
)"""


_ONE_SEED = "SELECT DISTINCT 1::BIGINT AS vertex FROM edges WHERE src = 1 OR dst = 1"
_TWO_SEEDS = "SELECT DISTINCT src AS vertex FROM edges WHERE src IN (1, 14701391)"

HOP_DISTANCES_FROM_ONE_SQL = _bfs_sql(_ONE_SEED, HOP_LIMIT) + "\nSELECT vertex, CAST(distance AS INTEGER) AS distance FROM bfs"
DISTANCE_HISTOGRAM_SQL = (
    _bfs_sql(_ONE_SEED, HOP_LIMIT) + "\nSELECT CAST(distance AS INTEGER) AS distance, COUNT(*) AS vertices FROM bfs GROUP BY 1 ORDER BY 1"
)
REACHABLE_DISTANCES_SQL = _bfs_sql(_ONE_SEED, None) + "\nSELECT vertex, CAST(distance AS INTEGER) AS distance FROM bfs"
REACHABLE_HISTOGRAM_SQL = (
    _bfs_sql(_ONE_SEED, None) + "\nSELECT CAST(distance AS INTEGER) AS distance, COUNT(*) AS vertices FROM bfs GROUP BY 1 ORDER BY 1"
)
SHORTEST_DISTANCES_SQL = (
    _bfs_sql(_TWO_SEEDS, HOP_LIMIT) + "\nSELECT vertex, CAST(distance AS INTEGER) AS distance FROM bfs ORDER BY vertex"
)
ROUND_STATES_SQL = (
    _bfs_sql(_TWO_SEEDS, HOP_LIMIT)
    + f"""
SELECT CAST(r.round AS INTEGER) AS round, b.vertex, CAST(b.distance AS INTEGER) AS distance
FROM bfs b JOIN (SELECT range AS round FROM range(0, {HOP_LIMIT + 1})) r ON b.distance <= r.round"""
)
