"""Connected components of an undirected graph, as a loop of star-rewriting joins.

Each round replaces the edges of every vertex by edges to the smallest vertex next to it:
first for its larger neighbours (large star), then for its smaller ones (small star).
Both steps keep the components and shorten every path, so after a few rounds each
component is a star around its smallest vertex. Minima are partial aggregates and the
rest are equi-joins, so a vertex with very many edges is never gathered in one task.
Every half-round is a Parquet table in the shared checkpoint folder, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehop.session import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Rows ``(vertex, component)`` for every vertex on an edge; ``component`` is the smallest
    vertex that any chain of edges reaches, the vertex itself included.

    Direction, repeated edges and self-loops change nothing (a vertex with only a self-loop
    is its own component); edges with a NULL end are ignored. Vertices are 64-bit integers.
    """
    stored = Scratch(edges.sparkSession, "components")

    def digest(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    a, b = F.col(left).cast("bigint"), F.col(right).cast("bigint")
    ends = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = stored(ends.distinct(), "edges")
    loops = current.where("u = v").select("u")
    current = current.where("u > v")
    before = None
    step = 0
    while (now := digest(current)) != before:
        before = now
        step += 1
        large = stored(_large_star(current).distinct(), f"{step}-large")
        current = stored(_small_star(large).distinct(), f"{step}-small")
        stored.drop(f"{step}-large", *([f"{step - 1}-small"] if step > 1 else []))
    stars = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select("v").union(loops).distinct().select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return stars.union(roots.join(stars, "vertex", "left_anti"))
