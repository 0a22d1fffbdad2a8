"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.plans.panel import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of the edges (a, b); a component is its smallest id.

    Alternates large-star and small-star steps (Kiveris et al. 2014), which turn each
    component into a star around its smallest id in few rounds, whatever its shape.
    Each round is written out, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """Join each node's neighbours to the smallest of them: the larger neighbours
        in a large-star step, the smaller ones and the node itself in a small-star one."""
        if large:
            near = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a"))
        else:
            near = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        lowest = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = near.where(F.col("v") > F.col("u")) if large else near.union(near.select("u", "u"))
        joined = moved.join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return joined.where(F.col("a") != F.col("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = write_table(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_edges")
    before, now = None, state(pairs)
    while before != now:
        pairs = write_table(spark, star(star(pairs, large=True), large=False), "component_edges")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
