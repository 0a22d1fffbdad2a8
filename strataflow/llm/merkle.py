"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof
that it belongs to it.

Every row is a leaf of its group's tree, and the groups' roots are the leaves of one more
tree above them. In a tree, runs of eight neighbours are hashed together, level by level,
until one node remains. Digests are SHA-256 in lowercase hex and are joined as such.

Each level is a table of nodes. Windows over its runs supply every node's siblings by lag
and lead at fixed offsets: a window holds one run, so offsets beyond its slots are NULL.
The first node of a run hashes the parent. Levels are written out, an eighth of the one
below, so no task ever holds a tree, and a lost executor costs one level at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import write_table

FANOUT = 8


def _no_steps() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>")


def record_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its UTF-8 length, a colon and the value as text, or
    ``-`` for NULL, so different rows never read alike."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def place_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``pos``, each row's place in its group from 0, and ``n``, the group's size.

    Rows are range-partitioned by group and order, so a large group spreads over many
    tasks. Counts per partition and group then say where each part of a group begins.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = write_table(rows.sparkSession, ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle_leaves")
    parts = ordered.groupBy(group, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    of_group = Window.partitionBy(group)
    starts = parts.select(group, "part", (F.sum("rows").over(of_group.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                          F.sum("rows").over(of_group).alias("n"))
    starts = bounded_broadcast(write_table(rows.sparkSession, starts, "merkle_starts"))
    return ordered.join(starts, [group, "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add each node's ``run`` and the digests to its left and right in that run, joined."""
    nodes = nodes.withColumn("run", F.floor(F.col("pos") / FANOUT))
    run = Window.partitionBy("tree", "run").orderBy("pos")
    left = [F.lag("digest", k).over(run) for k in range(FANOUT - 1, 0, -1)]
    right = [F.lead("digest", k).over(run) for k in range(1, FANOUT)]
    return nodes.select("*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Node tables (tree, pos, n, digest) from the leaves up to one node for each tree.

    A tree that has come down to one node keeps it while larger ones go on."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("left", "digest", "right"), 256)).otherwise(F.col("digest"))
        firsts = _with_siblings(levels[-1]).where(F.col("pos") % FANOUT == 0)
        parents = firsts.select("tree", F.col("run").alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"), parent.alias("digest"))
        levels.append(write_table(leaves.sparkSession, parents, "merkle_level"))
        most = -(-most // FANOUT)
    return levels


def _add_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their tree in ``tops`` (tree, path, ...). Each leaf's
    siblings on all levels stand in front of its tree's own ``path``."""
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    nodes = levels[-1].join(tops, "tree")
    for below in levels[-2::-1]:
        above = nodes.select("tree", F.col("pos").alias("run"), F.col("path").alias("rest"), *handed)
        step = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(_no_steps())
        nodes = _with_siblings(below).join(above, ["tree", "run"]).withColumn("path", F.concat(step, "rest")).drop("run", "left", "right", "rest")
    return nodes


def add_proofs(rows: DataFrame, digest: str, group: str, order: list[str]) -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` and ``path`` to every row.

    Leaves stand in the order of ``order``, NULL first, then of their digests; groups in
    that of their names' bytes, NULL first. ``path`` lists, from leaf to root, the
    siblings to the left and right of the node that holds the row; see :func:`fold`.
    Rows that are repeated are leaves of their own. An empty table gives no rows.
    ``rows`` should be narrow, since it is shuffled: digests and ids, no texts.
    """
    spark = rows.sparkSession
    mine = rows.select(F.struct("*").alias("row"), F.col(digest).alias("digest"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                       F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"))
    mine = write_table(spark, mine, "merkle_rows")  # so that finding the ranges doesn't hash the rows twice
    leaves = place_in_groups(mine, "tree", [f"order_{i}" for i in range(len(order))] + ["digest"])
    trees = _levels(write_table(spark, leaves.select("tree", "pos", "n", "digest", "row"), "merkle_level"))

    subroots = trees[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _levels(write_table(spark, place_in_groups(subroots, "tree", ["group"]), "merkle_level"))
    root = top[-1].first()
    paths = _add_paths(top, spark.range(1).select(F.lit("all").alias("tree"), _no_steps().alias("path")))
    tops = write_table(spark, paths.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path"), "merkle_tops")
    return _add_paths(trees, tops).select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to: the manifest's own root exactly
    if the row is what it was."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify(proofs: DataFrame, digest: str) -> DataFrame:
    """Add ``folded_root``, which a digest received for each row leads to, and ``verified``:
    whether that is the manifest's root."""
    return proofs.withColumn("folded_root", fold(F.col(digest), F.col("path"))).withColumn("verified", F.col("folded_root") == F.col("root"))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, from leaf to root and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
