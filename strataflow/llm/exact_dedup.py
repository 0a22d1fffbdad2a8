"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct text
ever added and the id of the document that stays. A new batch is reduced to one row
per digest, anti-joined with the index by sort-merge, and what is left is appended.
The index side of that join needs no shuffle, whatever its size.

Texts are equal when they are identical after each run of blanks, tabs and line
breaks is replaced by one space. Only digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.plans.panel import new_run_dir, write_table

# At most this many digests can hold a hot share of a batch, so they can be broadcast.
HOT_DIGESTS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with white space runs as single spaces."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Persistent digest index, kept as files under ``path``.

    ``table`` is its name in the session's catalog; a later session that passes the
    same path and bucket count goes on with the same index.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table = spark, table
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.buckets = buckets

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and say which of its documents stay.

        Returns (id_col, keep_id, group_size, kept, digest), one row per input row.
        ``keep_id`` is the smallest id with that text in the batch that brought it;
        ``group_size`` counts the copies in this batch. An id names one document:
        rows that repeat the kept id all stay. A NULL id stays only where no row with
        an id has its text. Adding a batch twice changes nothing.
        """
        spark = self.spark
        digests = write_table(spark, docs.select(F.col(id_col).cast("bigint").alias("id"),
                                                 text_digest(F.col(text_col)).alias("digest")), "text_digests")
        groups = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
        groups = write_table(spark, groups, "digest_groups")
        index = spark.table(self.table)
        fresh = groups.join(index.hint("merge"), "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        spark.catalog.refreshTable(self.table)

        found = groups.join(spark.table(self.table).hint("merge"), "digest").select("digest", "keep_id", "group_size")
        found = write_table(spark, found, "digest_matches")
        # A digest with a hot share of the rows would fill one task of the join below.
        # No more than HOT_DIGESTS digests can have so many copies.
        hot_size = max(2, -(-digests.count() // HOT_DIGESTS))
        hot = F.broadcast(found.where(F.col("group_size") >= hot_size))
        rest = found.where(F.col("group_size") < hot_size)
        out = digests.join(hot, "digest").unionByName(
            digests.join(hot, "digest", "left_anti").join(rest.hint("merge"), "digest"))
        return out.select(F.col("id").alias(id_col), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh shared folder."""
    path = new_run_dir(spark, "digest_index")
    return DigestIndex(spark, "digest_index_" + path.rsplit("/", 1)[-1], path)
