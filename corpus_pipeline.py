"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` takes ``documents`` and ``labels`` from a folder. It drops toxic
documents, exact copies and near copies, mixes the sources to their weights and packs
the result into sequences. Each stage's result is written as Parquet in the session's
shared folder before the next one reads it, so a lost executor never costs more than
the stage at hand.

A stage is a function ``(spark, docs, data_dir) -> DataFrame``. All but the last return the
columns of ``docs``, whatever they are named. Documents without an id are only dropped
for toxicity or as copies of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from strataflow.llm.queries import table, vocabulary
from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import write_table

TOXIC_FROM = 0.5
SOURCE_WEIGHTS = (3, 1, 2)  # repeated over the sources in order of their names
MIX_SHARE = 1.5  # words in the mix, as a multiple of those of the documents
SEQUENCE_TOKENS = 2048


def _without(docs: DataFrame, judged: DataFrame, stays: str) -> DataFrame:
    """``docs`` without the ids that ``judged`` (doc_id, and a boolean) lets stay nowhere."""
    dropped = judged.groupBy("doc_id").agg(F.bool_or(stays).alias("any")).where(~F.col("any")).select(F.col("doc_id").alias("dropped_id"))
    dropped = bounded_broadcast(write_table(docs.sparkSession, dropped, "dropped_ids"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, doesn't reject."""
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"))
    return toxicity.score_toxicity(rows, model, text_col="row.text").where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    return _without(docs, exact_dedup.new_index(spark).add(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    members = jaccard_join.near_duplicates(docs)
    return _without(docs, members.withColumn("kept", F.col("doc_id") == F.col("class_id")), "kept")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, shuffled."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, limit=2).draw(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return packing.pack_documents(docs, vocabulary(), SEQUENCE_TOKENS, end_id=0)


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies), ("mixing", mix_to_weights), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
