"""The operators with production parameters, each applied to a whole table of a data
folder: functions ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm import (exact_dedup, html_text, jaccard_join, merkle, mixing, packing, periodic_runs, pieces, quality, suffix_dedup, token_files,
                            topk_search, toxicity)
from strataflow.llm.samples import hash_fold


ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Texts differ widely in size, so batches for Python are
    bounded by 8 MB, unless the application was started with a bound of its own."""
    if not spark.sparkContext.getConf().contains(ARROW_BYTES):
        spark.conf.set(ARROW_BYTES, "8m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when every text is kept once: (doc_id, keep_id, group_size, kept, text_sha256)."""
    found = exact_dedup.new_index(spark).add(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(), capacity=2048, end_id=0)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back where each lies and its checksum."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"), vocabulary(), end_id=2)
    return token_files.read_token_files(files)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = hash_fold("doc_id", 4) == 2
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = hash_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every 50th embedding."""
    return topk_search.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars)."""
    pages = html_text.extract_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, limit=2)
    return mix.place(mix.sizes).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                       (F.col("size") * F.size("shards")).alias("taken"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and the number of different texts it is linked to."""
    docs = table(spark, data_dir, "documents")
    return jaccard_join.count_links(docs, jaccard_join.near_duplicates(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    cut = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to pieces and decode them again: number of ids, and digests of the ids and the texts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = table(spark, data_dir, "documents").select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(pieces.decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """For each text, how many runs of repeated words it has, the one with the most periods
    (of equal ones the first, then the shortest period), and digests of all runs and of
    the text without repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed")
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def manifest_report(docs: DataFrame) -> DataFrame:
    """The manifest of documents by language, and whether each one's ``received_text`` still
    belongs to it."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    same = F.col("received_text").eqNullSafe(F.col("text"))
    rows = docs.select("doc_id", "lang", merkle.record_digest(*fields, F.col("text")).alias("leaf"),
                       F.when(~same, merkle.record_digest(*fields, F.col("received_text"))).alias("changed"))
    proofs = merkle.add_proofs(rows, "leaf", "lang", ["doc_id"]).withColumn("received", F.coalesce("changed", "leaf"))
    return merkle.verify(proofs, "received").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root", "verified")
