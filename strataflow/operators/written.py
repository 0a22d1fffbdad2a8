"""Derived tables that jobs write to the session's shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write: ``strataflow.output.dir`` when set,
    else a folder under the cluster's ``spark.checkpoint.dir``."""
    root = spark.conf.get("strataflow.output.dir", None)
    if root:
        return root.rstrip("/")
    ck = spark.conf.get("spark.checkpoint.dir", None)
    if not ck:
        raise RuntimeError("set strataflow.output.dir or spark.checkpoint.dir to a shared folder")
    return ck.rstrip("/") + "/strataflow-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the output root (never reused)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_by_year(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write rows in one folder per year. Each task keeps a file open for every year it
    meets, so wide rows needn't be sorted by year in its memory first."""
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, "16")
    try:
        df.write.mode(mode).options(**options).partitionBy("meps_year").parquet(path)
    finally:
        conf.set(writers, before)


def write_table(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a derived table to a fresh folder under the output root and read it back.

    Jobs that read one derived table from several branches (the clean person-year
    table feeds the design, the cells and the labels) write it once: the branches
    then scan Parquet with pruned columns instead of re-running the whole lineage,
    and the written table cuts that lineage for recovery.
    """
    path = new_run_dir(spark, job)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
