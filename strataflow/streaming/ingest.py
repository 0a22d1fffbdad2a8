"""Streaming ingestion of yearly person files into a clean person-year table.

Producers drop a small arrival notice (meps_year, path) into a landing folder
when a yearly file is ready. A Structured Streaming query reads the notices and,
per micro-batch, reads the announced files with the typed reader, harmonizes
them and appends the rows to an append-only ``rows`` table. Progress lives in the
query's checkpoint, so a stop and restart resumes where it left off.

The clean table (one row per year and person, every kept column) and the quarantine of
conflicting person-years are kept by year. A batch derives them anew for the years it
brings, from all rows of these years, by the same dedupe as the batch jobs; it neither
reads nor writes other years. A replayed batch or a file announced twice only appends
exact copies, which the dedupe counts once, so neither changes the tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.operators.dedupe import dedupe_keys
from strataflow.operators.harmonize import stack_years
from strataflow.operators.written import write_by_year, write_table
from strataflow.sources.year_file import read_year_file
from strataflow.streaming.year_table import YearTable, touched_years

NOTICE_SCHEMA = T.StructType([T.StructField("meps_year", T.StringType()), T.StructField("path", T.StringType())])
KEYS = ["meps_year", "DUPERSID"]


def received_rows(spark: SparkSession, table_dir: str, schema: T.StructType, years: list[str]) -> DataFrame:
    """Every row of these years appended so far (exact copies included)."""
    return spark.read.schema(schema).parquet(f"{table_dir}/rows").where(F.col("meps_year").isin(years)).select(*schema.names)


def clean_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> YearTable:
    """The clean person-year table that the stream keeps."""
    return YearTable(spark, f"{table_dir}/clean", schema)


def quarantine(spark: SparkSession, table_dir: str, schema: T.StructType) -> YearTable:
    """The rows of person-years that carry several different ones."""
    return YearTable(spark, f"{table_dir}/quarantine", schema)


def run_year_file_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Process every notice that has arrived (available-now trigger) and stop.

    Call again later -- or after a crash -- with the same folders to pick up new
    notices; the checkpoint makes each notice count once per successful batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        notices = batch.select("meps_year", "path").distinct().collect()
        if not notices:
            return
        stacked = stack_years([read_year_file(spark, n["path"], n["meps_year"]) for n in notices])
        write_by_year(stacked, f"{table_dir}/rows", "append")
        years, schema = touched_years(batch), stacked.schema
        found = dedupe_keys(received_rows(spark, table_dir, schema, years), KEYS)
        found = replace(found, keyed=write_table(spark, found.keyed, "keyed_person_years"))
        quarantine(spark, table_dir, schema).replace(found.conflicts, years, batch_id)
        clean_table(spark, table_dir, schema).replace(found.clean, years, batch_id)

    stream = spark.readStream.schema(NOTICE_SCHEMA).json(landing_dir)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
