"""Streaming race/ethnicity shares of the exchange cohort.

Harmonized person-year rows arrive as files in a landing folder and are read as
a stream. Each micro-batch appends its rows to an append-only ``rows`` table and
estimates the shares of the years it brings anew. Other years keep their estimates.
Because exact copies count once, a replayed batch after a restart changes nothing; the
query's checkpoint makes the restart resume from the first unprocessed file.

The estimate needs every row of a year: a person id repeated with another row
removes that person-year, and every PSU of the year counts. So a batch reads all rows of
its years again, and none of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.functions.coverage import cohort_flag
from strataflow.operators.codebook import decode
from strataflow.operators.dedupe import dedupe_keys
from strataflow.operators.design import SurveyDesign
from strataflow.operators.written import write_by_year
from strataflow.streaming.ingest import KEYS, received_rows
from strataflow.streaming.year_table import YearTable, touched_years

SHARES_SCHEMA = T.StructType([T.StructField("meps_year", T.StringType()), T.StructField("RACETHX_DSC", T.StringType()),
                              T.StructField("pct", T.DoubleType()), T.StructField("pct_se", T.DoubleType())])


def shares_from_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort from harmonized rows (repeats allowed)."""
    clean = dedupe_keys(rows, KEYS).clean
    described = decode(clean, labels, "RACETHX", "RACETHX_DSC", value_col="description")
    design = SurveyDesign(described, strata="VARSTR", psu="VARPSU", weight="PERWTYYF", by=("meps_year",))
    return design.proportion("RACETHX_DSC", F.coalesce(cohort_flag(1), F.lit(False)))


def current_shares(spark: SparkSession, table_dir: str) -> YearTable:
    """The estimates that the stream keeps."""
    return YearTable(spark, f"{table_dir}/estimates", SHARES_SCHEMA)


def run_share_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, labels: DataFrame,
                     table_dir: str, checkpoint_dir: str) -> None:
    """Process every row file that has arrived (available-now trigger) and stop."""
    def process(batch: DataFrame, batch_id: int) -> None:
        years = touched_years(batch)
        if not years:
            return
        write_by_year(batch, f"{table_dir}/rows", "append")
        estimates = shares_from_rows(received_rows(spark, table_dir, schema, years), labels)
        current_shares(spark, table_dir).replace(estimates, years, batch_id)

    stream = spark.readStream.schema(schema).parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
