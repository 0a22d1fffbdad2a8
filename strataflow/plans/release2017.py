"""The 2017 person file, released as fixed-width text, and the six-year cohort shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataflow import layout
from strataflow.operators.harmonize import stack_years
from strataflow.plans.panel import (
    clean_person_years,
    load_years,
    new_run_dir,
    table_path,
)
from strataflow.plans.shares import share_by_described
from strataflow.sources.fixed_width import Parsed, read_layout, write_parsed
from strataflow.sources.year_file import harmonize_year

YEARS_2017_2022 = ["2017"] + layout.DEFAULT_YEARS


def parse_2017(spark: SparkSession, data_dir: str, path: str) -> Parsed:
    """Parse the 2017 text release by its layout into a table written at ``path``:
    ``status=parsed`` holds the typed records, ``status=quarantine`` the bad ones."""
    records = spark.read.parquet(table_path(data_dir, "fyc17_text"))
    fields = read_layout(spark.read.parquet(table_path(data_dir, "fyc17_layout")))
    return write_parsed(spark, records, fields, path)


def ingest_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 2017 text release into a typed table; bad records go to quarantine.

    Each record is parsed once into one table partitioned by status: the parsed
    rows (file_name, line_no and every layout field except FILLER) and the
    quarantine (file_name, line_no, reason). Returns the main columns of the
    parsed rows.
    """
    parsed = parse_2017(spark, data_dir, new_run_dir(spark, "ingest_fixed_width"))
    return parsed.rows.select("DUPERSID", "PANEL", "VARSTR", "VARPSU", "PERWT17F", "TOTEXP17", "POVLEV17",
                              "INSCOV17", "AGE17X", "DIABDX_M18", "PRXJA17", "INSJA17X")


def enrollment_share_2017_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort for 2017-2022, 2017 from the text release.

    Bad 2017 records are written to a quarantine table and left out; the six years
    are stacked, deduplicated and estimated exactly like the 2018-2022 shares, with
    labels from the earliest year 2017-2022 that has one.
    """
    run = new_run_dir(spark, "enrollment_share_2017_2022")
    parsed = parse_2017(spark, data_dir, f"{run}/release_2017")
    y2017 = harmonize_year(parsed.rows.drop("file_name", "line_no"), "2017")
    stacked = stack_years([y2017, load_years(spark, data_dir)])
    clean = clean_person_years(stacked).clean
    clean.write.mode("errorifexists").parquet(f"{run}/clean")
    clean = spark.read.schema(clean.schema).parquet(f"{run}/clean")
    return share_by_described(spark, clean, data_dir, "RACETHX", "RACETHX_DSC", YEARS_2017_2022)
