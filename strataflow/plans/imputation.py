"""Filling missing months, so that one of them no longer removes a person from the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.operators.impute import find_donors, month_cells
from strataflow.operators.written import write_by_year
from strataflow.plans.panel import PERSON_YEAR, clean_table, new_run_dir, write_table


def fill_months(clean: DataFrame, found: DataFrame) -> DataFrame:
    """The person-years with the found codes in place, and ``imputed_months``, the names of the
    columns that were filled. Codes that weren't NULL stay as they are."""
    column = F.concat("Source", "Month", F.lit("YY"))
    fills = found.where("code IS NOT NULL").groupBy(*PERSON_YEAR).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(column.alias("name"), "code")))).alias("fills"))
    months = set(layout.harmonized_monthly())
    filled = [f"coalesce({c}, try_element_at(fills, '{c}')) AS {c}" if c in months else c for c in clean.columns]
    return clean.join(fills.hint("shuffle_hash"), PERSON_YEAR, "left").selectExpr(*filled, "coalesce(map_keys(fills), array()) AS imputed_months")


def impute_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code from a similar person for each missing monthly coverage code, with the number of
    people it could have come from.

    Writes the clean person-year table with these codes in place, partitioned by year.
    """
    clean = clean_table(spark, data_dir)
    cells = month_cells(clean, *PERSON_YEAR, layout.MONTHLY_SOURCES, layout.MONTHS, layout.month_column)
    found = write_table(spark, find_donors(cells, *PERSON_YEAR), "imputed_codes")
    write_by_year(fill_months(clean, found), new_run_dir(spark, "imputed_person_years"))
    return found
