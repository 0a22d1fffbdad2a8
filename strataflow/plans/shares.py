"""Shares of the exchange cohort by demographic group, per year, with standard errors.

The exchange cohort is every person-year with at least one month on a private plan
bought through the marketplace exchange (PRX code 1) and no missing PRX month.
Each year is its own design (strata VARSTR, PSUs (VARSTR, VARPSU), weight
PERWTYYF); the cohort is a domain of it, so every PSU of the year counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions.bands import age_band_9
from strataflow.plans.panel import (
    clean_table,
    describe_column,
    in_cohort,
    merged_labels,
    year_design,
)


def share_by_group(clean: DataFrame, group: str | Column, name: str) -> DataFrame:
    """pct and pct_se of each group within the cohort, per year."""
    return year_design(clean).proportion(group, in_cohort(), name=name)


def share_by_described(spark: SparkSession, clean: DataFrame, data_dir: str, variable: str, dsc: str,
                       years: list[str] | None = None) -> DataFrame:
    labels = merged_labels(spark, data_dir, years)
    rows = describe_column(clean, labels, variable, dsc)
    return share_by_group(rows, dsc, dsc)


def enrollment_share_by_year_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year 2018-2022, each race/ethnicity group's weighted share of the
    exchange cohort, with its linearized standard error."""
    clean = clean_table(spark, data_dir)
    return share_by_described(spark, clean, data_dir, "RACETHX", "RACETHX_DSC")


def enrollment_share_by_year_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each census region's share of the exchange cohort per year."""
    clean = clean_table(spark, data_dir)
    return share_by_described(spark, clean, data_dir, "REGIONYY", "REGION_DSC")


def enrollment_share_by_year_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poverty category's share of the exchange cohort per year."""
    clean = clean_table(spark, data_dir)
    return share_by_described(spark, clean, data_dir, "POVCATYY", "POVCAT_DSC")


def enrollment_share_by_year_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nine-band age group's share of the exchange cohort per year."""
    clean = clean_table(spark, data_dir)
    return share_by_group(clean.withColumn("AGE_GRP_9", age_band_9(F.col("AGEYYX"))), "AGE_GRP_9", "AGE_GRP_9")


def survey_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort per year (estimate only)."""
    return enrollment_share_by_year_race(spark, data_dir).select("meps_year", "RACETHX_DSC", "pct")


def survey_proportion_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearized standard errors of the race/ethnicity shares per year."""
    return enrollment_share_by_year_race(spark, data_dir).select("meps_year", "RACETHX_DSC", "pct_se")


def exchange_share_of_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the weighted share of all people in the exchange cohort, with SE."""
    clean = clean_table(spark, data_dir)
    d = year_design(clean)
    est = d.ratio(F.when(in_cohort(), d.weight_col).otherwise(0.0), d.weight_col, F.lit(True))
    return est.select("meps_year", F.col("ratio").alias("share"), F.col("se").alias("share_se"))


ALL_YEARS_SHARE_YEARS = layout.DEFAULT_YEARS
