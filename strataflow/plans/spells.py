"""Spells of exchange coverage over 2018-2022, and how long they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.operators.spells import month_letters, spells
from strataflow.operators.survival import survival_curve
from strataflow.plans.panel import clean_table, write_table


def exchange_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's unbroken spells of exchange coverage, running on across year ends.

    The table is written. A month is unknown if its code is NULL or the person has no row
    for the year; a spell beside one is marked as open at that end.
    """
    letters = month_letters([F.col(layout.month_column("PRX", m)) for m in layout.MONTHS])
    found = spells(clean_table(spark, data_dir), "DUPERSID", "meps_year", letters, layout.DEFAULT_YEARS)
    return write_table(spark, found, "exchange_spells")


def exchange_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of spells of exchange coverage that last longer than each number of
    months, per year in which they start.

    Spells whose start wasn't seen have no known length and are left out. Those whose end
    wasn't seen are censored. A spell has the weight, stratum and PSU of its person in the
    start year.
    """
    people = clean_table(spark, data_dir).select("DUPERSID", F.col("meps_year").alias("start_year"), "VARSTR", "VARPSU", F.col("PERWTYYF").alias("weight"))
    begun = exchange_spells(spark, data_dir).where("NOT open_start").withColumn("start_year", F.year("start_month").cast("string"))
    rows = begun.join(people, ["DUPERSID", "start_year"]).select("start_year", "VARSTR", "VARPSU", "weight", "n_months", "open_end")
    psus = people.select("start_year", "VARSTR", "VARPSU").distinct()
    curve = survival_curve(write_table(spark, rows, "exchange_spell_lengths"), psus, "start_year", "VARSTR", "VARPSU")
    return curve.select("start_year", "months", "remaining", "ended", "survival", "survival_se")
