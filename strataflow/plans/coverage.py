"""Coverage jobs: month flags, exposure months and cohort flags per person-year,
and weighted coverage counts per year.

Row-level forms (flags, unpivots, exposure tables) keep every stacked row unless
they say they start from the clean person-year table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions.coverage import cohort_flag, cohort_months, months_coded_skip_null
from strataflow.operators import reshape
from strataflow.plans.panel import clean_table, describe_column, load_years, merged_labels, write_table

IDS = ["DUPERSID", "meps_year"]


def enrolled_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-valued enrolled flag per stacked row, source and month."""
    return reshape.enrolled_months(load_years(spark, data_dir), IDS)


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 96 monthly codes of every stacked row as rows (NULL codes kept)."""
    return reshape.unpivot_months(load_years(spark, data_dir), IDS)


def pivot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean person-year and month with one flag per released source."""
    return reshape.pivot_sources(clean_table(spark, data_dir), IDS)


def derived_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other-coverage and uninsured flags per clean person-year and month."""
    return reshape.derived_coverage(clean_table(spark, data_dir), IDS)


def unpivot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten final source flags per clean person-year and month, as rows."""
    return reshape.unpivot_sources(clean_table(spark, data_dir), IDS)


def exposure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months enrolled per clean person-year and final source."""
    return reshape.exposure_long(clean_table(spark, data_dir), IDS)


def exposure_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of coverage per stacked row and each of ten sources, written as a long table."""
    long = reshape.exposure_long(load_years(spark, data_dir), IDS)
    return write_table(spark, long, "exposure_totals", partition_by=["meps_year"]).select(
        "DUPERSID", "meps_year", "Source", "Expos"
    )


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange (PRX) rows of the exposure table."""
    return reshape.exposure_long(load_years(spark, data_dir), IDS, ["PRX"])


def rename_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stacked row: private months as PRV, any-coverage months as TOT, PRX count as prx_mmos."""
    wide = reshape.exposure_wide(load_years(spark, data_dir), IDS, ["PRV", "TOT", "PRX"])
    return wide.withColumnRenamed("PRX", "prx_mmos")


def prx_cohort(df: DataFrame, min_months: int = 1) -> DataFrame:
    """prx_mmos and in_prx_plan per row."""
    return df.select(*IDS, cohort_months().alias("prx_mmos"), cohort_flag(min_months).alias("in_prx_plan"))


def cohort_flag_table(spark: SparkSession, data_dir: str, min_months: int = 1) -> DataFrame:
    """Exchange months and cohort flag of every stacked row (min_months defaults to 1)."""
    return prx_cohort(load_years(spark, data_dir), min_months)


def prx_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange months and cohort flag per stacked row (repeats kept)."""
    return prx_cohort(load_years(spark, data_dir))


def monthly_enrollment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted people enrolled in each final source in each month of each year."""
    months = reshape.source_months(clean_table(spark, data_dir), ["meps_year", "PERWTYYF"])
    # Few combinations of flags occur, so their people are added up before they are split by source.
    held = months.groupBy("meps_year", "Month", *layout.FINAL_SOURCES).agg(F.sum("PERWTYYF").alias("weight"), F.count(F.lit(1)).alias("n"))
    long = held.unpivot(["meps_year", "Month", "weight", "n"], layout.FINAL_SOURCES, "Source", "Enrolled")
    return long.groupBy("meps_year", "Month", "Source").agg(
        F.sum(F.when(F.col("Enrolled"), F.col("weight")).otherwise(0.0)).alias("enrolled"),
        F.sum(F.when(F.col("Enrolled"), F.col("n")).otherwise(0)).alias("n_people"),
    )


def exposure_month_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the exchange cohort spreads over 1-12 exchange months, weighted, per year."""
    clean = clean_table(spark, data_dir)
    rows = clean.select("meps_year", "PERWTYYF", cohort_months().alias("prx_mmos")).where(F.col("prx_mmos") >= 1)
    by = rows.groupBy("meps_year", "prx_mmos").agg(
        F.sum("PERWTYYF").alias("weight"), F.count(F.lit(1)).alias("n_people")
    )
    tot = rows.groupBy("meps_year").agg(F.sum("PERWTYYF").alias("__tot"))
    return by.join(tot, "meps_year").select(
        "meps_year", "prx_mmos", "weight", "n_people", F.try_divide("weight", "__tot").alias("share")
    )


def average_monthly_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weighted number of people on an exchange plan in a month, per year."""
    clean = clean_table(spark, data_dir)
    mm = F.col("PERWTYYF") * months_coded_skip_null("PRX", 1)
    return clean.groupBy("meps_year").agg(F.sum(mm).alias("member_months")).select(
        "meps_year", "member_months", (F.col("member_months") / 12.0).alias("avg_monthly")
    )


OVERLAP_SOURCES = ["PEG", "PNG", "POG", "PRX", "MCR", "MCD"]


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted people per year holding two coverage sources in the same year, per pair."""
    any_month = [F.array_contains(F.array(*[F.col(layout.month_column(s, m)).eqNullSafe(1) for m in layout.MONTHS]), True).alias(s) for s in OVERLAP_SOURCES]
    rows = clean_table(spark, data_dir).select("meps_year", "PERWTYYF", *any_month)
    ordered = sorted(OVERLAP_SOURCES)
    pairs = [
        F.when(F.col(a) & F.col(b), F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b")))
        for i, a in enumerate(ordered) for b in ordered[i + 1:]
    ]
    rows = rows.select("meps_year", "PERWTYYF", F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    return rows.groupBy("meps_year", F.col("p.source_a").alias("source_a"), F.col("p.source_b").alias("source_b")).agg(
        F.sum("PERWTYYF").alias("weight"), F.count(F.lit(1)).alias("n_people")
    )


def month_state(m: str):
    """Coverage state of a month: PRX, MCD, OTHER_INS, UNINSURED or UNKNOWN."""
    def code(s: str):
        return F.col(layout.month_column(s, m))
    return (
        F.when(code("PRX") == 1, "PRX")
        .when(code("MCD") == 1, "MCD")
        .when(code("INS") == 1, "OTHER_INS")
        .when(code("INS") == 2, "UNINSURED")
        .otherwise("UNKNOWN")
    )


def coverage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted month-to-month moves into or out of exchange coverage within a year."""
    clean = clean_table(spark, data_dir)
    states = [month_state(m) for m in layout.MONTHS]
    moves = [
        F.when((states[i] != states[i + 1]) & ((states[i] == "PRX") | (states[i + 1] == "PRX")),
               F.struct(states[i].alias("from_state"), states[i + 1].alias("to_state")))
        for i in range(len(states) - 1)
    ]
    rows = clean.select("meps_year", "PERWTYYF", F.explode(F.filter(F.array(*moves), lambda t: t.isNotNull())).alias("t"))
    return rows.groupBy("meps_year", F.col("t.from_state").alias("from_state"), F.col("t.to_state").alias("to_state")).agg(
        F.sum("PERWTYYF").alias("weight"), F.count(F.lit(1)).alias("n")
    )


def uninsured_months_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted uninsured person-months per year and race/ethnicity group."""
    clean = clean_table(spark, data_dir)
    rows = describe_column(clean, merged_labels(spark, data_dir), "RACETHX", "RACETHX_DSC")
    ins = [F.col(layout.month_column("INS", m)) for m in layout.MONTHS]
    unins = sum((F.coalesce((c != 1).cast("int"), F.lit(0)) for c in ins[1:]), F.coalesce((ins[0] != 1).cast("int"), F.lit(0)))
    known = sum((c.isNotNull().cast("int") for c in ins[1:]), ins[0].isNotNull().cast("int"))
    w = F.col("PERWTYYF")
    return rows.groupBy("meps_year", "RACETHX_DSC").agg(
        F.sum(w * unins).alias("uninsured_months"), F.sum(w * known).alias("person_months")
    ).withColumn("share", F.try_divide("uninsured_months", "person_months"))
