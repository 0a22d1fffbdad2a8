"""Table-building jobs: typed scans, harmonized and stacked years, labels, bands,
joins, the clean person-year table and the pooled person table analysts reuse.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions import bands
from strataflow.functions.labels import strip_code_prefix as strip_prefix_col
from strataflow.functions.labels import title_case as title_case_col
from strataflow.functions.names import harmonize_names as harmonized
from strataflow.operators.codebook import decode, describe
from strataflow.operators.harmonize import pooled_weight as pooled_weight_col
from strataflow.operators.harmonize import relocate
from strataflow.operators.harmonize import tag_year as tag_year_op
from strataflow.operators.joins import left_join_null_safe
from strataflow.operators.reshape import pivot_sources as pivot_sources_op
from strataflow.operators.written import write_by_year
from strataflow.plans.coverage import prx_cohort
from strataflow.plans.panel import (
    clean_person_years,
    clean_table,
    load_codebook,
    load_linkage,
    load_years,
    merged_labels,
    new_run_dir,
    write_table,
    year_path,
)
from strataflow.sources.year_file import scan_year_file as scan_file

STACKED_VIEW = ["meps_year", "DUPERSID", "PANEL", "VARSTR", "VARPSU", "PERWTYYF", "TOTEXPYY",
                "INSCOVYY", "AGEYYX", "DIABDX_M18", "PRXJAYY", "INSJAYY"]


def scan_year_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2020 file (codes stored as doubles) read with its declared schema."""
    df = scan_file(spark, year_path(data_dir, 2020), 2020)
    return df.select("DUPERSID", "PANEL", "VARSTR", "VARPSU", "PERWT20F", "TOTEXP20", "POVLEV20",
                     "INSCOV20", "AGE20X", "DIABDX_M18", "PRXJA20", "INSJA20X", "TRIJA20X")


def scan_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-year linkage file, its four columns under their own names."""
    return load_linkage(spark, data_dir)


def harmonize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the 2019 file renamed to its year-free name (values unchanged)."""
    df = scan_file(spark, year_path(data_dir, 2019), 2019)
    out = df.toDF(*harmonized(df.columns, "19"))
    return out.select("DUPERSID", "PANEL", "PERWTYYF", "AGEYYX", "MARRYYYX", "DIABDX_M18", "DOBYY",
                      "PRXJAYY", "PRIMYYY", "INSJAYY", "TRIJAYYX", "PRXZZYY")


def tag_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2021 rows with their year as text."""
    df = scan_file(spark, year_path(data_dir, 2021), 2021)
    return tag_year_op(df, 2021).select("DUPERSID", "meps_year")


# The monthly coverage block of a harmonized row: seven sources and the any-coverage flag.
MONTHLY_PATTERN = "^(PRI|PEG|PNG|POG|PRX|MCR|MCD|INS)(JA|FE|MA|AP|MY|JU|JL|AU|SE|OC|NO|DE)YY$"


def select_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 61 named columns of every yearly file, harmonized and stacked with the year.

    A file missing one of them fails the job; the monthly block is pruned at the scan.
    """
    named = [c for c in layout.harmonized_named() if c != "DUPERSID"]
    return load_years(spark, data_dir).select("DUPERSID", "meps_year", *named)


def select_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 96 monthly coverage columns of every stacked row, chosen by name pattern."""
    stacked = load_years(spark, data_dir)
    return stacked.select("DUPERSID", "meps_year", stacked.colRegex(f"`{MONTHLY_PATTERN}`"))


def relocate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean person-year and month, the released source flags with the derived
    other-coverage flag OTH moved right before the any-coverage flag INS."""
    clean = clean_table(spark, data_dir)
    ids = ["DUPERSID", "meps_year"]
    flags = pivot_sources_op(clean, ids)
    oth = (~F.col("MCR") & ~F.col("PRI") & ~F.col("MCD") & F.col("INS")).alias("OTH")
    return relocate(flags.select("*", oth), "OTH", before="INS")


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five harmonized years stacked by name, every row kept."""
    return load_years(spark, data_dir).select(*STACKED_VIEW)


def pooled_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled weight per stacked row: annual weight over the five requested years."""
    years = layout.DEFAULT_YEARS
    return load_years(spark, data_dir, years).select(
        "DUPERSID", "meps_year", "PERWTYYF", pooled_weight_col("PERWTYYF", len(years)).alias("POOLWTYYF")
    )


def join_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled stratum and PSU attached to every stacked row (left join, NULL matches NULL)."""
    rows = load_years(spark, data_dir).select("DUPERSID", "meps_year", "PANEL")
    out = left_join_null_safe(rows, load_linkage(spark, data_dir), ["DUPERSID", "PANEL"])
    return out.select("DUPERSID", "meps_year", "PANEL", "STRA9622", "PSU9622")


def join_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange months and cohort flag attached to every stacked row (repeats on both sides)."""
    stacked = load_years(spark, data_dir)
    cohort = prx_cohort(stacked)
    out = left_join_null_safe(stacked.select("DUPERSID", "meps_year", "PERWTYYF"), cohort,
                              ["DUPERSID", "meps_year"])
    return out.select("DUPERSID", "meps_year", "PERWTYYF", "prx_mmos", "in_prx_plan")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """RACETHX of each stacked row with its codebook label (earliest year wins)."""
    rows = load_years(spark, data_dir).select("DUPERSID", "meps_year", "RACETHX")
    return decode(rows, merged_labels(spark, data_dir), "RACETHX", "RACETHX_label", value_col="label")


def strip_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each codebook label with its leading code and blank removed."""
    cb = load_codebook(spark, data_dir)
    return cb.select("meps_year", "variable", "code", "label",
                     strip_prefix_col(F.col("label"), F.col("code")).alias("stripped"))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each codebook label title-cased on word boundaries."""
    cb = load_codebook(spark, data_dir)
    return cb.select("meps_year", "variable", "code", "label", title_case_col(F.col("label")).alias("titled"))


def codebook_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label and clean description per variable and code over 2018-2022."""
    return merged_labels(spark, data_dir).select("variable", "code", "label", "description")


def describe_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten description columns of coded demographics and diagnoses, per stacked row."""
    rows = load_years(spark, data_dir).select("DUPERSID", "meps_year", *[v for v, _ in layout.LABEL_PAIRS])
    out = describe(rows, merged_labels(spark, data_dir), layout.LABEL_PAIRS)
    return out.select("DUPERSID", "meps_year", *[d for _, d in layout.LABEL_PAIRS])


def age_band_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three age bands per stacked row."""
    rows = load_years(spark, data_dir)
    return rows.select("DUPERSID", "meps_year", "AGEYYX", bands.age_band_3(F.col("AGEYYX")).alias("AGE_GRP_3"))


def age_band_9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine age bands per stacked row."""
    rows = load_years(spark, data_dir)
    return rows.select("DUPERSID", "meps_year", "AGEYYX", bands.age_band_9(F.col("AGEYYX")).alias("AGE_GRP_9"))


def dedupe_person_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean person-year table: exact repeats once, conflicting person-years quarantined.

    Writes the conflicting rows to a quarantine table and the clean table (every
    kept column) under a fresh run folder, and returns the clean table's main columns.
    """
    result = clean_person_years(load_years(spark, data_dir))
    result = replace(result, keyed=write_table(spark, result.keyed, "keyed_person_years"))
    run = new_run_dir(spark, "dedupe_person_years")
    result.conflicts.write.mode("errorifexists").parquet(f"{run}/quarantine")
    write_by_year(result.clean, f"{run}/clean")
    return spark.read.schema(result.clean.schema).parquet(f"{run}/clean").select(*STACKED_VIEW)


POOLED_VIEW = ["meps_year", "DUPERSID", "PANEL", "VARSTR", "VARPSU", "PERWTYYF", "PRXJAYY", "INSJAYY",
               "STRA9622", "PSU9622", "POOLWTYYF", "RACETHX_DSC", "INSCOV_DSC", "AGE_GRP_3", "AGE_GRP_9"]


def pooled_rows(spark: SparkSession, data_dir: str, years: list[str]) -> DataFrame:
    """Stacked, linked and described person-years of the given years (repeats kept),
    every kept column plus STRA9622, PSU9622, the ten descriptions and both age bands."""
    stacked = load_years(spark, data_dir, years)
    # The narrow linkage rows are held in memory, instead of sorting the wide ones.
    linked = left_join_null_safe(stacked, load_linkage(spark, data_dir).hint("shuffle_hash"), ["DUPERSID", "PANEL"])
    described = describe(linked, merged_labels(spark, data_dir, layout.DEFAULT_YEARS), layout.LABEL_PAIRS)
    return described.withColumns({
        "AGE_GRP_3": bands.age_band_3(F.col("AGEYYX")),
        "AGE_GRP_9": bands.age_band_9(F.col("AGEYYX")),
    })


def read_pooled(spark: SparkSession, path: str) -> DataFrame:
    """A pooled person table with POOLWTYYF derived at read time: the annual weight
    over the number of years present. Adding a year therefore rewrites only that
    year's partition, never the others."""
    df = spark.read.parquet(path).withColumn("meps_year", F.col("meps_year").cast("string"))
    n_years = df.select("meps_year").distinct().count()
    return df.withColumn("POOLWTYYF", pooled_weight_col("PERWTYYF", n_years))


def write_pooled(df: DataFrame, path: str) -> None:
    """Replace the year partitions present in ``df``; other years stay untouched.

    Dynamic partition overwrite makes a rerun, or a rerun after a stop, leave
    exactly one copy of each written year.
    """
    write_by_year(df, path, "overwrite", partitionOverwriteMode="dynamic")


def pooled_person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked, harmonized, linked and described 2018-2022 table, written by year.

    Its pooled weight is the annual weight over the number of years asked for.
    """
    path, years = new_run_dir(spark, "pooled_person_table"), layout.DEFAULT_YEARS
    # Reading each year checks its required columns before anything is written.
    rows = pooled_rows(spark, data_dir, years).withColumn("POOLWTYYF", pooled_weight_col("PERWTYYF", len(years)))
    write_pooled(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*POOLED_VIEW)


def add_year(spark: SparkSession, data_dir: str, path: str, year: str) -> None:
    """Add (or replace) one year's partition of a pooled person table."""
    write_pooled(pooled_rows(spark, data_dir, [year]), path)


def add_year_to_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled table for 2018-2021, then add 2022 twice; the result holds
    one copy of each year and the pooled weight over five years."""
    path = new_run_dir(spark, "add_year_to_pooled")
    write_pooled(pooled_rows(spark, data_dir, layout.DEFAULT_YEARS[:-1]), path)
    add_year(spark, data_dir, path, layout.DEFAULT_YEARS[-1])
    add_year(spark, data_dir, path, layout.DEFAULT_YEARS[-1])
    return read_pooled(spark, path).select(*POOLED_VIEW)
