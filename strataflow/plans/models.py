"""Replicate standard errors, spending quantiles, the exchange-enrollment model and
raked weights, all over the clean person-year table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.functions.bands import age_band_3
from strataflow.functions.coverage import cohort_flag
from strataflow.operators.logistic import weighted_logistic
from strataflow.operators.quantiles import weighted_quantiles
from strataflow.operators.raking import rake
from strataflow.operators.replicate import bootstrap_proportion, jackknife_proportion
from strataflow.plans.panel import clean_table, describe_column, in_cohort, merged_labels, table_path, write_table, year_design


def _race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return describe_column(clean, merged_labels(spark, data_dir), "RACETHX", "RACETHX_DSC")


def jackknife_proportion_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort per year with delete-one-PSU jackknife SEs."""
    d = year_design(_race_rows(spark, data_dir))
    return jackknife_proportion(d, "RACETHX_DSC", in_cohort())


def bootstrap_proportion_se(spark: SparkSession, data_dir: str, replicates: int = 200) -> DataFrame:
    """Race/ethnicity shares of the exchange cohort per year with bootstrap SEs
    (PSUs resampled within strata, ``replicates`` resamples)."""
    d = year_design(_race_rows(spark, data_dir))
    return bootstrap_proportion(d, "RACETHX_DSC", in_cohort(), replicates=replicates)


def spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median and 90th percentile of yearly spending in the exchange cohort."""
    clean = clean_table(spark, data_dir)
    rows = clean.where(in_cohort() & (F.col("PERWTYYF") > 0) & F.col("TOTEXPYY").isNotNull()).select(
        "meps_year", F.col("TOTEXPYY").alias("x"), F.col("PERWTYYF").alias("w"))
    rows = write_table(spark, rows, "spending_quantile_rows")
    q = weighted_quantiles(spark, rows, "meps_year", "x", "w", [0.5, 0.9])
    return q.groupBy("meps_year").pivot("q", [0.5, 0.9]).agg(F.first("value")).select(
        "meps_year", F.col("`0.5`").alias("p50"), F.col("`0.9`").alias("p90"))


MODEL_TERMS = (["intercept"] + [f"RACETHX_{c}" for c in range(2, 6)] + ["SEX_2"]
               + [f"REGIONYY_{c}" for c in range(2, 5)] + [f"POVCATYY_{c}" for c in range(2, 6)] + ["AGEYYX"])


def exchange_enrollment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic model of being in the exchange cohort, per year.

    A year whose categories separate members from others has no finite coefficients;
    they are NULL.

    Rows with a non-NULL cohort flag, positive weight and a known non-negative age;
    indicators for race/ethnicity 2-5, sex 2, region 2-4 and poverty category 2-5,
    and age as a number.
    """
    clean = clean_table(spark, data_dir)
    flag = cohort_flag(1)
    ind = {f"RACETHX_{c}": F.col("RACETHX") == c for c in range(2, 6)}
    ind["SEX_2"] = F.col("SEX") == 2
    ind.update({f"REGIONYY_{c}": F.col("REGIONYY") == c for c in range(2, 5)})
    ind.update({f"POVCATYY_{c}": F.col("POVCATYY") == c for c in range(2, 6)})
    rows = clean.where(flag.isNotNull() & (F.col("PERWTYYF") > 0) & (F.col("AGEYYX") >= 0)).select(
        "meps_year", flag.cast("double").alias("y"), F.col("PERWTYYF").alias("w"),
        *[F.coalesce(c, F.lit(False)).cast("double").alias(n) for n, c in ind.items()],
        F.col("AGEYYX").cast("double").alias("AGEYYX"))
    rows = write_table(spark, rows, "enrollment_model_rows")
    coefs = weighted_logistic(spark, rows, "meps_year", "y", "w", MODEL_TERMS, keep_unsolved=True)
    out = [(year, term, None if math.isnan(value) else value) for year, terms in coefs.items() for term, value in terms.items()]
    schema = T.StructType([T.StructField("meps_year", T.StringType()), T.StructField("term", T.StringType()),
                           T.StructField("coef", T.DoubleType())])
    return spark.createDataFrame(out, schema)


RAKING_MARGINS = ["AGE_GRP_3", "SEX", "RACETHX", "REGIONYY"]


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person weights raked to each year's external population totals by age band, sex,
    race/ethnicity and region. People outside these categories, such as those who left
    the survey's scope, have a NULL raked weight."""
    clean = clean_table(spark, data_dir)
    rows = clean.select("meps_year", "DUPERSID", "PERWTYYF", "SEX", "RACETHX", "REGIONYY",
                        age_band_3(F.col("AGEYYX")).alias("AGE_GRP_3"))
    rows = write_table(spark, rows, "raking_rows")
    controls = spark.read.parquet(table_path(data_dir, "population_controls")).distinct()
    targets = controls.select("meps_year", "margin", "category", F.col("population").alias("target"))
    raked, _ = rake(rows, "meps_year", "PERWTYYF", RAKING_MARGINS, targets)
    return raked.select("meps_year", "DUPERSID", "PERWTYYF", *RAKING_MARGINS, "raked_weight")
