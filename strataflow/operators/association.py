"""Chi-square test of two categories under a survey design (Rao and Scott 1981)."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.design import H, J, SurveyDesign, linearized_total
from strataflow.operators.written import write_table


def chi_square_tail(x: float, df: int) -> float:
    """The chance that a chi-square variable with ``df`` degrees of freedom exceeds ``x``."""
    half = max(x, 0.0) / 2
    tail, k = (math.erfc(math.sqrt(half)), 0.5) if df % 2 else (0.0, 0.0)
    while k < df / 2 and half > 0:
        tail += math.exp(k * math.log(half) - half - math.lgamma(k + 1))
        k += 1
    return min(1.0, tail) if half > 0 else 1.0


def _tails(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if math.isnan(a) else chi_square_tail(a, int(n)) for a, n in zip(x, df)], dtype="float64")


def association(design: SurveyDesign, one: str, other: str, domain: Column) -> DataFrame:
    """Whether two coded columns go together within the domain of each design:
    (by, df, chi2, correction, chi2_corrected, p_value).

    ``chi2`` compares the weighted shares of all pairs of codes with those expected if the
    columns were independent, as if people had been drawn one by one. ``correction`` is
    the mean design effect of these differences, from their errors under the design. The
    corrected value and its chance are NULL if there is one row or column of codes only,
    or if the differences have no error.
    """
    by, spark = list(design.by), design.data.sparkSession
    people = design.data.where(domain).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    cells, strata = design.cells([("a", F.col(one)), ("b", F.col(other))], design.weight_col, domain)
    total = cells.groupBy(*by).agg(F.sum("__y").alias("X"))
    of_a = cells.groupBy(*by, "a").agg(F.sum("__y").alias("Xa"))
    of_b = cells.groupBy(*by, "b").agg(F.sum("__y").alias("Xb"))
    of_pair = cells.groupBy(*by, "a", "b").agg(F.sum("__y").alias("Xab"))
    X = F.col("X")
    pairs = of_a.join(of_b, by).join(of_pair, [*by, "a", "b"], "left").join(total, by).select(
        *by, "a", "b", "X", (F.col("Xa") / X).alias("p"), (F.col("Xb") / X).alias("q"), F.coalesce(F.col("Xab") / X, F.lit(0.0)).alias("r"))
    pairs = write_table(spark, pairs.withColumn("d", F.col("r") - F.col("p") * F.col("q")), "code_pairs")

    # A PSU's score for a pair sums w * ((is a - p) * (is b - q) - d) / X over its rows. The
    # product falls into a part for each cell of the PSU that has the one code, the other, or both.
    p, q, d, y = F.col("p"), F.col("q"), F.col("d"), F.col("__y")
    rename = {"a": "cell_a", "b": "cell_b"}
    scores = pairs.join(cells.withColumnsRenamed(rename), by)
    is_a, is_b = (F.col("a") == F.col("cell_a")).cast("double"), (F.col("b") == F.col("cell_b")).cast("double")
    scores = scores.groupBy(*by, "a", "b", H, J).agg(F.sum(y * ((is_a - p) * (is_b - q) - d) / X).alias("__y"))
    errors = linearized_total(scores, [*by, "a", "b"], strata, by).select(*by, "a", "b", "__var")

    sums = pairs.join(errors, [*by, "a", "b"]).groupBy(*by).agg(
        ((F.count_distinct("a") - 1) * (F.count_distinct("b") - 1)).cast("int").alias("df"),
        F.sum(d ** 2 / (p * q)).alias("apart"), F.sum(F.col("__var") / (p * q)).alias("error")).join(people, by)
    out = sums.select(*by, "df", (F.col("n") * F.col("apart")).alias("chi2"), F.try_divide(F.col("n") * F.col("error"), F.col("df")).alias("correction"))
    out = out.withColumn("chi2_corrected", F.when(F.col("correction") >= 1e-12, F.col("chi2") / F.col("correction")))
    return out.withColumn("p_value", F.pandas_udf(_tails, "double")("chi2_corrected", "df"))
