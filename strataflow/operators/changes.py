"""Changes of shares between years that one survey design covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.design import H, J, SurveyDesign, linearized_total


def share_changes(design: SurveyDesign, year: str, years: list[str], group: str, domain: Column) -> DataFrame:
    """The change of each group's share of the domain between any two of ``years``, with its
    standard error: (from_year, to_year, group, change, change_se).

    In one year, a PSU scores (its group weight - share * its weight) / X, X being the
    year's domain weight. The score of a change is the later year's less the earlier
    one's, so a PSU that is in both adds their covariance. Years without domain weight
    have no shares and take no part. A group that only one of the two years has counts
    with a share of 0 in the other.
    """
    cells, strata = design.cells([("year", F.col(year)), (group, F.col(group))], design.weight_col, domain)
    totals = cells.groupBy("year").agg(F.sum("__y").alias("total")).where("total > 0")
    shares = cells.groupBy("year", group).agg(F.sum("__y").alias("y")).join(totals, "year").select(
        "year", group, (F.col("y") / F.col("total")).alias("share"))

    weights = cells.groupBy("year", H, J).agg(F.sum("__y").alias("x")).join(totals, "year")
    own = cells.join(totals, "year").select("year", group, H, J, (F.col("__y") / F.col("total")).alias("z"))
    expected = shares.join(weights, "year").select("year", group, H, J, (-F.col("share") * F.col("x") / F.col("total")).alias("z"))
    scores = own.unionByName(expected)

    # Each year is the later one of its pairs with those before it, and the earlier one of the rest.
    pair = [F.least("year", "other").alias("from_year"), F.greatest("year", "other").alias("to_year")]
    sign = F.when(F.col("year") > F.col("other"), 1.0).otherwise(-1.0)

    def changed(rows: DataFrame, value: str, *keys: str) -> DataFrame:
        others = rows.withColumn("other", F.explode(F.array(*map(F.lit, years)))).where("year != other")
        both = others.join(totals.select(F.col("year").alias("other")), "other")
        return both.groupBy(*pair, group, *keys).agg(F.sum(sign * F.col(value)).alias("__y"))

    keys = ["from_year", "to_year", group]
    errors = linearized_total(changed(scores, "z", H, J), keys, strata, [])
    # A NULL group is a group, so the two meet in a union, not in a join.
    both = changed(shares, "share").select(*keys, F.col("__y").alias("change"), F.lit(None).cast("double").alias("change_se")).unionByName(
        errors.select(*keys, F.lit(None).cast("double").alias("change"), F.sqrt("__var").alias("change_se")))
    return both.groupBy(*keys).agg(F.max("change").alias("change"), F.max("change_se").alias("change_se"))
