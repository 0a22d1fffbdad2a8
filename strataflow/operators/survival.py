"""Product-limit estimate (Kaplan and Meier 1958) from weighted spells of a survey design."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(spells: DataFrame, psus: DataFrame, by: str, strata: str, psu: str) -> DataFrame:
    """How many spells last longer than each number of months, with jackknife errors:
    (by, months, remaining, ended, survival, survival_se).

    ``spells`` has (by, strata, psu, weight, n_months, open_end), ``psus`` every PSU of the
    designs (by, strata, psu). A spell of t months is at risk of ending in months 1 to t.
    One whose end wasn't seen leaves without having ended. Survival is the product of
    remaining / (remaining + ended) over the months. It is NULL where a month's spells all
    have weight 0; such months at the end give no row.

    A replicate drops one PSU and scales up the others of its stratum. Since months are few
    and spells are added up by PSU first, replicates grow with the design, not with the
    rows. Strata with one PSU add nothing to the error.
    """
    t, n = F.col("months"), F.col("n_months")
    monthly = spells.withColumn("months", F.explode(F.sequence(F.lit(1), n)))
    last = F.when((t == n) & ~F.col("open_end"), F.col("weight")).otherwise(0.0)
    cells = monthly.groupBy(by, strata, psu, "months").agg(F.sum(F.when(t < n, F.col("weight")).otherwise(0.0)).alias("r"), F.sum(last).alias("e"))
    total = cells.groupBy(by, "months").agg(F.sum("r").alias("remaining"), F.sum("e").alias("ended")).where("remaining + ended > 0")
    so_far = Window.partitionBy(by).orderBy("months")
    curve = total.withColumn("survival", F.product(F.col("remaining") / (F.col("remaining") + F.col("ended"))).over(so_far))

    of_stratum = Window.partitionBy(by, strata)
    dropped = psus.withColumn("k", F.count(F.lit(1)).over(of_stratum)).where("k > 1")
    grid = dropped.join(curve, by)  # each PSU with the months of its design
    in_stratum = cells.groupBy(by, strata, "months").agg(F.sum("r").alias("rh"), F.sum("e").alias("eh"))
    grid = (grid.join(in_stratum, [by, strata, "months"], "left").join(cells, [by, strata, psu, "months"], "left")
            .fillna(0.0, subset=["rh", "eh", "r", "e"]))
    k = F.col("k")

    def without(all_: str, stratum: str, own: str):
        """A total after one PSU's part went to the others of its stratum."""
        rest = F.col(all_) - F.col(stratum) + k / (k - 1) * (F.col(stratum) - F.col(own))
        return F.when(rest > 1e-9 * F.col(all_), rest).otherwise(0.0)

    grid = grid.select(by, strata, psu, "months", "k", "survival", without("remaining", "rh", "r").alias("r"), without("ended", "eh", "e").alias("e"))
    factor = F.when(F.col("r") + F.col("e") > 0, F.col("r") / (F.col("r") + F.col("e"))).otherwise(1.0)
    replicate = F.product(factor).over(Window.partitionBy(by, strata, psu).orderBy("months"))
    errors = grid.withColumn("d", (k - 1) / k * (replicate - F.col("survival")) ** 2).groupBy(by, "months").agg(F.sqrt(F.sum("d")).alias("survival_se"))
    return curve.join(errors, [by, "months"], "left").fillna(0.0, subset=["survival_se"])
