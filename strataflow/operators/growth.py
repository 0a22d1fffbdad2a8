"""Growth of a domain between years, split into more people and a higher rate."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.joins import left_join_null_safe
from strataflow.operators.written import write_table

NO_WEIGHT = 1e-9  # a replicate's weight below this part of the full weight is rounding


def _rates(people: list[Column], members: list[Column]) -> list[Column]:
    """Members among people in two years. Where a year has no people the other's rate serves."""
    own = [F.when(n > 0, e / n) for n, e in zip(people, members)]
    return [F.coalesce(own[0], own[1], F.lit(0.0)), F.coalesce(own[1], own[0], F.lit(0.0))]


def _rate_effect(people: list[Column], members: list[Column]) -> Column:
    before, after = _rates(people, members)
    return (after - before) * (people[0] + people[1]) / 2


def growth_drivers(rows: DataFrame, year: str, years: list[str], group: str, domain: Column, weight: str, strata: str, psu: str) -> DataFrame:
    """What made the domain's weight grow between any two of ``years``, per group.

    Returns (from_year, to_year, group, change, population_effect, rate_effect,
    rate_effect_se) for groups with a row in either year. The population effect is the change
    in people at the mean of both rates, and the rate effect the change in rate at the mean
    number of people, so the two add up to the change.

    The error is a jackknife over one design for all years: each PSU of a stratum that has
    several is left out once, and the others of its stratum count for it. Rows without a
    stratum keep their weight throughout. A stratum without rows of a group can't move its
    estimate, so only strata that have some are replicated for it.
    """
    w, n = F.coalesce(F.col(weight), F.lit(0.0)), len(years)
    people, members, present = ([f"{kind}_{i}" for i in range(n)] for kind in ("people", "members", "rows"))
    in_year = [F.col(year) == y for y in years]
    sums = [F.sum(F.when(x, w).otherwise(0.0)).alias(c) for x, c in zip(in_year, people)]
    sums += [F.sum(F.when(x & domain, w).otherwise(0.0)).alias(c) for x, c in zip(in_year, members)]
    sums += [F.count_if(x).alias(c) for x, c in zip(in_year, present)]
    keys = [F.col(group).alias("group"), F.col(strata).alias("stratum"), F.col(psu).alias("psu")]
    cells = write_table(rows.sparkSession, rows.where(F.col(year).isin(years)).groupBy(*keys).agg(*sums), "growth_cells")

    weights = people + members
    totals = cells.groupBy("group").agg(*[F.sum(c).alias(c) for c in weights + present])
    linked = cells.where(F.col("stratum").isNotNull())
    psus = linked.select("stratum", "psu").distinct()
    several = psus.groupBy("stratum").agg(F.count(F.lit(1)).alias("psus")).where("psus > 1")
    in_stratum = linked.groupBy("group", "stratum").agg(*[F.sum(c).alias(f"{c}_stratum") for c in weights])
    left_out = in_stratum.join(several, "stratum").join(psus, "stratum")
    left_out = left_join_null_safe(left_out, linked.select("group", "stratum", "psu", *[F.col(c).alias(f"{c}_psu") for c in weights]), ["group", "stratum", "psu"])
    left_out = left_join_null_safe(left_out, totals.select("group", *weights), ["group"])

    def replicate(c: str) -> Column:
        moved = F.col(f"{c}_stratum") - F.col("psus") * F.coalesce(F.col(f"{c}_psu"), F.lit(0.0))
        value = F.col(c) + moved / (F.col("psus") - 1)
        return F.when(value > NO_WEIGHT * F.col(c), value).otherwise(0.0).alias(f"{c}_left")

    left_out = left_out.select("group", "psus", *weights, *[replicate(c) for c in weights])
    pairs = list(combinations(range(n), 2))

    def of(pair: tuple[int, int], suffix: str = "") -> tuple[list[Column], list[Column]]:
        return [F.col(people[i] + suffix) for i in pair], [F.col(members[i] + suffix) for i in pair]

    share = (F.col("psus") - 1) / F.col("psus")
    errors = left_out.groupBy("group").agg(*[
        F.sqrt(F.sum(share * F.pow(_rate_effect(*of(p, "_left")) - _rate_effect(*of(p)), F.lit(2)))).alias(f"error_{p[0]}_{p[1]}") for p in pairs])

    def row(pair: tuple[int, int]) -> Column:
        a, b = pair
        count, inside = of(pair)
        before, after = _rates(count, inside)
        return F.struct(
            F.lit(years[a]).alias("from_year"), F.lit(years[b]).alias("to_year"), F.col("group").alias(group), (inside[1] - inside[0]).alias("change"),
            ((count[1] - count[0]) * (before + after) / 2).alias("population_effect"), _rate_effect(count, inside).alias("rate_effect"),
            F.coalesce(F.col(f"error_{a}_{b}"), F.lit(0.0)).alias("rate_effect_se"), (F.col(present[a]) + F.col(present[b]) > 0).alias("present"))

    out = left_join_null_safe(totals, errors, ["group"]).select(F.inline(F.array(*map(row, pairs))))
    return out.where("present").drop("present")
