"""Replicate-weight standard errors of domain shares: delete-one-PSU jackknife and
the rescaling bootstrap that resamples PSUs within strata.

Both start from the same PSU cells as the linearized estimator, never from rows,
and neither builds the PSU x group grid. The jackknife expands the replicate sums
algebraically into per-stratum constants (sums of 1/X_rep and 1/X_rep^2 over the
PSUs of a stratum) plus corrections on the cells that exist. The bootstrap joins
cells to per-PSU replicate multipliers on the PSU key; the multiplier table has
one row per replicate and drawn PSU, so it grows with the design, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.operators.design import H, J, SurveyDesign, at_least_zero


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    return left.join(right, keys, how) if keys else left.crossJoin(right)


def _join_ns(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match (a NULL group is a group)."""
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__rk_{k}" for k in keys])


def _cells(design: SurveyDesign, group: str | Column, domain: Column, gname: str):
    g = F.col(group) if isinstance(group, str) else group
    y, psus = design._cells_and_psus([(gname, g)], design.weight_col, None, domain)
    x = y.groupBy(*design.by, H, J).agg(F.sum("__y").alias("__x"))
    return y, x, psus


def jackknife_proportion(design: SurveyDesign, group: str | Column, domain: Column,
                         name: str | None = None) -> DataFrame:
    """Share of each group in the domain with its delete-one-PSU jackknife SE.

    For PSU j of a stratum h with n_h >= 2 PSUs, the replicate zeroes PSU j and
    scales the other PSUs of h by n_h/(n_h-1); its share pct_hj is skipped when its
    domain weight is 0. jk_se = sqrt(sum_h (n_h-1)/n_h * sum_j (pct_hj - pct)^2);
    one-PSU strata add nothing. Returns (by, group, pct, jk_se), both NULL when the
    domain weight is 0.
    """
    b = list(design.by)
    gname = name or (group if isinstance(group, str) else "group")
    y_cells, x_cells, psus = _cells(design, group, domain, gname)
    strata = design._strata(psus)  # (by, h, __n)
    n = F.col("__n")
    big = strata.where(n >= 2).select(*b, H, "__n", (n / (n - 1)).alias("__f"), ((n - 1) / n).alias("__c"))
    X = x_cells.groupBy(*b).agg(F.sum("__x").alias("__Xall"))
    xh = x_cells.groupBy(*b, H).agg(F.sum("__x").alias("__Xh"), F.count(F.lit(1)).alias("__d"))
    # Per stratum: X_h, number of domain PSUs, and the replicate total of an empty PSU.
    st = _join(big.join(xh, b + [H], "left").fillna(0.0, subset=["__Xh"]).fillna(0, subset=["__d"]), X, b)
    st = st.withColumn("__Xe", F.col("__Xall") + (F.col("__f") - 1) * F.col("__Xh"))
    # Per domain PSU: its replicate total.
    xj = x_cells.join(st.select(*b, H, "__f", "__c", "__Xall", "__Xh"), b + [H])
    xj = xj.withColumn("__Xr", F.col("__Xall") - F.col("__Xh") + F.col("__f") * (F.col("__Xh") - F.col("__x")))
    ok = F.col("__Xr") > 0
    ps = xj.groupBy(*b, H).agg(
        F.sum(F.when(ok, 1.0 / F.col("__Xr") ** 2).otherwise(0.0)).alias("__A1"),
        F.sum(F.when(ok, 1.0 / F.col("__Xr")).otherwise(0.0)).alias("__B1"),
        F.count_if(ok).alias("__M1"),
    )
    st = st.join(ps, b + [H], "left").fillna(0.0, subset=["__A1", "__B1"]).fillna(0, subset=["__M1"])
    e = F.col("__n") - F.col("__d")
    oke = F.col("__Xe") > 0
    st = st.select(
        *b, H, "__f", "__c",
        (F.col("__A1") + F.when(oke, e / F.col("__Xe") ** 2).otherwise(0.0)).alias("__Ah"),
        (F.col("__B1") + F.when(oke, e / F.col("__Xe")).otherwise(0.0)).alias("__Bh"),
        (F.col("__M1") + F.when(oke, e).otherwise(0)).alias("__Mh"),
    )
    design_sums = st.groupBy(*b).agg(
        F.sum(F.col("__c") * F.col("__Ah")).alias("__A"),
        F.sum(F.col("__c") * F.col("__Bh")).alias("__B"),
        F.sum(F.col("__c") * F.col("__Mh")).alias("__M"),
    )
    Yg = y_cells.groupBy(*b, gname).agg(F.sum("__y").alias("__Yg"))
    Yg = _join(Yg, X, b).withColumn("__p", F.try_divide("__Yg", "__Xall"))
    # Corrections on the strata where the group has cells.
    yc = y_cells.join(xj.select(*b, H, J, "__Xr"), b + [H, J]).join(st, b + [H])
    yhg = yc.groupBy(*b, gname, H).agg(F.sum("__y").alias("__Yhg"))
    yc = _join_ns(_join_ns(yc, yhg, b + [gname, H]), Yg.select(*b, gname, "__Yg", "__p"), b + [gname])
    K = F.col("__Yg") + (F.col("__f") - 1) * F.col("__Yhg")
    yc = yc.withColumn("__K", K)
    okr = F.col("__Xr") > 0
    v = (F.col("__K") - F.col("__f") * F.col("__y")) / F.col("__Xr")
    corr = yc.groupBy(*b, gname, H).agg(
        F.sum(F.when(okr, (v - F.col("__p")) ** 2).otherwise(0.0)).alias("__SV"),
        F.sum(F.when(okr, 1.0 / F.col("__Xr") ** 2).otherwise(0.0)).alias("__SG2"),
        F.sum(F.when(okr, 1.0 / F.col("__Xr")).otherwise(0.0)).alias("__SG1"),
        F.count_if(okr).alias("__SGn"),
        F.first("__K").alias("__K"), F.first("__Yg").alias("__Yg"), F.first("__p").alias("__p"),
        F.first("__c").alias("__c"), F.first("__Ah").alias("__Ah"), F.first("__Bh").alias("__Bh"),
        F.first("__Mh").alias("__Mh"),
    )
    p, Kc, Ygc = F.col("__p"), F.col("__K"), F.col("__Yg")
    true_h = (F.col("__SV") + Kc * Kc * (F.col("__Ah") - F.col("__SG2"))
              - 2 * p * Kc * (F.col("__Bh") - F.col("__SG1")) + p * p * (F.col("__Mh") - F.col("__SGn")))
    base_h = Ygc * Ygc * F.col("__Ah") - 2 * p * Ygc * F.col("__Bh") + p * p * F.col("__Mh")
    corr = corr.groupBy(*b, gname).agg(F.sum(F.col("__c") * (true_h - base_h)).alias("__corr"))
    est = _join_ns(_join(Yg, design_sums, b, "left"), corr, b + [gname], "left").fillna(0.0, subset=["__corr"])
    base = (F.col("__Yg") ** 2 * F.coalesce(F.col("__A"), F.lit(0.0))
            - 2 * F.col("__p") * F.col("__Yg") * F.coalesce(F.col("__B"), F.lit(0.0))
            + F.col("__p") ** 2 * F.coalesce(F.col("__M"), F.lit(0.0)))
    var = at_least_zero(base + F.col("__corr"))
    return est.select(*b, gname, F.col("__p").alias("pct"), F.sqrt(var).alias("jk_se"))


def bootstrap_multipliers(design: SurveyDesign, replicates: int, seed: int, psus: DataFrame | None = None) -> DataFrame:
    """Per replicate and PSU, the weight multiplier of the rescaling bootstrap.

    In each stratum with n_h >= 2 PSUs, n_h - 1 PSUs are drawn with replacement
    (by a hash of seed, design key, stratum, replicate and draw, so reruns agree);
    a PSU drawn k times gets k * n_h / (n_h - 1). One-PSU strata keep multiplier 1.
    Returns (by, __r, __h, __j, __m) for PSUs with a nonzero multiplier. ``psus`` saves
    listing the design's PSUs again.
    """
    b = list(design.by)
    psus = psus if psus is not None else design._psus()
    idx = psus.withColumn("__i", F.dense_rank().over(Window.partitionBy(*b, H).orderBy(J)))
    strata = design._strata(psus)
    reps = F.sequence(F.lit(1), F.lit(replicates))
    big = strata.where(F.col("__n") >= 2)
    draws = (big.select(*b, H, "__n", F.explode(reps).alias("__r"))
             .select(*b, H, "__n", "__r", F.explode(F.sequence(F.lit(1), F.col("__n") - 1)).alias("__k")))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in b], F.col(H), F.col("__r"), F.col("__k"))
    draws = draws.withColumn("__i", (F.pmod(key, F.col("__n")) + 1).cast("int"))
    counts = draws.groupBy(*b, H, "__r", "__i").agg(F.count(F.lit(1)).alias("__cnt"), F.first("__n").alias("__n"))
    drawn = counts.join(idx, b + [H, "__i"]).select(
        *b, "__r", H, J, (F.col("__cnt") * F.col("__n") / (F.col("__n") - 1)).alias("__m"))
    lonely = (strata.where(F.col("__n") == 1).join(psus, b + [H])
              .select(*b, F.explode(reps).alias("__r"), H, J, F.lit(1.0).alias("__m")))
    return drawn.unionByName(lonely)


def bootstrap_proportion(design: SurveyDesign, group: str | Column, domain: Column, replicates: int = 200,
                         seed: int = 20240101, name: str | None = None) -> DataFrame:
    """Share of each group in the domain with its bootstrap SE over ``replicates``
    PSU resamples: (by, group, pct, boot_se, n_replicates). Resamples without domain
    weight don't count; pct and boot_se are NULL when none has any."""
    b = list(design.by)
    gname = name or (group if isinstance(group, str) else "group")
    y_cells, x_cells, psus = _cells(design, group, domain, gname)
    mult = bootstrap_multipliers(design, replicates, seed, psus)
    xr = x_cells.join(mult, b + [H, J]).groupBy(*b, "__r").agg(F.sum(F.col("__x") * F.col("__m")).alias("__Xr"))
    xr = xr.where(F.col("__Xr") > 0)
    yr = y_cells.join(mult, b + [H, J]).groupBy(*b, gname, "__r").agg(F.sum(F.col("__y") * F.col("__m")).alias("__Yr"))
    pr = yr.join(xr, b + ["__r"]).select(*b, gname, (F.col("__Yr") / F.col("__Xr")).alias("__pr"))
    s = pr.groupBy(*b, gname).agg(F.sum("__pr").alias("__S1"), F.sum(F.col("__pr") ** 2).alias("__S2"))
    nrep = xr.groupBy(*b).agg(F.count(F.lit(1)).alias("__R"))
    full = y_cells.groupBy(*b, gname).agg(F.sum("__y").alias("__Y"))
    full = _join(full, x_cells.groupBy(*b).agg(F.sum("__x").alias("__X")), b)
    full = _join_ns(full, s, b + [gname], "left").fillna(0.0, subset=["__S1", "__S2"])
    out = _join(full, nrep, b, "left").fillna(0, subset=["__R"])
    R = F.col("__R")
    var = F.try_divide(F.col("__S2") - F.try_divide(F.col("__S1") ** 2, R), R - 1)
    return out.select(*b, gname, F.try_divide("__Y", "__X").alias("pct"),
                      F.sqrt(at_least_zero(var)).alias("boot_se"), R.alias("n_replicates"))
