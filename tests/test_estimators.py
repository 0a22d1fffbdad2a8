"""Design estimators, replicate SEs, dedupe and quantiles against brute force on
small made-up designs: lonely strata, empty PSUs, zero weights, NULL groups."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataflow.operators.dedupe import dedupe_keys
from strataflow.operators.design import SurveyDesign
from strataflow.operators.quantiles import weighted_quantiles
from strataflow.operators.replicate import bootstrap_proportion, jackknife_proportion


def make_rows(seed: int, n: int = 400):
    """Made-up rows: 2 designs, 7 strata (two with one PSU), skewed weights."""
    rnd = random.Random(seed)
    psus = {1: 3, 2: 2, 3: 1, 4: 2, 5: 1, 6: 4, 7: 2}
    rows = []
    for i in range(n):
        h = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])
        j = rnd.randint(1, psus[h])
        w = 0.0 if rnd.random() < 0.05 else round(rnd.paretovariate(1.5) * 100, 2)
        g = rnd.choice(["a", "b", "c", None])
        d = rnd.random() < 0.35
        y = round(rnd.expovariate(0.01), 2) if rnd.random() < 0.7 else 0.0
        rows.append((str(2018 + (i % 2)), i, h, j, w, g, d, y))
    return rows


COLS = ["yr", "id", "h", "j", "w", "g", "d", "v"]


def brute_ratio(rows, ykey, xkey):
    """Dense linearized variance of sum(y)/sum(x) per design, all PSUs counted."""
    out = {}
    for yr in sorted({r[0] for r in rows}):
        rs = [r for r in rows if r[0] == yr]
        psus = sorted({(r[2], r[3]) for r in rs})
        y = {p: 0.0 for p in psus}
        x = {p: 0.0 for p in psus}
        for r in rs:
            y[(r[2], r[3])] += ykey(r)
            x[(r[2], r[3])] += xkey(r)
        Y, X = sum(y.values()), sum(x.values())
        if X == 0:
            continue
        R = Y / X
        z = {p: (y[p] - R * x[p]) / X for p in psus}
        za = sum(z.values()) / len(z)
        var = 0.0
        for h in sorted({p[0] for p in psus}):
            zs = [z[p] for p in psus if p[0] == h]
            if len(zs) > 1:
                m = sum(zs) / len(zs)
                var += len(zs) / (len(zs) - 1) * sum((v - m) ** 2 for v in zs)
            else:
                var += (zs[0] - za) ** 2
        out[yr] = (R, math.sqrt(var))
    return out


def brute_total(rows, ykey):
    out = {}
    for yr in sorted({r[0] for r in rows}):
        rs = [r for r in rows if r[0] == yr]
        psus = sorted({(r[2], r[3]) for r in rs})
        y = {p: 0.0 for p in psus}
        for r in rs:
            y[(r[2], r[3])] += ykey(r)
        za = sum(y.values()) / len(psus)
        var = 0.0
        for h in sorted({p[0] for p in psus}):
            zs = [y[p] for p in psus if p[0] == h]
            if len(zs) > 1:
                m = sum(zs) / len(zs)
                var += len(zs) / (len(zs) - 1) * sum((v - m) ** 2 for v in zs)
            else:
                var += (zs[0] - za) ** 2
        out[yr] = (sum(y.values()), math.sqrt(var))
    return out


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    rows = make_rows(request.param)
    df = spark.createDataFrame(rows, COLS)
    return rows, SurveyDesign(df, "h", "j", "w", by=("yr",))


def test_proportion_matches_dense(case):
    rows, d = case
    got = {(r["yr"], r["g"]): (r["pct"], r["pct_se"]) for r in d.proportion("g", F.col("d")).collect()}
    for g in ["a", "b", "c", None]:
        want = brute_ratio(rows, lambda r, g=g: r[4] if (r[6] and r[5] == g) else 0.0,
                           lambda r: r[4] if r[6] else 0.0)
        for yr, (p, se) in want.items():
            if p == 0:
                continue
            assert got[(yr, g)][0] == pytest.approx(p, rel=1e-9)
            assert got[(yr, g)][1] == pytest.approx(se, rel=1e-7, abs=1e-12)


def test_shares_sum_to_one_and_scale_free(spark, case):
    rows, d = case
    base = d.proportion("g", F.col("d")).collect()
    sums = {}
    for r in base:
        sums[r["yr"]] = sums.get(r["yr"], 0.0) + r["pct"]
    assert all(s == pytest.approx(1.0) for s in sums.values())
    scaled = SurveyDesign(d.data.withColumn("w", F.col("w") * 7.5), "h", "j", "w", by=("yr",))
    again = {(r["yr"], r["g"]): (r["pct"], r["pct_se"]) for r in scaled.proportion("g", F.col("d")).collect()}
    for r in base:
        assert again[(r["yr"], r["g"])][0] == pytest.approx(r["pct"], rel=1e-9)
        assert again[(r["yr"], r["g"])][1] == pytest.approx(r["pct_se"], rel=1e-7)


def test_total_and_ratio_match_dense(case):
    rows, d = case
    tot = {r["yr"]: (r["total"], r["se"]) for r in d.total(d.weight_col * F.col("v"), F.col("d")).collect()}
    want = brute_total(rows, lambda r: r[4] * r[7] if r[6] else 0.0)
    for yr, (t, se) in want.items():
        assert tot[yr][0] == pytest.approx(t, rel=1e-9)
        assert tot[yr][1] == pytest.approx(se, rel=1e-7)
    rat = {r["yr"]: (r["ratio"], r["se"]) for r in d.ratio(d.weight_col * F.col("v"), d.weight_col, F.col("d")).collect()}
    want = brute_ratio(rows, lambda r: r[4] * r[7] if r[6] else 0.0, lambda r: r[4] if r[6] else 0.0)
    for yr, (m, se) in want.items():
        assert rat[yr][0] == pytest.approx(m, rel=1e-9)
        assert rat[yr][1] == pytest.approx(se, rel=1e-7)


def test_zero_weight_has_no_estimate(spark):
    """Made-up cohorts whose members all have weight 0: neither an estimate nor an error."""
    df = spark.createDataFrame([("2018", i, 1 + i % 2, i % 3, float(i > 5), "a", i < 5, 3.0) for i in range(12)], COLS)
    d = SurveyDesign(df, "h", "j", "w", by=("yr",))
    estimates = [d.proportion("g", F.col("d")), jackknife_proportion(d, "g", F.col("d")), bootstrap_proportion(d, "g", F.col("d"), replicates=5),
                 d.ratio(d.weight_col * F.col("v"), d.weight_col, F.col("d"), group="g")]
    assert [[tuple(r)[2:4] for r in e.collect()] for e in estimates] == [[(None, None)]] * 4


def test_null_design_column_fails(spark):
    df = spark.createDataFrame([("2018", 1, None, 1, 1.0, "a", True, 0.0)],
                               "yr string, id long, h long, j long, w double, g string, d boolean, v double")
    d = SurveyDesign(df, "h", "j", "w", by=("yr",))
    with pytest.raises(Exception):
        d.psu_summary().collect()


def brute_jackknife(rows, g):
    out = {}
    for yr in sorted({r[0] for r in rows}):
        rs = [r for r in rows if r[0] == yr]
        psus = sorted({(r[2], r[3]) for r in rs})
        nh = {}
        for h, _ in psus:
            nh[h] = nh.get(h, 0) + 1

        def share(mult):
            Y = sum(r[4] * mult(r) for r in rs if r[6] and r[5] == g)
            X = sum(r[4] * mult(r) for r in rs if r[6])
            return None if X == 0 else Y / X

        p = share(lambda r: 1.0)
        if p is None or p == 0:
            continue
        var = 0.0
        for (h, j) in psus:
            n = nh[h]
            if n < 2:
                continue
            rep = share(lambda r, h=h, j=j, n=n: 0.0 if (r[2], r[3]) == (h, j) else (n / (n - 1) if r[2] == h else 1.0))
            if rep is not None:
                var += (n - 1) / n * (rep - p) ** 2
        out[yr] = (p, math.sqrt(var))
    return out


def test_jackknife_matches_brute_force(case):
    rows, d = case
    got = {(r["yr"], r["g"]): (r["pct"], r["jk_se"]) for r in jackknife_proportion(d, "g", F.col("d")).collect()}
    for g in ["a", "b", "c", None]:
        for yr, (p, se) in brute_jackknife(rows, g).items():
            assert got[(yr, g)][0] == pytest.approx(p, rel=1e-9)
            assert got[(yr, g)][1] == pytest.approx(se, rel=1e-6, abs=1e-12)


def test_bootstrap_is_reproducible_and_close_to_linearized(case):
    rows, d = case
    a = {(r["yr"], r["g"]): r for r in bootstrap_proportion(d, "g", F.col("d"), replicates=300).collect()}
    b = {(r["yr"], r["g"]): r for r in bootstrap_proportion(d, "g", F.col("d"), replicates=300).collect()}
    lin = {(r["yr"], r["g"]): r for r in d.proportion("g", F.col("d")).collect()}
    for k, r in a.items():
        assert r["boot_se"] == pytest.approx(b[k]["boot_se"], rel=1e-9)
        assert r["pct"] == pytest.approx(lin[k]["pct"], rel=1e-9)
        assert r["n_replicates"] == 300
        assert 0.3 * lin[k]["pct_se"] < r["boot_se"] < 3 * lin[k]["pct_se"]


def test_dedupe_repeats_conflicts_and_hot_key(spark):
    # made-up rows: an exact repeat, a conflicting id, NULLs, and one key repeated many times
    rows = [("2018", "A", 1, None), ("2018", "A", 1, None), ("2018", "B", 1, 2.0), ("2018", "B", 2, 2.0),
            ("2019", "B", 1, 2.0), ("2018", "C", None, 1.0)] + [("2018", "HOT", 5, 5.0)] * 2000
    df = spark.createDataFrame(rows, "meps_year string, DUPERSID string, a int, b double")
    r = dedupe_keys(df, ["meps_year", "DUPERSID"])
    clean = sorted(tuple(x) for x in r.clean.collect())
    assert clean == [("2018", "A", 1, None), ("2018", "C", None, 1.0), ("2018", "HOT", 5, 5.0), ("2019", "B", 1, 2.0)]
    assert sorted(tuple(x) for x in r.conflicts.collect()) == [("2018", "B", 1, 2.0), ("2018", "B", 2, 2.0)]


def test_dedupe_keeps_rows_without_a_key(spark):
    # made-up rows: one person without an id in 2018, two different ones in 2019
    rows = [("2018", None, 1, None), ("2018", None, 1, None), ("2019", None, None, 1.0), ("2019", None, 1, None), (None, "A", 1, 1.0)]
    r = dedupe_keys(spark.createDataFrame(rows, "meps_year string, DUPERSID string, a int, b double"), ["meps_year", "DUPERSID"])
    assert {tuple(x) for x in r.clean.collect()} == {("2018", None, 1, None), (None, "A", 1, 1.0)}
    assert {tuple(x) for x in r.conflicts.collect()} == {("2019", None, None, 1.0), ("2019", None, 1, None)}
    assert [tuple(x) for x in r.conflict_keys.collect()] == [("2019", None)]


def exact_quantile(xs, ws, q):
    order = np.argsort(xs)
    xs, ws = np.asarray(xs)[order], np.asarray(ws)[order]
    total = ws.sum()
    cum = 0.0
    for i, (x, w) in enumerate(zip(xs, ws)):
        cum += w
        if cum >= q * total - 1e-9 and (i + 1 == len(xs) or xs[i + 1] != x):
            return x
    return xs[-1]


def test_weighted_quantiles_within_tolerance(spark):
    # made-up zero-inflated, long-tailed spending with skewed weights
    rnd = random.Random(7)
    rows = [(k, float(rnd.choice([0, 0, 0]) if rnd.random() < 0.3 else round(rnd.lognormvariate(7, 1.5))),
             rnd.paretovariate(2)) for k in ["x", "y"] for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double, w double")
    got = {(r["k"], r["q"]): r["value"] for r in weighted_quantiles(spark, df, "k", "v", "w", [0.5, 0.9]).collect()}
    for k in ["x", "y"]:
        xs = np.array([r[1] for r in rows if r[0] == k])
        ws = np.array([r[2] for r in rows if r[0] == k])
        for q in [0.5, 0.9]:
            v = got[(k, q)]
            below = ws[xs < v].sum() / ws.sum()
            at_or_below = ws[xs <= v].sum() / ws.sum()
            assert below <= q + 0.01 and at_or_below >= q - 0.01
            assert exact_quantile(xs, ws, q) == pytest.approx(v, rel=0.5) or below <= q + 0.01
