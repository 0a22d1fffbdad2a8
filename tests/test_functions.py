"""Label text, age bands, coverage flags, fixed-width parsing, logistic model and raking."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions.bands import age_band_3, age_band_9
from strataflow.functions.coverage import months_enrolled
from strataflow.functions.labels import strip_code_prefix, title_case
from strataflow.operators import reshape
from strataflow.operators.logistic import weighted_logistic
from strataflow.operators.raking import rake
from strataflow.sources.fixed_width import Field, parse_fixed_width


def test_strip_and_title_case(spark):
    # made-up labels with the awkward cases: code inside the text, negative codes,
    # double blanks, trailing blank, non-ASCII dash, apostrophes
    rows = [(6, "6 AGE UNDER 16 - NOT ASKED"), (-1, "-1 NOT IN SCOPE"), (3, "3 SOUTH  (CENSUS)"),
            (1, "1 BELOW LINE/NEGATIVE "), (5, "5 NOT HISPANIC – OTHER/MULTIPLE"), (2, "2 DON'T KNOW"),
            (7, "NO CODE HERE"), (1, "x1 1 MOVED")]
    df = spark.createDataFrame(rows, "code int, label string")
    out = df.select(strip_code_prefix(F.col("label"), F.col("code")).alias("s"),
                    title_case(F.col("label")).alias("t")).collect()
    assert [r.s for r in out] == ["AGE UNDER 16 - NOT ASKED", "NOT IN SCOPE", "SOUTH  (CENSUS)", "BELOW LINE/NEGATIVE ",
                                  "NOT HISPANIC – OTHER/MULTIPLE", "DON'T KNOW", "NO CODE HERE", "x1 MOVED"]
    assert [r.t for r in out][:6] == ["6 Age Under 16 - Not Asked", "-1 Not In Scope", "3 South  (Census)",
                                      "1 Below Line/Negative ", "5 Not Hispanic – Other/Multiple", "2 Don't Know"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [None, -1, 0, 4, 5, 17, 18, 29, 64, 65, 79, 80, 99]], "a int")
    out = df.select(age_band_3(F.col("a")).alias("b3"), age_band_9(F.col("a")).alias("b9")).collect()
    assert [r.b3 for r in out] == ["N/A", "Under 18", "Under 18", "Under 18", "Under 18", "Under 18", "18 - 64",
                                   "18 - 64", "18 - 64", "65 and over", "65 and over", "65 and over", "65 and over"]
    assert [r.b9 for r in out] == ["N/A", "Under 5", "Under 5", "Under 5", "5 - 17", "5 - 17", "18 - 29", "18 - 29",
                                   "60 - 69", "60 - 69", "70 - 79", "80 and over", "80 and over"]


def _coverage_frame(spark, seed=3, n=60):
    # made-up monthly codes, with reserved negatives and a NULL month now and then
    rnd = np.random.default_rng(seed)
    cols = layout.harmonized_monthly()
    rows = []
    for i in range(n):
        vals = [int(rnd.choice([1, 2, 2, -1, -8])) for _ in cols]
        if i % 7 == 0:
            vals[rnd.integers(len(vals))] = None
        rows.append(tuple([f"P{i}", "2018"] + vals))
    schema = "DUPERSID string, meps_year string, " + ", ".join(f"{c} int" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_wide_and_long_exposure_agree(spark):
    df = _coverage_frame(spark)
    ids = ["DUPERSID", "meps_year"]
    wide = {(r.DUPERSID, r.Source): r.Expos for r in reshape.exposure_long(df, ids).collect()}
    long = reshape.unpivot_sources(df, ids)
    agg = long.groupBy(*ids, "Source").agg(
        F.when(F.count("Enrolled") == F.count(F.lit(1)), F.count_if("Enrolled")).alias("e")).collect()
    assert len(agg) == len(wide) == 60 * 10
    for r in agg:
        assert wide[(r.DUPERSID, r.Source)] == r.e
    tot = df.select("DUPERSID", months_enrolled("TOT").alias("t"), months_enrolled("SLF").alias("s")).collect()
    assert all(r.t + r.s == 12 for r in tot if r.t is not None and r.s is not None)


def test_pivot_gives_twelve_rows_per_person_year(spark):
    df = _coverage_frame(spark)
    out = reshape.pivot_sources(df, ["DUPERSID", "meps_year"])
    assert out.count() == 60 * 12
    assert out.select("DUPERSID", "Month").distinct().count() == 60 * 12


def test_fixed_width_int_out_of_range(spark):
    df = spark.createDataFrame([("f", 1, " 2147483647"), ("f", 2, " 2147483648"), ("f", 3, "-2147483648"), ("f", 4, " " * 11)],
                               "file_name string, line_no long, record string")
    parsed = parse_fixed_width(df, [Field("N", 1, 11, "int")])
    assert sorted(r.N for r in parsed.rows.collect()) == [-2147483648, 2147483647]
    assert [(r.line_no, r.reason) for r in parsed.bad.collect()] == [(2, "out of range: N")]


def test_fixed_width_parsing(spark):
    fields = [Field("ID", 1, 4, "string"), Field("N", 5, 3, "int"), Field("X", 8, 6, "double"),
              Field("FILLER", 14, 2, "string")]
    # made-up records: good, carriage return, blank, truncated, junk in a number, fraction in an int, blanks
    recs = [("f", 1, "AB01  7  1.50  "), ("f", 2, "AB02 12 -2.25  \r"), ("f", 3, "     "), ("f", 4, "AB03  1"),
            ("f", 5, "AB04 **  1.00  "), ("f", 6, "AB051.5  2.00  "), ("f", 7, "AB06" + " " * 11 + "\r"), ("f", 8, "")]
    df = spark.createDataFrame(recs, "file_name string, line_no long, record string")
    parsed = parse_fixed_width(df, fields)
    good = sorted(tuple(r) for r in parsed.rows.collect())
    assert good == [("AB01", 7, 1.5), ("AB02", 12, -2.25), ("AB06", None, None)]
    bad = sorted((r.line_no, r.reason) for r in parsed.bad.collect())
    assert bad == [(4, "truncated"), (5, "not a number: N"), (6, "not a number: N")]
    assert parsed.rows.columns == ["ID", "N", "X"]


def test_weighted_logistic_matches_numpy(spark):
    # made-up outcomes drawn from a known logistic model
    rnd = np.random.default_rng(11)
    n = 2000
    x1 = rnd.normal(size=n)
    x2 = (rnd.random(n) < 0.4).astype(float)
    w = rnd.uniform(0.5, 3.0, n)
    p = 1 / (1 + np.exp(-(-0.5 + 0.8 * x1 - 1.2 * x2)))
    y = (rnd.random(n) < p).astype(float)
    df = spark.createDataFrame([("k", float(a), float(b), float(c), float(d)) for a, b, c, d in zip(y, w, x1, x2)],
                               "key string, y double, w double, x1 double, x2 double")
    got = weighted_logistic(spark, df, "key", "y", "w", ["intercept", "x1", "x2"])["k"]
    X = np.column_stack([np.ones(n), x1, x2])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        beta += np.linalg.solve(X.T @ (X * (w * mu * (1 - mu))[:, None]), X.T @ (w * (y - mu)))
    assert [got["intercept"], got["x1"], got["x2"]] == pytest.approx(list(beta), rel=1e-7, abs=1e-9)


def test_raking_hits_margins(spark):
    # made-up people and made-up population totals
    rnd = np.random.default_rng(5)
    rows = [("2018", int(rnd.integers(1, 3)), int(rnd.integers(1, 5)), float(rnd.uniform(1, 10))) for _ in range(500)]
    df = spark.createDataFrame(rows, "yr string, sex int, region int, w double")
    targets = spark.createDataFrame(
        [("2018", "sex", "1", 1000.0), ("2018", "sex", "2", 1500.0)]
        + [("2018", "region", str(r), t) for r, t in zip(range(1, 5), [500.0, 700.0, 800.0, 500.0])],
        "yr string, margin string, category string, target double")
    raked, passes = rake(df, "yr", "w", ["sex", "region"], targets)
    by_sex = {r[0]: r[1] for r in raked.groupBy("sex").agg(F.sum("raked_weight")).collect()}
    by_region = {r[0]: r[1] for r in raked.groupBy("region").agg(F.sum("raked_weight")).collect()}
    assert by_sex[1] == pytest.approx(1000.0, rel=1e-6) and by_sex[2] == pytest.approx(1500.0, rel=1e-6)
    assert [by_region[r] for r in range(1, 5)] == pytest.approx([500.0, 700.0, 800.0, 500.0], rel=1e-6)
    assert passes < 50
