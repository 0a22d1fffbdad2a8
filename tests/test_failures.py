"""Solvers say when they have no answer, readers take any stored type, and sources
that nobody holds are reported. All input is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.operators.logistic import weighted_logistic
from strataflow.operators.quantiles import weighted_quantiles
from strataflow.operators.raking import rake
from strataflow.plans import estimates, models
from strataflow.sources.year_file import read_linkage


def test_separated_outcomes_have_no_model(spark):
    rows = [("a", float(x > 5), 1.0, float(x)) for x in range(10)] + [("b", float(x % 3 == 0), 1.0, float(x)) for x in range(10)]
    df = spark.createDataFrame(rows, "k string, y double, w double, x double")
    with pytest.raises(ValueError, match="a:"):
        weighted_logistic(spark, df, "k", "y", "w", ["intercept", "x"])
    found = weighted_logistic(spark, df, "k", "y", "w", ["intercept", "x"], keep_unsolved=True)
    assert found["a"]["x"] != found["a"]["x"] and abs(found["b"]["x"]) < 1


def test_impossible_targets_raise(spark):
    df = spark.createDataFrame([("y", "m", "n", 1.0), ("y", "f", "s", 2.0), ("y", "f", None, 4.0)], "k string, sex string, region string, w double")
    targets = lambda *t: spark.createDataFrame([("y", *x) for x in t], "k string, margin string, category string, target double")
    with pytest.raises(ValueError, match="different totals"):
        rake(df, "k", "w", ["sex", "region"], targets(("sex", "m", 5.0), ("sex", "f", 5.0), ("region", "n", 5.0), ("region", "s", 6.0)))
    with pytest.raises(ValueError, match="no weight"):
        rake(df, "k", "w", ["sex"], targets(("sex", "m", 5.0), ("sex", "x", 5.0)))
    with pytest.raises(RuntimeError, match="off by"):
        rake(df, "k", "w", ["sex", "region"], targets(("sex", "m", 5.0), ("sex", "f", 5.0), ("region", "n", 4.0), ("region", "s", 6.0)), max_iter=20)
    raked, _ = rake(df, "k", "w", ["sex", "region"], targets(("sex", "m", 4.0), ("sex", "f", 6.0), ("region", "n", 4.0), ("region", "s", 6.0)))
    assert [r.raked_weight for r in raked.orderBy("w").collect()] == [4.0, 6.0, None]


def test_unfinished_quantile_raises(spark):
    df = spark.createDataFrame([("k", float(2**i), 1.0) for i in range(60)], "k string, v double, w double")
    with pytest.raises(RuntimeError, match="after 1 passes"):
        weighted_quantiles(spark, df, "k", "v", "w", [0.5], tolerance=0.0, buckets=4, max_passes=1)


@pytest.mark.parametrize("kind", ["int", "bigint", "double", "decimal(20,0)"])
def test_codes_of_any_stored_type(spark, tmp_path, kind):
    df = spark.createDataFrame([("1", 22, 100, 1), ("2", 23, None, 2)], "DUPERSID string, PANEL int, STRA9622 int, PSU9622 int")
    df.withColumn("STRA9622", F.col("STRA9622").cast(kind)).write.parquet(f"{tmp_path}/t")
    read = read_linkage(spark, f"{tmp_path}/t")
    assert dict(read.dtypes)["STRA9622"] == "int" and sorted(map(tuple, read.collect())) == [("1", 22, 100, 1), ("2", 23, None, 2)]


def test_code_out_of_range_fails(spark, tmp_path):
    spark.createDataFrame([("1", 22, 1 << 40, 1)], "DUPERSID string, PANEL int, STRA9622 bigint, PSU9622 int").write.parquet(f"{tmp_path}/t")
    with pytest.raises(Exception, match="not an int"):
        read_linkage(spark, f"{tmp_path}/t").collect()


def test_every_source_is_reported(spark, data_root):
    found = estimates.source_enrollment_totals(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len({(r.meps_year, r.Source) for r in found}) == 10 * len(layout.DEFAULT_YEARS)
    assert (0.0, 0.0) in {(r.total, r.se) for r in found}


def test_raked_weights_meet_population_totals(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raked = models.raking_weights(spark, folder).cache()
    goal = {(r.meps_year, r.margin, r.category): r.population for r in spark.read.parquet(f"{folder}/population_controls.parquet").collect()}
    for margin in models.RAKING_MARGINS:
        for r in raked.where("raked_weight IS NOT NULL").groupBy("meps_year", F.col(margin).cast("string").alias("c")).agg(F.sum("raked_weight").alias("w")).collect():
            assert r.w == pytest.approx(goal[r.meps_year, margin, r.c], rel=1e-6)
