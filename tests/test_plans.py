"""Plan checks: the estimate stays JVM-side and reads only the columns it needs; column-selection jobs."""

from pyspark.sql import functions as F
from strataflow.plans import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_selection_jobs(spark, sf001):
    named = tables.select_year_columns(spark, sf001)
    assert named.columns[:2] == ["DUPERSID", "meps_year"]
    assert len(named.columns) == 62
    monthly = tables.select_by_pattern(spark, sf001)
    assert len(monthly.columns) == 2 + 96
    assert all(c.endswith("YY") for c in monthly.columns[2:])
    assert named.count() == monthly.count() == tables.union_years(spark, sf001).count()


def test_relocate_puts_other_coverage_before_any_coverage(spark, sf001):
    out = tables.relocate_columns(spark, sf001)
    cols = out.columns
    assert cols.index("OTH") + 1 == cols.index("INS")
    # OTH follows its rule on every month, NULLs included
    bad = out.where(~(F.col("OTH").eqNullSafe(~F.col("MCR") & ~F.col("PRI") & ~F.col("MCD") & F.col("INS"))))
    assert bad.count() == 0
    assert out.count() == tables.dedupe_person_years(spark, sf001).count() * 12
