"""Data-quality jobs run before estimation: per-file checks, reserved negative codes,
codes the codebook does not label, linkage matches, and approximate person counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow import layout
from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import load_codebook, load_linkage, load_years, year_path
from strataflow.sources.year_file import missing_required, scan_year_file

CHECKS = ["rows", "repeated_rows", "repeated_ids", "zero_weight", "negative_weight", "null_design",
          "null_months", "reserved_months", "missing_columns", "single_psu_strata"]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _year_checks(spark: SparkSession, data_dir: str, year: str) -> DataFrame:
    df = scan_year_file(spark, year_path(data_dir, year), year)
    yy = layout.yy(year)
    present = set(df.columns)
    missing = missing_required(df.columns, year)
    months = [c for c in layout.monthly_columns(year) if c in present]
    w = f"PERWT{yy}F"

    def has(c: str) -> str:
        return _q(c) if c in present else "NULL"

    null_design = f"{has('VARSTR')} IS NULL OR {has('VARPSU')} IS NULL OR {has(w)} IS NULL"
    any_null_month = " OR ".join(f"{_q(c)} IS NULL" for c in months) or "false"
    any_neg_month = " OR ".join(f"coalesce({_q(c)} < 0, false)" for c in months) or "false"
    counts = df.selectExpr(
        "count(1) AS rows",
        f"count_if({has(w)} = 0) AS zero_weight",
        f"count_if({has(w)} < 0) AS negative_weight",
        f"count_if({null_design}) AS null_design",
        f"count_if({any_null_month}) AS null_months",
        f"count_if({any_neg_month}) AS reserved_months",
    )
    distinct_rows = df.dropDuplicates()
    per_id = distinct_rows.groupBy("DUPERSID").agg(F.count(F.lit(1)).alias("__k"))
    repeats = per_id.agg(
        F.sum("__k").alias("__distinct"), F.count_if(F.col("__k") > 1).alias("repeated_ids"))
    psus = df.selectExpr(f"{has('VARSTR')} AS __h", f"{has('VARPSU')} AS __j").distinct()
    single = psus.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).agg(
        F.count_if(F.col("__n") == 1).alias("single_psu_strata"))
    wide = counts.crossJoin(repeats).crossJoin(single).selectExpr(
        "rows",
        "rows - coalesce(__distinct, 0) AS repeated_rows",
        "coalesce(repeated_ids, 0) AS repeated_ids",
        "zero_weight", "negative_weight", "null_design", "null_months", "reserved_months",
        f"{len(missing)} AS missing_columns",
        "single_psu_strata",
    )
    long = wide.selectExpr(*[f"CAST({c} AS BIGINT) AS {c}" for c in CHECKS]).unpivot([], CHECKS, "check", "n")
    return long.selectExpr(f"'{int(year)}' AS meps_year", "check", "n")


def validate_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per yearly file and check (zero counts reported).

    Each file yields one-row aggregates that are combined; the crossJoin calls
    pair single-row results only, never data rows.
    """
    return reduce(lambda a, b: a.unionByName(b), [_year_checks(spark, data_dir, y) for y in layout.DEFAULT_YEARS])


def int_coded_columns() -> list[str]:
    """Harmonized integer-coded columns: codes, counts, ages, design ids and months."""
    return [c for c in layout.canonical_columns()
            if c not in ("DUPERSID", "meps_year") and not layout.is_double_harmonized(c)]


def negative_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year, column and reserved negative code, over all stacked rows."""
    rows = load_years(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in int_coded_columns()])
    neg = rows.select("meps_year", F.inline(F.filter(cells, lambda s: s["code"] < 0)))
    return neg.groupBy("meps_year", "column_name", "code").agg(F.count(F.lit(1)).alias("n"))


def unlabeled_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes present in the data that no codebook year (2018-2022) labels, with row counts."""
    rows = load_years(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("code")) for v, _ in layout.LABEL_PAIRS])
    long = rows.select("meps_year", F.inline(cells)).where(F.col("code").isNotNull())
    counts = long.groupBy("meps_year", "variable", "code").agg(F.count(F.lit(1)).alias("n"))
    labelled = (load_codebook(spark, data_dir).where(F.col("meps_year").isin(layout.DEFAULT_YEARS))
                .select("variable", "code").distinct())
    return counts.join(bounded_broadcast(labelled), ["variable", "code"], "left_anti").select(
        "meps_year", "variable", "code", "n")


def linkage_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows per year by how they match the linkage file on (DUPERSID, PANEL)."""
    rows = load_years(spark, data_dir).select("meps_year", "DUPERSID", "PANEL")
    link = load_linkage(spark, data_dir)
    per_key = link.groupBy("DUPERSID", "PANEL").agg(F.count(F.lit(1)).alias("__k"))
    ids = link.select("DUPERSID").distinct().withColumn("__id", F.lit(True))
    m = rows.join(per_key, ["DUPERSID", "PANEL"], "left").join(ids, "DUPERSID", "left")
    k = F.coalesce(F.col("__k"), F.lit(0))
    status = (F.when(k == 1, "matched_once").when(k > 1, "matched_many")
              .when(F.col("__id"), "panel_mismatch").otherwise("unmatched"))
    return m.groupBy("meps_year", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_persons(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct person ids per yearly file and over all years.

    One mergeable HLL sketch per year (relative standard error about 0.4% at the
    default size); the all-years count unions the yearly sketches, so the data is
    read once.
    """
    rows = load_years(spark, data_dir).select("meps_year", "DUPERSID")
    sketches = rows.groupBy("meps_year").agg(F.hll_sketch_agg("DUPERSID", lg_config_k).alias("__s"))
    per_year = sketches.select("meps_year", F.hll_sketch_estimate("__s").alias("n_persons"))
    overall = sketches.agg(F.hll_union_agg("__s").alias("__u")).select(
        F.lit("all").alias("meps_year"), F.hll_sketch_estimate("__u").alias("n_persons"))
    return per_year.unionByName(overall).select("meps_year", F.col("n_persons").cast(T.LongType()).alias("n_persons"))
