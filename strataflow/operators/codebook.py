"""Value labels: merge the yearly codebooks, then decode and describe coded columns.

A codebook is a dimension table (one row per year, variable and code). Labels are
merged across years once -- the earliest year that labels a code wins -- and
cleaned once per codebook row. The data side then gets one column through a broadcast
hash join on the code, or many at once by lookups, after a size check of the merged
codebook.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.functions.labels import describe_label
from strataflow.operators.joins import bounded_broadcast


# Largest codebook, in entries, that is looked up without a join.
LOOKUP_MAX_ROWS = 2_000


def merge_codebook(codebook: DataFrame, years: list[str]) -> DataFrame:
    """One label and one clean description per (variable, code) over the years read."""
    merged = (
        codebook.where(F.col("meps_year").isin([str(y) for y in years]))
        .groupBy("variable", "code")
        .agg(F.min_by("label", "meps_year").alias("label"))
    )
    return merged.withColumn("description", describe_label(F.col("label"), F.col("code")))


def _labels_for(merged: DataFrame, variable: str, value_col: str) -> DataFrame:
    return merged.where(F.col("variable") == variable).select(
        F.col("code").alias("__code"), F.col(value_col).alias("__text")
    )


def decode(df: DataFrame, merged: DataFrame, variable: str, out: str, *, value_col: str = "label",
           code_col: str | None = None) -> DataFrame:
    """Add ``out``: the text for ``code_col``'s code of ``variable``; a code without
    a label gives its digits, NULL stays NULL."""
    code_col = code_col or variable
    lab = bounded_broadcast(_labels_for(merged, variable, value_col))
    joined = df.join(lab, df[code_col] == lab["__code"], "left")
    return joined.withColumn(
        out, F.coalesce(F.col("__text"), F.col(code_col).cast("string"))
    ).drop("__code", "__text")


def describe(df: DataFrame, merged: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add one clean description column per (coded column, description column) pair.

    The codebook is read once. Its entries become part of the projection, which needs no
    join; a codebook with more than LOOKUP_MAX_ROWS entries is joined for each column.
    """
    entries = merged.where(F.col("variable").isin([v for v, _ in pairs]) & F.col("code").isNotNull())
    entries = entries.select("variable", "code", "description").limit(LOOKUP_MAX_ROWS + 1).collect()
    if len(entries) > LOOKUP_MAX_ROWS:
        return reduce(lambda out, pair: decode(out, merged, *pair, value_col="description"), pairs, df)

    def text(variable: str) -> Column:
        known = [F.lit(x) for e in entries if e["variable"] == variable for x in (e["code"], e["description"])]
        digits = F.col(variable).cast("string")
        return F.coalesce(F.try_element_at(F.create_map(*known), F.col(variable)), digits) if known else digits

    return df.withColumns({dsc: text(variable) for variable, dsc in pairs})
