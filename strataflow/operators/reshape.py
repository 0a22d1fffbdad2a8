"""Month-level reshaping of the monthly coverage block.

All forms are generated from the wide person-year row by unpivoting: no groupBy-pivot,
so no shuffle and no merging of rows. A row becomes twelve months first, and only these
narrow rows get flags and are split by source; one expression for all 120 flags would be
too large to be compiled. Month counts are computed on the wide row and only then turned
into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow import layout
from strataflow.functions.coverage import enrolled, month_flag, months_enrolled


def unpivot_months(df: DataFrame, ids: list[str]) -> DataFrame:
    """One row per input row and harmonized monthly column: Source (first three
    characters of the name), Month (next two), Enrolled (the code, NULL kept)."""
    cols = layout.harmonized_monthly()
    long = df.select(*ids, *cols).unpivot(ids, cols, "__name", "Enrolled")
    return long.select(
        *ids,
        F.substring("__name", 1, 3).alias("Source"),
        F.substring("__name", 4, 2).alias("Month"),
        F.col("Enrolled").cast("int").alias("Enrolled"),
    )


def enrolled_months(df: DataFrame, ids: list[str]) -> DataFrame:
    """Like :func:`unpivot_months`, with Enrolled as the three-valued flag (code 1)."""
    long = unpivot_months(df, ids)
    return long.withColumn("Enrolled", enrolled(F.col("Enrolled")))


def month_rows(df: DataFrame, ids: list[str]) -> DataFrame:
    """Twelve rows per input row: Month, and the codes of the released sources (PRI, PEG,
    PNG, POG, PRX, MCR, MCD, INS), NULL kept."""
    groups = [f"({', '.join(layout.month_column(s, m) for s in layout.MONTHLY_SOURCES)}) AS `{m}`" for m in layout.MONTHS]
    return df.sparkSession.sql(
        f"SELECT * FROM {{rows}} UNPIVOT INCLUDE NULLS (({', '.join(layout.MONTHLY_SOURCES)}) FOR Month IN ({', '.join(groups)}))",
        rows=df.select(*ids, *layout.harmonized_monthly()))


def pivot_sources(df: DataFrame, ids: list[str]) -> DataFrame:
    """Twelve rows per input row (one per month) with one flag column per released
    source (PRI, PEG, PNG, POG, PRX, MCR, MCD, INS)."""
    return month_rows(df, ids).select(*ids, "Month", *[month_flag(s).alias(s) for s in layout.MONTHLY_SOURCES])


def derived_coverage(df: DataFrame, ids: list[str]) -> DataFrame:
    """Twelve rows per input row with OTH (other coverage) and SLF (uninsured)."""
    return month_rows(df, ids).select(*ids, "Month", month_flag("OTH").alias("OTH"), month_flag("SLF").alias("SLF"))


def source_months(df: DataFrame, ids: list[str], sources: list[str] | None = None) -> DataFrame:
    """Twelve rows per input row with one flag column per final source (PRV..SLF)."""
    return month_rows(df, ids).select(*ids, "Month", *[month_flag(s).alias(s) for s in sources or layout.FINAL_SOURCES])


def unpivot_sources(df: DataFrame, ids: list[str], sources: list[str] | None = None) -> DataFrame:
    """One row per input row, month and final source (PRV..SLF) with its flag."""
    sources = sources or layout.FINAL_SOURCES
    return source_months(df, ids, sources).unpivot([*ids, "Month"], sources, "Source", "Enrolled")


def exposure_wide(df: DataFrame, ids: list[str], sources: list[str] | None = None) -> DataFrame:
    """Months enrolled (0-12, NULL if any month is NULL) per final source, one column each."""
    sources = sources or layout.FINAL_SOURCES
    return df.select(*ids, *[months_enrolled(s).alias(s) for s in sources])


def exposure_long(df: DataFrame, ids: list[str], sources: list[str] | None = None) -> DataFrame:
    """One row per input row and final source: Source, Expos."""
    sources = sources or layout.FINAL_SOURCES
    wide = exposure_wide(df, ids, sources)
    return wide.unpivot(ids, sources, "Source", "Expos")
