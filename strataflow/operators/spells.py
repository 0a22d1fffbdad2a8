"""Spells: unbroken stretches of months with one status, running on across year ends.

A person's months are put end to end as a text with one letter a month. That takes one
shuffle of a short text per person-year, however long a spell is, and a person's text has
as many letters as the years have months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COVERED, NOT_COVERED, UNKNOWN = "c", "n", "?"


def month_letters(codes: list[Column], covered: int = 1) -> Column:
    """One letter for each monthly code: covered, not covered, or unknown for a NULL."""
    return F.concat(*[F.when(c.isNull(), UNKNOWN).when(c == covered, COVERED).otherwise(NOT_COVERED) for c in codes])


def spells(rows: DataFrame, person: str, year: str, letters: Column, years: list[str]) -> DataFrame:
    """The spells of each person: (person, start_month, end_month, n_months, open_start, open_end).

    ``rows`` has one row per person and year. Months of a year without a row are unknown,
    and so are those outside ``years``. A spell is covered months in a row that can't be
    extended; it is open where the month beside it is unknown.
    """
    first, last = int(min(years)), int(max(years))
    blank = F.lit(UNKNOWN * 12)
    months = rows.select(person, F.col(year).cast("int").alias("y"), letters.alias("m"))
    of_year = [F.coalesce(F.max(F.when(F.col("y") == y, F.col("m"))), blank) for y in range(first, last + 1)]
    line = months.groupBy(person).agg(F.concat(F.lit(UNKNOWN), *of_year, F.lit(UNKNOWN)).alias("line"))

    def letter(i: Column) -> Column:
        return F.substr("line", i, F.lit(1))

    places = F.sequence(F.lit(2), F.lit(12 * (last - first + 1) + 1))
    starts = F.filter(places, lambda i: (letter(i) == COVERED) & (letter(i - 1) != COVERED))
    begun = line.where(F.contains("line", F.lit(COVERED))).select(person, "line", F.explode(starts).alias("i"))
    found = begun.withColumn("n", F.length(F.regexp_extract(F.substr("line", F.col("i")), f"^{COVERED}+", 0)))
    month = lambda i: F.add_months(F.lit(f"{first}-01-01").cast("date"), i - 2)
    return found.select(person, month(F.col("i")).alias("start_month"), month(F.col("i") + F.col("n") - 1).alias("end_month"),
                        F.col("n").alias("n_months"), (letter(F.col("i") - 1) == UNKNOWN).alias("open_start"),
                        (letter(F.col("i") + F.col("n")) == UNKNOWN).alias("open_end"))
