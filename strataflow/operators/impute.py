"""Filling missing monthly codes from similar people (hot-deck imputation).

A missing code is taken from a donor: someone with a code there who has the same codes
around it. People are first added up by the codes around each month and source. These
patterns are few, whatever the number of people, so missing codes are matched with
patterns and never with people. Patterns keep only the smallest hash of their people, a
number, so they are added up without sorting; the people with these hashes are looked up
at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.joins import bounded_broadcast
from strataflow.operators.written import write_table

ANY = "*"


def month_cells(rows: DataFrame, year: str, person: str, sources: list[str], months: list[str], column) -> DataFrame:
    """One row per person-year, source and month: (year, person, Source, Month, code, around).

    ``around`` has the other sources' codes in that month and this source's codes in the
    months before and after. Its own place and a month outside the year are NULL.
    ``column(source, month)`` names the column of a code.
    """
    ends = ["outside_year", *months, "outside_year"]
    at = lambda s, m: m if m == "outside_year" else column(s, m)
    parts = ("now", "before", "after")
    names = ", ".join(f"{part}_{i}" for part in parts for i in range(len(sources)))
    groups = ", ".join(f"({', '.join(at(s, ends[i + d]) for d in (1, 0, 2) for s in sources)}) AS `{m}`" for i, m in enumerate(months))
    wide = rows.select(year, person, *[column(s, m) for s in sources for m in months], F.lit(None).cast("int").alias("outside_year"))
    by_month = rows.sparkSession.sql(f"SELECT {year}, {person}, Month, {names} FROM {{rows}} UNPIVOT INCLUDE NULLS (({names}) FOR Month IN ({groups}))", rows=wide)
    places = [F.struct(F.lit(i).alias("s"), F.lit(s).alias("Source"), F.col(f"now_{i}").alias("code"), F.col(f"before_{i}").alias("before"),
                       F.col(f"after_{i}").alias("after")) for i, s in enumerate(sources)]
    cells = by_month.select(year, person, "Month", *[f"now_{i}" for i in range(len(sources))], F.inline(F.array(*places)))
    others = [F.when(F.col("s") != i, F.col(f"now_{i}")) for i in range(len(sources))]
    return cells.select(year, person, "Source", "Month", "code", F.array(*others, "before", "after").alias("around"))


def find_donors(cells: DataFrame, year: str, person: str) -> DataFrame:
    """One row per missing code: (year, person, Source, Month, donors, donor, code).

    A donor has a code there, in the same year, and agrees with every code that the person
    has in ``around``. Of all donors, the one with the smallest hash of its id and the place
    serves, so the same rows give the same result in any order, and donors vary by place.
    ``donor`` and ``code`` are NULL if there is none. Only codes of the files count.
    """
    place = [year, "Source", "Month"]

    def text(code: Column, missing: str) -> Column:
        return F.coalesce(code.cast("string"), F.lit(missing))

    missing = cells.where("code IS NULL").select(*place, person, F.transform("around", lambda c: text(c, ANY)).alias("wanted"))
    missing = write_table(cells.sparkSession, missing.withColumn("open", F.transform("wanted", lambda c: c == ANY)), "missing_codes")
    known = cells.where("code IS NOT NULL").withColumn("h", F.xxhash64(person, "Source", "Month"))
    patterns = known.groupBy(*place, "around").agg(F.count(F.lit(1)).alias("n"), F.min("h").alias("h"))
    # What a person lacks doesn't count, so patterns are added up again for each set of open places.
    asked = patterns.join(missing.select(*place, "open").distinct(), place)
    seen = F.zip_with("around", "open", lambda c, free: F.when(free, ANY).otherwise(text(c, "?")))
    pools = asked.groupBy(*place, "open", seen.alias("wanted")).agg(F.sum("n").alias("donors"), F.min(F.struct("h", "around")).alias("one"))
    pools = pools.join(missing.select(*place, "wanted").distinct(), [*place, "wanted"], "left_semi")
    pools = write_table(cells.sparkSession, pools.select(*place, "wanted", "donors", "one.h", F.col("one.around").alias("alike")), "donor_pools")
    chosen = bounded_broadcast(pools.select(*place, "h", "alike").distinct(), max_rows=500_000)
    donors = known.join(chosen, [*place, "h"]).where(F.col("around").eqNullSafe(F.col("alike"))).groupBy(*place, "h", "alike").agg(
        F.min(F.struct(F.col(person).alias("donor"), "code")).alias("one"))
    pools = pools.join(donors, [*place, "h", "alike"])
    return missing.join(pools, [*place, "wanted"], "left").select(
        year, person, "Source", "Month", F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"), "one.donor", "one.code")
