"""Stacking harmonized yearly tables and small column-order helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_years(frames: list[DataFrame]) -> DataFrame:
    """Stack harmonized yearly tables by column name, keeping every row.

    Column sets must agree (a missing column is an error, never filled with
    NULL); types were already made canonical by the typed reader.
    """
    if not frames:
        raise ValueError("no yearly tables to stack")
    first = frames[0].columns
    for f in frames[1:]:
        if set(f.columns) != set(first):
            raise ValueError(
                f"column sets differ: {sorted(set(first) ^ set(f.columns))}"
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def tag_year(df: DataFrame, year: str | int, name: str = "meps_year") -> DataFrame:
    """Add the file's year as a constant text column."""
    return df.withColumn(name, F.lit(str(year)))


def relocate(df: DataFrame, column: str, *, after: str | None = None, before: str | None = None) -> DataFrame:
    """Move one column right after or right before another."""
    if (after is None) == (before is None):
        raise ValueError("give exactly one of after= or before=")
    rest = [c for c in df.columns if c != column]
    anchor = after if after is not None else before
    i = rest.index(anchor) + (1 if after is not None else 0)
    return df.select(*rest[:i], column, *rest[i:])


def pooled_weight(weight: str, n_years: int):
    """Pooled weight column: the annual weight over the number of requested years."""
    return F.col(weight) / F.lit(float(n_years))
