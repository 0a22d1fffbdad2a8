"""Age bands from age at year end. Each band includes its lower bound; any
non-NULL age below the first cut (reserved negative codes included) falls in the
first band, and only NULL gives 'N/A'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three bands: children, working age, seniors.
AGE_BANDS_3 = [(18, "Under 18"), (65, "18 - 64"), (None, "65 and over")]

# Nine bands: under 5, school age, then ten-year bands up to 80 and over.
AGE_BANDS_9 = [
    (5, "Under 5"),
    (18, "5 - 17"),
    (30, "18 - 29"),
    (40, "30 - 39"),
    (50, "40 - 49"),
    (60, "50 - 59"),
    (70, "60 - 69"),
    (80, "70 - 79"),
    (None, "80 and over"),
]


def age_band(age: Column, bands: list[tuple[int | None, str]]) -> Column:
    """Band label of an age: the first band whose upper cut exceeds it."""
    expr = None
    for upper, name in bands:
        cond = age.isNotNull() if upper is None else age < upper
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("N/A"))


def age_band_3(age: Column) -> Column:
    return age_band(age, AGE_BANDS_3)


def age_band_9(age: Column) -> Column:
    return age_band(age, AGE_BANDS_9)
