"""Monthly coverage flags and month counts as column expressions on the wide row.

A coverage code of 1 means covered that month. The enrolled flag is three-valued:
true for 1, NULL for NULL, false for every other code (2 and the reserved
negatives). Month counts add twelve 0/1 terms with ``+``, so one NULL month makes
the count NULL -- no row expansion, no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from strataflow import layout


def enrolled(code: Column) -> Column:
    """Three-valued enrolled flag of a monthly code."""
    return code == 1


def month_flags(source: str) -> list[Column]:
    """The twelve monthly enrolled flags of a final source, in calendar order.

    PRV is PRI and TOT is INS; OTH = not MCR and not PRI and not MCD and INS;
    SLF = not INS -- with SQL three-valued logic.
    """
    out = []
    for m in layout.MONTHS:
        out.append(month_flag(source, m))
    return out


def month_flag(source: str, month: str | None = None) -> Column:
    """Enrolled flag of one final (or raw) source in one month; without ``month``, of a row
    that has the codes of one month in columns named like the sources."""
    def raw(s: str) -> Column:
        return enrolled(F.col(layout.month_column(s, month) if month else s))

    if source == "PRV":
        return raw("PRI")
    if source == "TOT":
        return raw("INS")
    if source == "OTH":
        return ~raw("MCR") & ~raw("PRI") & ~raw("MCD") & raw("INS")
    if source == "SLF":
        return ~raw("INS")
    return raw(source)


def count_true(flags: list[Column]) -> Column:
    """Number of true flags; NULL when any flag is NULL."""
    return reduce(lambda a, b: a + b, [f.cast("int") for f in flags])


def months_enrolled(source: str) -> Column:
    """Months (0-12) a person-year is enrolled in a final source; NULL if any month is NULL."""
    return count_true(month_flags(source))


def months_coded(source: str, code: int = 1) -> Column:
    """Months whose raw code of a released source equals ``code``; NULL if any month is NULL."""
    return count_true([F.col(layout.month_column(source, m)) == code for m in layout.MONTHS])


def months_coded_skip_null(source: str, code: int = 1) -> Column:
    """Months whose raw code equals ``code``, a NULL month adding nothing."""
    return reduce(
        lambda a, b: a + b,
        [F.coalesce((F.col(layout.month_column(source, m)) == code).cast("int"), F.lit(0))
         for m in layout.MONTHS],
    )


def cohort_months() -> Column:
    """Exchange (PRX) months coded 1; NULL when any PRX month is NULL."""
    return months_coded("PRX", 1)


def cohort_flag(min_months: int = 1) -> Column:
    """In the exchange cohort: at least ``min_months`` PRX months coded 1, no NULL month."""
    return cohort_months() >= min_months
