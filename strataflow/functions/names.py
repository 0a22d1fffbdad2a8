"""Year-free column names.

Each yearly file carries the year in many column names (PERWT19F, PRXJA19,
INSJA19X, AGE19X). Stacking years by name needs one name per variable, so the
year is replaced by ``YY``. The rules work on names, not rows, so they are plain
Python over ``df.columns``.
"""

from __future__ import annotations

import re

_MONTHLY = re.compile(r"^(PRI|PEG|PNG|POG|PRX|MCR|MCD)[A-Z]{2}\d{2}$")
_INS_MONTHLY = re.compile(r"^INS[A-Z]{2}\d{2}X$")


def harmonize_name(name: str, yy: str) -> str:
    """Year-free name of one column; the first rule that fits wins (case-sensitive).

    1. a name containing DIABDX_M18 stays (its 18 is part of the variable, not the year);
    2. a monthly source column (PRI..MCD, two capitals, two digits): the digits become YY;
    3. an any-coverage month (INS, two capitals, two digits, X): digits and X become YY;
    4. otherwise the first occurrence of the two-digit year becomes YY;
    5. anything else stays.
    """
    if "DIABDX_M18" in name:
        return name
    if _MONTHLY.match(name):
        return name[:-2] + "YY"
    if _INS_MONTHLY.match(name):
        return name[:-3] + "YY"
    if yy in name:
        return name.replace(yy, "YY", 1)
    return name


def harmonize_names(columns: list[str], yy: str) -> list[str]:
    """Year-free names of a column list; raises if two columns would collide."""
    out = [harmonize_name(c, yy) for c in columns]
    seen: dict[str, str] = {}
    for old, new in zip(columns, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both harmonize to {new!r}")
        seen[new] = old
    return out
