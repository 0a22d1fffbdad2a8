"""Join helpers: null-safe equi-joins and broadcasts guarded by a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a small table, after checking its size.

    The count runs on the (small) table itself; a table above the bound is
    returned unhinted, so the join falls back to a shuffle join that scales.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join where NULL keys match each other; right keys are dropped.

    Unmatched left rows stay (right columns NULL); a right key present k times
    gives k rows.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, "left")
    return out.drop(*[f"__r_{k}" for k in keys])
