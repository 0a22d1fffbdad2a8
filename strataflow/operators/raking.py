"""Raking (iterative proportional fitting) of survey weights to margin totals.

Weights are adjusted one margin at a time so the weighted total of every category
matches its target; the cycle repeats until no category is off by more than
``tol`` (relative). The adjustment of a row is the product of one cumulative
factor per margin, so each pass needs only a small aggregate of the current
weights by category; the factor tables (one row per key and category) come back
to the driver and go out again as literal map expressions. Rows are never
rewritten between passes, and lineage does not grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _factor(key: str, margin: str, factors: dict) -> Column:
    entries = [item for (k, m, c), f in factors.items() if m == margin
               for item in (F.lit(f"{k}\u0001{c}"), F.lit(float(f)))]
    if not entries:
        return F.lit(1.0)
    lookup = F.create_map(*entries)
    return lookup[F.concat(F.col(key).cast("string"), F.lit("\u0001"), F.col(margin).cast("string"))]


def rake(rows: DataFrame, key: str, weight: str, margins: list[str], targets: DataFrame,
         max_iter: int = 500, tol: float = 1e-8) -> tuple[DataFrame, int]:
    """Raked weights: ``rows`` with column ``raked_weight`` added, and the passes used.

    ``targets`` has (key, margin, category, target): the total weight each category
    of each margin column should carry within its key. A row that is in no target
    category of some margin is outside the population: its raked weight is NULL.

    Raises ValueError if the margins of a key have different totals or a category has
    a target but no weight, and RuntimeError if ``max_iter`` passes don't reach ``tol``.
    """
    goal = {(r[0], r[1], str(r[2])): float(r[3])
            for r in targets.select(key, "margin", F.col("category").cast("string"), "target").collect() if r[1] in margins}
    totals: dict = {}
    for (k, m, _), t in goal.items():
        totals.setdefault(k, dict.fromkeys(margins, 0.0))[m] += t
    for k, by_margin in totals.items():
        if max(by_margin.values()) - min(by_margin.values()) > 1e-6 * max(by_margin.values()):
            raise ValueError(f"{k}: the margins' targets have different totals: {by_margin}")
    factors: dict = dict.fromkeys(goal, 1.0)
    worst, used = (0.0, None), 0
    for used in range(1, max_iter + 1):
        worst = (0.0, None)
        for m in margins:
            w = reduce(lambda a, b: a * b, [_factor(key, mm, factors) for mm in margins], F.col(weight))
            cur = {(r[key], m, r["__cat"]): r["__cur"] for r in rows.groupBy(key, F.col(m).cast("string").alias("__cat")).agg(F.sum(w).alias("__cur")).collect()}
            for g, t in goal.items():
                if g[1] != m:
                    continue
                if not cur.get(g):
                    if t:
                        raise ValueError(f"{g}: a target of {t} but no weight")
                    continue
                adj = t / cur[g]
                worst = max(worst, (abs(adj - 1.0), g), key=lambda x: x[0])
                factors[g] *= adj
        if worst[0] < tol:
            break
    if worst[0] >= tol:
        raise RuntimeError(f"{worst[1]} is off by {worst[0]:.3g} after {max_iter} passes")
    w = reduce(lambda a, b: a * b, [_factor(key, m, factors) for m in margins], F.col(weight))
    return rows.withColumn("raked_weight", w), used
