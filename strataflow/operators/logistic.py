"""Weighted logistic regression per key by Newton-Raphson (IRLS).

Each iteration is one aggregation over the rows: per key, the weighted gradient
X'W(y - mu) and information X'W mu(1-mu) X, summed with partial aggregation. Only
those p x p sums per key come back to the driver, where the small linear systems
are solved. The coefficients go back as a small table joined on the key, so every
iteration runs the same plan (compiled once) over the persisted rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def weighted_logistic(spark: SparkSession, rows: DataFrame, key: str, outcome: str, weight: str,
                      features: list[str], max_iter: int = 50, tol: float = 1e-10,
                      keep_unsolved: bool = False) -> dict:
    """Coefficients per key maximizing sum(w * loglik). ``features[0]`` names the
    intercept (no column needed); the others are numeric columns of ``rows``.
    Returns {key: {feature: coef}}.

    A key has no finite solution if a feature separates its outcomes or never varies.
    That raises ValueError, or gives NaN for all its coefficients with ``keep_unsolved``.
    """
    p = len(features)
    xs = F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features[1:]])
    data = rows.select(F.col(key), F.col(outcome).cast("double").alias("__y"),
                       F.col(weight).cast("double").alias("__w"), xs.alias("__x"))
    keys = [r[0] for r in data.select(key).distinct().collect()]
    beta = {k: np.zeros(p) for k in keys}
    solved: set = set()
    unsolved: dict = {}
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType),
                           T.StructField("__b", T.ArrayType(T.DoubleType()))])
    x = F.col("__x")
    for iteration in range(1, max_iter + 1):
        coefs = spark.createDataFrame([(k, [float(v) for v in beta[k]]) for k in keys], schema)
        eta = F.aggregate(F.zip_with(x, F.col("__b"), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        joined = data.join(F.broadcast(coefs), key).withColumn("__mu", 1.0 / (1.0 + F.exp(-eta)))
        mu, w = F.col("__mu"), F.col("__w")
        r = F.col("__y") - mu
        aggs = [F.sum(w * r * x[i]).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(w * mu * (1 - mu) * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        sums = {row[key]: row for row in joined.groupBy(key).agg(*aggs).collect()}
        for k in set(keys) - solved - unsolved.keys():
            s = sums[k]
            g = np.array([s[f"g{i}"] for i in range(p)], dtype=float)
            h = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    h[i, j] = h[j, i] = s[f"h{i}_{j}"]
            # Scaled to a unit diagonal, so that units of the features don't matter.
            scale = np.sqrt(np.diag(h))
            if not (scale > 0).all() or np.linalg.cond(h / np.outer(scale, scale)) > 1e12:
                unsolved[k] = "its equations are singular"
                continue
            step = np.linalg.solve(h, g)
            beta[k] = beta[k] + step
            if np.max(np.abs(step)) < tol:
                solved.add(k)
            elif iteration == max_iter:
                unsolved[k] = f"the last step was {np.max(np.abs(step)):.3g}"
        if len(solved) + len(unsolved) == len(keys):
            break
    if unsolved and not keep_unsolved:
        raise ValueError("no finite solution for " + "; ".join(f"{k}: {why}" for k, why in unsolved.items()))
    beta |= {k: np.full(p, np.nan) for k in unsolved}
    return {k: dict(zip(features, map(float, beta[k]))) for k in keys}
