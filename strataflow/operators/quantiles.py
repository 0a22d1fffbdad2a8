"""Weighted quantiles by distributed histogram refinement.

Each pass buckets the rows that can still hold the answer into equal-width
value buckets per (key, quantile), sums weights per bucket (a partial-and-final
aggregate, so no group is collected), and keeps the bucket where the cumulative
weight crosses the target. The search stops when that bucket holds one distinct
value (the exact answer) or carries at most ``tolerance`` of the key's weight
(then its largest value is within the tolerance). Only bucket summaries -- keys x
quantiles x buckets rows -- reach the driver between passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def weighted_quantiles(spark: SparkSession, rows: DataFrame, key: str, value: str, weight: str,
                       probs: list[float], tolerance: float = 0.01, buckets: int = 1024,
                       max_passes: int = 12) -> DataFrame:
    """(key, q, value) for each key and probability: the smallest value whose rows with
    value <= it carry at least q of the key's weight (within ``tolerance``).

    Raises RuntimeError if a search doesn't end within ``max_passes``.
    ``rows`` should be persisted or written by the caller; each pass reads it once.
    """
    totals = {r[0]: (float(r[1]), float(r[2]), float(r[3]))
              for r in rows.groupBy(key).agg(F.sum(weight), F.min(value), F.max(value)).collect()}
    state = {(k, q): {"lo": t[1], "hi": t[2], "below": 0.0, "total": t[0], "answer": None}
             for k, t in totals.items() for q in probs}
    for _ in range(max_passes):
        open_ = [(k, q, s) for (k, q), s in state.items() if s["answer"] is None]
        if not open_:
            break
        bounds = spark.createDataFrame(
            [(k, float(q), s["lo"], s["hi"]) for k, q, s in open_],
            T.StructType([T.StructField(key, rows.schema[key].dataType), T.StructField("__q", T.DoubleType()),
                          T.StructField("__lo", T.DoubleType()), T.StructField("__hi", T.DoubleType())]))
        x = F.col(value)
        span = F.col("__hi") - F.col("__lo")
        bucket = F.when(span > 0, F.least(F.floor((x - F.col("__lo")) / span * buckets), F.lit(buckets - 1))).otherwise(0)
        hist = (rows.join(F.broadcast(bounds), key)
                .where((x >= F.col("__lo")) & (x <= F.col("__hi")))
                .groupBy(key, "__q", bucket.cast("int").alias("__b"))
                .agg(F.sum(weight).alias("__w"), F.min(value).alias("__min"), F.max(value).alias("__max")))
        order = Window.partitionBy(key, "__q").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("__before", F.coalesce(F.sum("__w").over(order), F.lit(0.0)))
        by_key: dict = {}
        for r in hist.collect():
            by_key.setdefault((r[key], r["__q"]), []).append(r)
        for k, q, s in open_:
            target = q * s["total"]
            chosen = None
            for r in sorted(by_key.get((k, q), []), key=lambda r: r["__b"]):
                if s["below"] + r["__before"] + r["__w"] >= target - 1e-12 * s["total"]:
                    chosen = r
                    break
            if chosen is None:
                s["answer"] = s["hi"]
                continue
            if chosen["__min"] == chosen["__max"] or chosen["__w"] <= tolerance * s["total"]:
                s["answer"] = chosen["__max"]
            else:
                s["below"] += chosen["__before"]
                s["lo"], s["hi"] = chosen["__min"], chosen["__max"]
    unfinished = [f"{k}, {q}: between {s['lo']} and {s['hi']}" for (k, q), s in state.items() if s["answer"] is None]
    if unfinished:
        raise RuntimeError(f"no quantile within {tolerance} after {max_passes} passes for {'; '.join(unfinished)}")
    out = [(k, float(q), s["answer"]) for (k, q), s in state.items()]
    return spark.createDataFrame(out, T.StructType([
        T.StructField(key, rows.schema[key].dataType), T.StructField("q", T.DoubleType()),
        T.StructField("value", T.DoubleType())]))
