"""Person-year deduplication.

Exact repeated rows count once; a key (year, person) that carries several different
rows is set aside as a conflict. Few keys are repeated as a rule. Counting keys reads only
the key columns, and the rows of all other keys then pass without a shuffle or a sort.

Of a repeated key, the smallest and largest row, taken as one struct of all columns, are
equal exactly when all its rows are. This aggregation is combined map-side, so a key
repeated millions of times collapses before the shuffle. A NULL key part is a value like
any other: no row is lost between the clean rows and the conflicts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.operators.joins import bounded_broadcast
from strataflow.operators.written import new_run_dir

# Most repeated keys that are sent to every executor; beyond that, rows are shuffled to their keys.
REPEATED_MAX = 500_000


@dataclass(frozen=True)
class Deduped:
    """Result of :func:`dedupe_keys`: ``single`` holds the rows whose key occurs once.
    ``keyed`` holds one row per repeated key as the struct ``row`` and whether all rows of
    the key are the same (``agreed``). ``repeated_path`` has the repeated keys."""

    source: DataFrame
    single: DataFrame
    keyed: DataFrame
    keys: list[str]
    repeated_path: str

    @property
    def settled(self) -> DataFrame:
        """One row per repeated key whose rows are all identical."""
        return self.keyed.where("agreed").select("row.*")

    @property
    def clean(self) -> DataFrame:
        """One row per key whose rows are all identical."""
        return self.single.unionAll(self.settled)

    @property
    def conflict_keys(self) -> DataFrame:
        return self.keyed.where("NOT agreed").select(*[F.col(f"row.{k}").alias(k) for k in self.keys])

    @property
    def conflicts(self) -> DataFrame:
        """The distinct rows of keys that carry several different rows."""
        wanted = bounded_broadcast(self.conflict_keys.select(F.struct(*self.keys).alias("conflict_key")))
        rows = self.source.join(wanted, F.struct(*self.keys).eqNullSafe(F.col("conflict_key")), "left_semi")
        return rows.selectExpr("struct(*) AS row").distinct().select("row.*")


def dedupe_keys(df: DataFrame, keys: list[str]) -> Deduped:
    """One row per key whose rows are all identical; keys with differing rows set aside.

    Counts the keys at once and writes the repeated ones."""
    names = {k: f"key_{i}" for i, k in enumerate(keys)}
    counts = df.select(*[F.col(k).alias(n) for k, n in names.items()]).groupBy(*names.values()).count()
    path = new_run_dir(df.sparkSession, "repeated_keys")
    counts.where("count > 1").drop("count").write.parquet(path)
    repeated = df.sparkSession.read.schema(counts.drop("count").schema).parquet(path)
    # Either way only the narrow side is held in memory.
    repeated = repeated.hint("broadcast" if repeated.count() <= REPEATED_MAX else "shuffle_hash")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()])
    rows = df.join(repeated, same, "left_semi").select(*[F.col(k).alias(n) for k, n in names.items()], F.struct(*df.columns).alias("row"))
    ends = rows.groupBy(*names.values()).agg(F.min("row").alias("row"), F.max("row").alias("last"))
    return Deduped(df, df.join(repeated, same, "left_anti"), ends.select("row", F.col("row").eqNullSafe(F.col("last")).alias("agreed")), keys, path)
