"""A table that streaming batches keep current year by year.

A batch writes new versions of the years it touches, each in a folder of its own, and then
names them in a log. That last small write makes them current. So the other years aren't
read or written, readers never see half a batch, and a batch that failed and runs again
only adds another version with the same rows. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.operators.written import write_by_year

LOG_SCHEMA = T.StructType([T.StructField("meps_year", T.StringType()), T.StructField("batch_id", T.LongType()),
                           T.StructField("path", T.StringType())])


class YearTable:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder, schema

    def replace(self, rows: DataFrame, years: list[str], batch_id: int) -> None:
        """Make ``rows``, which belong to ``years``, all that the table has for these years."""
        path = f"{self.folder}/versions/{batch_id}-{uuid.uuid4().hex}"
        write_by_year(rows, path)
        log = self.spark.createDataFrame([(year, batch_id, path) for year in years], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").json(f"{self.folder}/log")

    def versions(self) -> dict[str, str]:
        """The folder with the current rows of each year."""
        log = self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/log")
        latest = log.groupBy("meps_year").agg(F.max(F.struct("batch_id", "path")).alias("last"))
        return {r["meps_year"]: r["path"] for r in latest.select("meps_year", "last.path").collect()}

    def read(self) -> DataFrame:
        """The current rows of all years."""
        parts = [self.spark.read.schema(self.schema).parquet(path).where(F.col("meps_year") == year)
                 for year, path in sorted(self.versions().items())]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], self.schema)).select(*self.schema.names)


def touched_years(batch: DataFrame) -> list[str]:
    return sorted(r[0] for r in batch.select("meps_year").distinct().collect())
