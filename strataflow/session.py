"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive execution: partial aggregation before every shuffle,
AQE to coalesce small shuffle partitions and split skewed ones (about a tenth of
all rows sit in one stratum; a person id may repeat many times), and broadcast
joins only for dimension tables whose size was checked first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores_total: int) -> dict[str, str]:
    """Spark settings sized for ``input_bytes`` of Parquet read by a job.

    Shuffle partitions start at about one per 128 MB of input (at least twice
    the cores) and AQE coalesces them to the size actually shuffled.
    """
    shuffle = max(2 * executor_cores_total, input_bytes // PARTITION_BYTES)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (static settings belong in the builder)."""
    for k, v in settings.items():
        spark.conf.set(k, v)
