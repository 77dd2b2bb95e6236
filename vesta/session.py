"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and shuffles at runtime: it switches a join to
broadcast only when the measured side is small, splits skewed shuffle partitions
(a store, user or key that holds a large share of rows), and coalesces small
partitions. Timestamps are handled in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def builder(app: str = "vesta", shuffle_partitions: int | None = None,
            **extra: str) -> SparkSession.Builder:
    """A session builder with the defaults above; ``shuffle_partitions`` should be
    sized so a partition stays near the advisory size at the largest input."""
    b = SparkSession.builder.appName(app)
    for k, v in SCALE_DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in extra.items():
        b = b.config(k.replace("__", "."), v)
    return b
