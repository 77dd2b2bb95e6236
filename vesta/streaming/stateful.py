"""Streams that remember what they have seen.

* ``first_arrivals_stream``: first arrival of each transaction id, with state that an
  event-time watermark bounds.
* ``write_lateness``: lateness of each transaction by its partition's newest event so far. One
  number per topic partition is kept between micro-batches, and within one the running
  maximum is computed over ranges of offsets, so a busy partition is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.sources.tables import cut_lineage
from vesta.streaming.messages import DECODED
from vesta.streaming.windows import classify_lateness

#: How long after the newest event a transaction can still arrive or be replayed.
REMEMBER = "7 days"


@contextmanager
def tasks_for(spark: SparkSession, rows: int, per_task: int = 100_000) -> Iterator[None]:
    """Streams started within shuffle some ``per_task`` of ``rows`` a task, not ever more.

    A stream plans without adaptive execution, and its state keeps the number of tasks that it
    started with. The session's own number stays the least.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), -(-rows // per_task)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def first_arrivals_stream(decoded: DataFrame, remember: str = REMEMBER) -> DataFrame:
    """The first arrival of each transaction, once; for update mode.

    A replay repeats its payload, event time included, so both make the key. The state holds a
    key until the newest event is ``remember`` later, and then forgets it; rows that are later
    still are dropped by the engine. Each touched key leaves the aggregate with the times of the
    first and the last micro-batch that held it. They are equal for a new transaction only.
    A batch that is run again after a stop has its old time, and so the same result.
    """
    arrival = F.struct("broker_time", "kpartition", "koffset")
    rest = F.struct(*[c for c in DECODED if c not in ("txn_id", "event_time")])
    seen = (decoded.withWatermark("event_time", remember).withColumn("batch_time", F.current_timestamp())
            .groupBy("txn_id", "event_time").agg(
                F.min_by(rest, arrival).alias("first"), F.min("batch_time").alias("since"),
                F.max("batch_time").alias("now")))
    return seen.where("since = now").select("txn_id", "event_time", "first.*").select(*DECODED)


def write_lateness(unique: DataFrame, out_dir: str, **limits: int) -> DataFrame:
    """Classify the rows of a stream that arrived since the last run; returns all so far.

    ``limits`` are those of ``windows.classify_lateness``. A batch that is run again after a stop
    starts from the maxima of the batches before it, and replaces its own rows.
    """
    spark = unique.sparkSession
    partition = ["topic", "kpartition"]

    def classify(batch: DataFrame, batch_id: int) -> None:
        newest = None
        if batch_id:
            newest = (spark.read.parquet(f"{out_dir}/newest").where(F.col("_batch") < batch_id)
                      .groupBy(*partition).agg(F.max("newest").alias("newest")))
        rows = cut_lineage(batch)
        classify_lateness(rows, newest=newest, **limits).write.mode("overwrite").parquet(
            f"{out_dir}/lateness/_batch={batch_id}")
        rows.groupBy(*partition).agg(F.max("event_time").alias("newest")).write.mode("overwrite").parquet(
            f"{out_dir}/newest/_batch={batch_id}")

    (unique.writeStream.foreachBatch(classify).trigger(availableNow=True)
     .option("checkpointLocation", f"{out_dir}/_checkpoint").start().awaitTermination())
    return spark.read.parquet(f"{out_dir}/lateness").drop("_batch")
