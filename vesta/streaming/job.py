"""The restartable transaction stream job.

The topic is read with Structured Streaming from the earliest offset by two queries, each with
a checkpoint of its own. One writes the dead letters. The other drops replays with a state
store (see ``stateful.first_arrivals_stream``) and hands each micro-batch of new transactions
to ``foreachBatch``:

* enriched events, fraud alerts and velocity alerts are written under a ``_batch=<id>``
  partition with overwrite, so re-running a batch after a failure replaces its own output and
  never duplicates it (exactly-once sinks on top of the checkpoint's at-least-once replay);
* tumbling window metrics are recomputed for the event days the batch touched
  and those day partitions are replaced;
* velocity alerts are computed for the batch's events and, as a late event also
  counts for those that follow it, for the same users' later events; an alert whose
  count has grown is written again, and ``read`` returns the newest one.

A stop and restart resumes after the last committed batch. The width of the state store is
fixed by the first run's ``spark.sql.shuffle.partitions``, which the checkpoint records.
"""

from __future__ import annotations

import os
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators.dedup import latest_per_key
from vesta.streaming import messages as M
from vesta.streaming import stateful
from vesta.streaming import windows as W

SINKS = ["dead_letters", "enriched", "fraud_alerts", "window_metrics", "velocity_alerts"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # Written as the partition's own folder, so that a batch without rows keeps its columns.
    df.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("_batch") < batch_id)


class StreamJob:
    def __init__(self, spark: SparkSession, out_dir: str, velocity_window_s: int = 60,
                 velocity_limit: int = 5, remember: str = stateful.REMEMBER):
        self.spark = spark
        self.out = out_dir
        self.vw = velocity_window_s
        self.limit = velocity_limit
        self.remember = remember

    def path(self, sink: str) -> str:
        return os.path.join(self.out, sink)

    def write_dead_letters(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*M.COORDS, "broker_time", "erro", "msg_value"), self.path("dead_letters"), batch_id)

    def process(self, unique: DataFrame, batch_id: int) -> None:
        """Write all that follows from a batch of transactions not seen before."""
        spark = self.spark
        _write_batch(M.enrich(unique, keep_coordinates=True), self.path("enriched"), batch_id)
        new = spark.read.parquet(self.path("enriched")).filter(F.col("_batch") == batch_id)
        _write_batch(M.fraud_alerts(new), self.path("fraud_alerts"), batch_id)

        # Velocity: the same users' events, from one window before the batch to one after.
        everything = spark.read.parquet(self.path("enriched")).filter(F.col("_batch") <= batch_id)
        bounds = new.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).head()
        if bounds.lo is not None:
            reach = timedelta(seconds=self.vw)
            users = new.select("user_id").distinct()
            history = everything.join(users, "user_id", "left_semi").filter(
                F.col("event_time").between(F.lit(bounds.lo - reach), F.lit(bounds.hi + reach)))
            alerts = W.velocity_alerts(history, self.vw, self.limit).filter(
                F.col("event_time") >= F.lit(bounds.lo))
            published = _earlier(spark, self.path("velocity_alerts"), batch_id)
            if published is not None:
                alerts = alerts.join(published.select("transaction_id", "n_eventos"),
                                     ["transaction_id", "n_eventos"], "left_anti")
            _write_batch(alerts, self.path("velocity_alerts"), batch_id)

            # Tumbling windows: recompute the event days this batch touched.
            # The time bounds reach the scan, which skips the files of other days.
            first, last = (datetime.combine(t.date(), time()) for t in (bounds.lo, bounds.hi))
            days = new.select(F.to_date("event_time").alias("_day")).distinct()
            touched = everything.filter((F.col("event_time") >= F.lit(first))
                                        & (F.col("event_time") < F.lit(last + timedelta(days=1)))) \
                                .withColumn("_day", F.to_date("event_time")).join(days, "_day", "left_semi")
            metrics = W.tumbling_metrics(touched).withColumn("_day", F.to_date("window_start"))
            (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_day").parquet(self.path("window_metrics")))

    def run(self, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process all available input, then stop; returns rows per sink."""
        stream = M.read_topic(self.spark, tables_dir, stream=True,
                              max_files_per_trigger=max_files_per_trigger)
        rejected = M.classify(stream).filter(F.col("erro").isNotNull())
        unique = stateful.first_arrivals_stream(M.decode(stream), self.remember)
        with stateful.tasks_for(self.spark, M.read_topic(self.spark, tables_dir).count()):
            for rows, write, name in ((rejected, self.write_dead_letters, "dead_letters"),
                                      (unique, self.process, "enriched")):
                (rows.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
                     .option("checkpointLocation", self.path(f"_checkpoint_{name}")).start().awaitTermination())
        return self.counts()

    def read(self, sink: str) -> DataFrame:
        """All rows of a sink; of a repeated velocity alert, the newest."""
        rows = self.spark.read.parquet(self.path(sink))
        if sink == "velocity_alerts":
            return latest_per_key(rows, ["transaction_id"], [F.col("_batch")])
        return rows

    def counts(self) -> DataFrame:
        rows = [(s, self.read(s).count() if _exists(self.spark, self.path(s)) else 0)
                for s in SINKS]
        return self.spark.createDataFrame(rows, "sink string, linhas bigint")


def running_totals_stream(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Running totals as a complete-mode streaming aggregate, checkpointed; the
    result table is replaced after every micro-batch."""
    stream = M.read_topic(spark, tables_dir, stream=True)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, "running_totals"))

    q = (M.running_totals(stream).writeStream.outputMode("complete").foreachBatch(publish)
          .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_totals"))
          .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "running_totals"))


def run_txn_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from vesta.sources.tables import job_dir

    return StreamJob(spark, job_dir(spark, "txn_stream", fresh=True)).run(base_dir)
