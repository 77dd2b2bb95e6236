"""Partitioned topics in shared storage, with lasting offsets.

A topic is a table of messages. A key always lies in the same partition, offsets of a
partition run from 0 without a gap, and a batch that is written again after a stop gets the
offsets it had. For a message broker, the same records go out with one of two delivery presets.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators.ordered import positions
from vesta.sources.tables import cut_lineage, job_dir
from vesta.streaming import messages as M
from vesta.streaming.stateful import first_arrivals_stream, tasks_for

#: Broker options: a message may get lost but never repeated, or repeated but never lost.
AT_MOST_ONCE = {"kafka.acks": "0", "kafka.retries": "0", "kafka.enable.idempotence": "false"}
AT_LEAST_ONCE = {"kafka.acks": "all", "kafka.retries": "5"}

ENRICHED, ALERTS = "transacoes-enriched", "alertas-fraude"
MESSAGE = "kpartition int, koffset bigint, msg_key string, transaction_id string, msg_value string, _batch bigint"


def send_to_broker(records: DataFrame, servers: str, topic: str, delivery: dict[str, str]) -> None:
    """Send ``records(msg_key, msg_value)`` to a broker's topic; needs the session's connector."""
    (records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")).write.format("kafka")
     .options(**delivery).option("kafka.bootstrap.servers", servers).option("topic", topic).save())


class StoredTopic:
    """A topic of ``partitions`` partitions under ``root``; one job writes, any number read."""

    def __init__(self, spark: SparkSession, root: str, name: str, partitions: int):
        self.spark, self.name, self.partitions = spark, name, partitions
        self.messages = os.path.join(root, name, "messages")
        self.ends = os.path.join(root, name, "ends")

    def _stored(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def append(self, records: DataFrame, order: list[str], batch: int) -> None:
        """Append ``records(msg_key, transaction_id, msg_value)`` in ``order``, a total one.

        A batch written again replaces itself. The small table of partition ends saves reading
        the topic to find the next offset.
        """
        ends = (self._stored(self.ends, "kpartition int, next bigint, _batch bigint")
                .where(F.col("_batch") < batch).groupBy("kpartition").agg(F.max("next").alias("next")))
        home = F.pmod(F.crc32(F.coalesce("msg_key", F.lit("")).cast("binary")), F.lit(self.partitions)).cast("int")
        placed = positions(records.withColumn("kpartition", home), order, ["kpartition"], "place")
        offset = (F.coalesce("next", F.lit(0)) + F.col("place")).cast("bigint")
        # One row per partition: sent to the tasks, so that a partition's messages stay spread.
        new = placed.join(F.broadcast(ends), "kpartition", "left").select(
            "kpartition", offset.alias("koffset"), "msg_key", "transaction_id", "msg_value")
        new.write.mode("overwrite").parquet(f"{self.messages}/_batch={batch}")
        written = self.spark.read.parquet(f"{self.messages}/_batch={batch}")
        (written.groupBy("kpartition").agg((F.max("koffset") + 1).alias("next")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.ends}/_batch={batch}"))

    def read(self, offsets: dict[int, int] | None = None) -> DataFrame:
        """Messages from the given offset of each partition on; all where none is given."""
        rows = self._stored(self.messages, MESSAGE)
        for partition, offset in (offsets or {}).items():
            rows = rows.where((F.col("kpartition") != partition) | (F.col("koffset") >= offset))
        return rows.select(F.lit(self.name).alias("topic"), "kpartition", "koffset", "msg_key",
                           "transaction_id", "msg_value")


class TopicPublisher:
    """Publishes new transactions and their fraud alerts, each keyed by user."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.enriched = StoredTopic(spark, root, ENRICHED, partitions=3)
        self.alerts = StoredTopic(spark, root, ALERTS, partitions=1)

    def publish(self, unique: DataFrame, batch: int) -> None:
        place = ["from_partition", "from_offset"]
        rows = cut_lineage(M.enrich(unique, keep_coordinates=True).withColumnsRenamed(
            {"kpartition": place[0], "koffset": place[1]}))
        events = rows.drop(*place)
        alerts = M.fraud_alerts(events)
        for topic, kept, columns in ((self.enriched, rows, events.columns),
                                     (self.alerts, alerts.join(rows.select("transaction_id", *place), "transaction_id"),
                                      alerts.columns)):
            topic.append(kept.select(F.col("user_id").alias("msg_key"), "transaction_id",
                                     F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("msg_value"), *place), place, batch)

    def run(self, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Publish all available input, then stop; returns both topics."""
        stream = M.read_topic(self.spark, tables_dir, stream=True, max_files_per_trigger=max_files_per_trigger)
        with tasks_for(self.spark, M.read_topic(self.spark, tables_dir).count()):
            (first_arrivals_stream(M.decode(stream)).writeStream.outputMode("update").foreachBatch(self.publish)
             .trigger(availableNow=True).option("checkpointLocation", os.path.join(self.root, "_checkpoint"))
             .start().awaitTermination())
        return self.enriched.read().unionByName(self.alerts.read())


def run_topic_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return TopicPublisher(spark, job_dir(spark, "topic_publish", fresh=True)).run(base_dir)
