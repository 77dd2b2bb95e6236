"""The topic's monitoring results as one restartable job.

New messages are landed as a stream: a repeated batch replaces its own folder, and the stream's
checkpoint remembers what was read. The results depend on late events and on the order of
arrival, so they are then built from all landed messages at once. How the input was split into
batches, or where a run stopped, changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.sources.tables import cut_lineage, job_dir
from vesta.streaming import messages as M
from vesta.streaming import windows as W

# Check total of each sink.
CONTROLS = {
    "running_totals": "sum(mensagens)",
    "alert_summary": "sum(alertas)",
    "trailing_metrics": "sum(n_eventos)",
    "time_comparison": "count_if(divergente)",
    "lateness": "count_if(estado = 'DROPPED')",
    "window_totals": "sum(eventos)",
}


def land_messages(spark: SparkSession, tables_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append all messages that arrived since the last run; return every landed one."""
    landed = os.path.join(out_dir, "messages")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/_batch={batch_id}")

    query = (M.read_topic(spark, tables_dir, stream=True,
                          max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(land)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(M.TOPIC_SCHEMA).option("recursiveFileLookup", True).parquet(landed)


def monitor_results(messages: DataFrame) -> dict[str, DataFrame]:
    """Every monitoring result over the given messages."""
    unique = cut_lineage(M.first_arrivals(M.decode(messages)))
    enriched = M.enrich(unique, keep_coordinates=True)
    lateness = cut_lineage(W.classify_lateness(unique))
    return {
        "running_totals": M.running_totals(messages),
        "alert_summary": M.alert_summary(M.fraud_alerts(enriched)),
        "trailing_metrics": W.trailing_metrics(enriched),
        "time_comparison": W.event_vs_processing(enriched),
        "lateness": lateness,
        "window_totals": W.watermarked_totals(lateness, unique),
    }


def monitor_job(spark: SparkSession, tables_dir: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Land what is new, replace the six sinks and report their rows and check totals."""
    messages = land_messages(spark, tables_dir, out_dir, max_files_per_trigger)
    report = []
    for sink, rows in monitor_results(messages).items():
        path = os.path.join(out_dir, sink)
        rows.write.mode("overwrite").parquet(path)
        counts = spark.read.parquet(path).agg(
            F.count("*"), F.coalesce(F.expr(CONTROLS[sink]), F.lit(0)).cast("bigint")).head()
        report.append((sink, *counts))
    return spark.createDataFrame(report, "sink string, linhas bigint, controle bigint")


def run_txn_monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitor_job(spark, base_dir, job_dir(spark, "txn_monitor", fresh=True))
