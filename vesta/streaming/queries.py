"""Topic queries read from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesta.sources.tables import job_dir
from vesta.streaming import messages as M
from vesta.streaming import windows as W
from vesta.streaming.job import running_totals_stream


def _unique(spark, base_dir):
    return M.first_arrivals(M.decode(M.read_topic(spark, base_dir)))


def _enriched(spark, base_dir, coords=False):
    return M.enrich(_unique(spark, base_dir), keep_coordinates=coords)


def write_decoded(spark: SparkSession, base_dir: str, out_dir: str, **options) -> DataFrame:
    """Decode the messages that arrived since the last run; returns all decoded so far."""
    stream = M.decode(M.read_topic(spark, base_dir, stream=True, **options))
    (stream.writeStream.outputMode("append").format("parquet").trigger(availableNow=True)
     .option("checkpointLocation", f"{out_dir}/_checkpoint").start(f"{out_dir}/decoded").awaitTermination())
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/decoded")


def run_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_decoded(spark, base_dir, job_dir(spark, "stream_decode", fresh=True))


def run_stream_running_totals(spark, base_dir):
    return running_totals_stream(spark, base_dir, job_dir(spark, "running_totals", fresh=True))


def run_partition_lag(spark, base_dir):
    return M.partition_lag(M.read_topic(spark, base_dir))


def run_stream_dedup(spark, base_dir):
    return _unique(spark, base_dir)


def run_stream_dedup_report(spark, base_dir):
    return M.dedup_report(M.decode(M.read_topic(spark, base_dir)))


def run_idempotency_keys(spark, base_dir):
    return M.idempotency_keys(M.decode(M.read_topic(spark, base_dir)))


def run_dead_letter_routing(spark, base_dir):
    return M.dead_letter_routing(M.read_topic(spark, base_dir))


def run_stream_enrich(spark, base_dir):
    return _enriched(spark, base_dir)


def run_fraud_alert_fanout(spark, base_dir):
    return M.fraud_alerts(_enriched(spark, base_dir))


def run_alert_summary(spark, base_dir):
    return M.alert_summary(M.fraud_alerts(_enriched(spark, base_dir)))


def run_tumbling_window_metrics(spark, base_dir):
    return W.tumbling_metrics(_enriched(spark, base_dir))


def run_trailing_window_metrics(spark, base_dir):
    return W.trailing_metrics(_enriched(spark, base_dir, coords=True))


def run_velocity_alerts(spark, base_dir):
    return W.velocity_alerts(_enriched(spark, base_dir, coords=True))


def run_event_vs_processing_time(spark, base_dir):
    return W.event_vs_processing(_enriched(spark, base_dir))


def run_lateness_classification(spark, base_dir):
    return W.classify_lateness(_unique(spark, base_dir))


def run_watermarked_window_totals(spark, base_dir):
    u = _unique(spark, base_dir)
    return W.watermarked_totals(W.classify_lateness(u), u)


def run_lateness_status_totals(spark, base_dir):
    return W.lateness_totals(W.classify_lateness(_unique(spark, base_dir)))


def write_closed_windows(spark: SparkSession, base_dir: str, out_dir: str, **options) -> DataFrame:
    """Write the windows that have closed since the last run; returns all written so far."""
    stream = M.decode(M.read_topic(spark, base_dir, stream=True, **options))
    (W.closed_windows(stream).writeStream.outputMode("append").format("parquet").trigger(availableNow=True)
     .option("checkpointLocation", f"{out_dir}/_checkpoint").start(f"{out_dir}/windows").awaitTermination())
    return spark.read.parquet(f"{out_dir}/windows")


def run_closed_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_closed_windows(spark, base_dir, job_dir(spark, "closed_windows", fresh=True))
