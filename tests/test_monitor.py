import os

from pyspark.sql import functions as F

from vesta.sources.tables import read_table
from vesta.streaming import monitor, queries

QUERIES = {
    "running_totals": queries.run_stream_running_totals,
    "alert_summary": queries.run_alert_summary,
    "trailing_metrics": queries.run_trailing_window_metrics,
    "time_comparison": queries.run_event_vs_processing_time,
    "lateness": queries.run_lateness_classification,
    "window_totals": queries.run_watermarked_window_totals,
}


def _rows(df):
    return sorted(repr(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
                  for r in df.collect())


def test_sinks_equal_their_queries_after_a_stop_between_files(spark, small, scratch):
    folder, out = os.path.join(scratch, "topic"), os.path.join(scratch, "monitor")
    topic = os.path.join(folder, "txn_messages.parquet")
    messages = read_table(spark, small, "txn_messages").withColumn("part", F.col("koffset") % 3)
    messages.filter("part = 2").drop("part").coalesce(1).write.parquet(topic)
    monitor.monitor_job(spark, folder, out)
    messages.filter("part < 2").drop("part").repartition(2).write.mode("append").parquet(topic)
    report = monitor.monitor_job(spark, folder, out, max_files_per_trigger=1).collect()
    assert report == monitor.monitor_job(spark, folder, out).collect()  # nothing new to read
    assert [r.sink for r in report] == list(QUERIES)
    for row in report:
        sink = spark.read.parquet(os.path.join(out, row.sink))
        assert row.linhas == sink.count()
        assert _rows(sink) == _rows(QUERIES[row.sink](spark, small))
