"""The sale change stream lands in many small files; this job stores it by month in few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.numbers import utc_month
from vesta.sources.layout import MEGABYTE, compact
from vesta.sources.releases import ReleasedTables
from vesta.sources.tables import job_dir, read_table


def compact_change_log(store: ReleasedTables, log: DataFrame, target_bytes: int = 128 * MEGABYTE) -> DataFrame:
    """Store the log by month of landing; per month its files before and after."""
    month = utc_month(log, "ingested_at")
    before = log.groupBy(month.alias("mes")).agg(
        F.count_distinct("source_file").alias("arquivos_origem"), F.count("*").alias("linhas"))
    after = compact(store, "sale_change_log", log, month, "mes", target_bytes)
    return before.join(after, "mes").select(
        "mes", "arquivos_origem", "linhas", F.col("files").alias("arquivos"),
        F.col("smallest").alias("menor_bytes"), F.col("largest").alias("maior_bytes"))


def run_lake_compaction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = ReleasedTables(spark, job_dir(spark, "lake_compaction", fresh=True))
    return compact_change_log(store, read_table(spark, base_dir, "sale_change_log"))
