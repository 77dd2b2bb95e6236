"""Customer and sale tables kept up to date by merging their change feeds month by month.

Each merge reads the state the last one wrote and writes its own beside it, so a stopped run
leaves the last complete state in place. States remember removed ids with the version that
removed them: an old change that arrives late or twice undoes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.numbers import utc_month
from vesta.plans import cdc, medallion
from vesta.sources.tables import job_dir, read_table


@dataclass(frozen=True)
class Feed:
    """A change feed with its monthly batches and the way its changes merge."""

    table: str
    key: str
    changes: DataFrame  # with the batch in column ``lote``
    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    live: Callable[[DataFrame], DataFrame]


def compare_states(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Ids inserted, updated and removed between two tables, and the rows of the second."""
    values = F.struct(*[c for c in after.columns if c != key])
    old = before.select(key, values.alias("_old"))
    new = after.select(key, values.alias("_new"))
    gone, came = F.col("_new").isNull(), F.col("_old").isNull()
    return old.join(new, key, "full").agg(
        F.count_if(came).alias("inseridos"),
        F.count_if(~came & ~gone & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("atualizados"),
        F.count_if(gone).alias("removidos"), F.count_if(~gone).alias("linhas"))


def _month_folder(month: Column | str) -> Column:
    """Name of a month's folder; never empty, as an empty name would be read back as null."""
    return F.concat(F.lit("m"), month)


def store_by_month(changes: DataFrame, path: str) -> DataFrame:
    """Write changes to a folder per month, so that a merge reads its own month only."""
    foldered = changes.withColumn("_folder", _month_folder("lote"))
    foldered.write.partitionBy("_folder").parquet(path)
    return changes.sparkSession.read.schema(foldered.schema).parquet(path)


def merge_by_month(feed: Feed, out_dir: str) -> list[tuple]:
    """Merge a feed's months in order; one report row per month with a readable change."""
    spark, state, report = feed.changes.sparkSession, None, []
    changes = store_by_month(feed.changes, os.path.join(out_dir, feed.table, "changes", uuid.uuid4().hex))
    months = sorted(r.lote for r in changes.select("lote").distinct().collect())
    for turn, month in enumerate(months):
        # Two folders take turns: the state being read is never the one being replaced.
        path = os.path.join(out_dir, feed.table, f"state_{turn % 2}")
        batch = changes.filter(F.col("_folder") == _month_folder(F.lit(month))).drop("lote", "_folder")
        feed.merge(state, batch).write.mode("overwrite").parquet(path)
        merged = spark.read.parquet(path)
        before = merged.limit(0) if state is None else state
        counts = compare_states(feed.live(before), feed.live(merged), feed.key).head()
        report.append((feed.table, month, *counts))
        state = merged
    return report


def change_merge_job(customer_cdc: DataFrame, sale_change_log: DataFrame,
                     out_dir: str) -> DataFrame:
    """Build both tables from their feeds and report every batch."""
    spark = customer_cdc.sparkSession
    customers = Feed(
        "clientes", "id_cliente",
        customer_cdc.filter("data.id_cliente IS NOT NULL")
        .withColumn("lote", F.substring("commit_timestamp", 1, 7)),
        lambda state, batch: cdc.merge_customer_changes(
            cdc.empty_customer_state(spark) if state is None else state, batch),
        cdc.live_customers)
    sales = Feed(
        "vendas", "id_venda",
        medallion.readable_changes(sale_change_log)
        .withColumn("lote", utc_month(sale_change_log, "ingested_at")),
        medallion.merge_sale_changes, medallion.live_sales)
    return spark.createDataFrame(
        merge_by_month(customers, out_dir) + merge_by_month(sales, out_dir),
        "tabela string, lote string, inseridos bigint, atualizados bigint, removidos bigint, "
        "linhas bigint")


def run_change_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge both feeds from their first month on, in a folder of this run's own."""
    return change_merge_job(read_table(spark, base_dir, "customer_cdc"),
                            read_table(spark, base_dir, "sale_change_log"),
                            job_dir(spark, "change_merge", fresh=True))
