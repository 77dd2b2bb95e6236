"""Physical-plan properties: pruning, partition filters, no Python in batch transforms."""

import os

import pytest
from pyspark.sql import functions as F

from vesta.plans import api, lake, medallion
from vesta.streaming import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(lake.run_monthly_category_revenue(spark, small))
    scan = [line for line in plan.splitlines() if "vendas_raw" in line and "ReadSchema" in line]
    assert scan and "forma_pagamento" not in scan[0] and "valor_total" in scan[0]


@pytest.mark.parametrize("fn", [
    lake.run_customer_360, lake.run_purchase_sequence, lake.run_exact_amount_quantiles,
    api.run_user_engagement, medallion.run_silver_sales,
    queries.run_velocity_alerts, queries.run_lateness_classification,
    queries.run_stream_dedup])
def test_batch_transforms_stay_in_the_jvm(spark, small, fn):
    plan = _plan(fn(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_are_pushed_to_parquet(spark, small):
    df = spark.read.parquet(os.path.join(small, "txn_landing.parquet")).filter(
        F.col("status") == "APROVADO")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,APROVADO)]" in _plan(df)
