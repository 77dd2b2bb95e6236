"""Promoting one load date of an entity from one layer to the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators.dedup import latest_per_key
from vesta.operators.nested import audit_columns, strip_audit
from vesta.operators.quality import Rule, enforce_gate
from vesta.sources.files import overwrite_one_partition


def promote_layer(spark: SparkSession, source_path: str, target_path: str, run_date: str,
                  keys: list[str], order: list[str],
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  rules: list[Rule] | None = None, partition_col: str = "load_date",
                  entity: str = "entity", job: str = "promote",
                  environment: str = "prod") -> DataFrame:
    """Read the day's partition, transform (identity if none), keep the latest row per
    key, stamp audit columns, gate on the rules (aborting before the write on a
    critical failure) and replace the day's partition in the target."""
    day = spark.read.parquet(f"{source_path}/{partition_col}={run_date}")
    df = strip_audit(day)
    if transform is not None:
        df = df.transform(transform)
    if keys:
        df = latest_per_key(df, keys, [F.col(o) for o in order])
    enforce_gate(df, rules or [], entity)
    stamped = audit_columns(df, source_path, entity, job, environment)
    overwrite_one_partition(stamped, target_path, partition_col, run_date)
    return spark.read.parquet(f"{target_path}/{partition_col}={run_date}")
