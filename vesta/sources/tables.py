"""Locating the landed tables and the places jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.vesta.output.root"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<base_dir>/<name>.parquet``; fail naming it when missing."""
    path = os.path.join(base_dir, f"{name}.parquet")
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # AnalysisException: path does not exist
        raise FileNotFoundError(f"input table '{name}' is missing at {path}") from exc


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their layers.

    ``spark.vesta.output.root`` when set, else a ``vesta`` folder under the session's
    warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    wh = spark.conf.get("spark.sql.warehouse.dir")
    if wh.startswith("file:"):
        wh = wh[len("file:"):]
    return os.path.join(wh, "vesta")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder of one job's outputs; ``fresh`` gives a new, unused folder per call."""
    base = os.path.join(output_root(spark), job)
    return os.path.join(base, uuid.uuid4().hex) if fresh else base


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder under the output root
    is used and set on the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = os.path.join(output_root(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder, surviving executor loss."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
