"""Tables that change together.

A release names the folder of every table. Tables are written to folders of their own first;
the release is one small file written last. Until it is there, readers see the release before,
so a job that stops in between leaves all of its tables as they were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE = "version bigint, tables map<string, string>"


class ReleasedTables:
    """The tables under ``root``, written by one job at a time and read by any number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _newest(self) -> tuple[int, dict[str, str]]:
        try:
            known = self.spark.read.schema(RELEASE).json(os.path.join(self.root, "_releases"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        row = known.orderBy(F.desc("version")).first()
        return (row["version"], dict(row["tables"])) if row else (0, {})

    def read(self) -> dict[str, DataFrame]:
        """The tables of the newest release by name; empty before the first one."""
        return {name: self.spark.read.parquet(os.path.join(self.root, folder))
                for name, folder in self._newest()[1].items()}

    def write(self, name: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write a table that no reader sees yet; returns its folder for :meth:`release`."""
        folder = os.path.join(name, uuid.uuid4().hex)
        table.write.partitionBy(*partition_by).parquet(os.path.join(self.root, folder))
        return folder

    def release(self, folders: dict[str, str]) -> None:
        """Make written tables visible, all at once. Tables not named stay as they are."""
        version, tables = self._newest()
        row = self.spark.createDataFrame([(version + 1, tables | folders)], RELEASE)
        row.coalesce(1).write.mode("append").json(os.path.join(self.root, "_releases"))

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write and release tables together, and read back all of the new release."""
        self.release({name: self.write(name, table) for name, table in tables.items()})
        return self.read()
