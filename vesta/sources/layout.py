"""Rewriting tables of many small files as few even-sized ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.sources.releases import ReleasedTables

MEGABYTE = 1 << 20


def file_sizes(table: DataFrame, by: str) -> DataFrame:
    """``(by, files, total, smallest, largest)`` of a stored table partitioned by ``by``."""
    files = table.select(by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return (files.distinct().groupBy(by).agg(
        F.count("*").alias("files"), F.sum("size").alias("total"), F.min("size").alias("smallest"),
        F.max("size").alias("largest")))


def compact(store: ReleasedTables, name: str, rows: DataFrame, by: Column, into: str,
            target_bytes: int = 128 * MEGABYTE) -> DataFrame:
    """Store ``rows`` anew, partitioned by the column ``into``, in files near ``target_bytes``.

    A first copy tells how many bytes each partition takes; the second deals its rows in turn to
    as many files as that needs. No file is larger than one and a half times the target, and
    where there are several none is smaller than half of it; a partition that misses this, as
    larger files pack rows better, is dealt again by its new size. The table is released when
    complete, so readers keep the old files until then. Its partitions are counted in the
    driver. Returns the sizes.
    """
    spark = store.spark
    table = rows.withColumn(into, by)
    folder = store.write(name, table, (into,))
    for _ in range(4):
        stored = spark.read.schema(table.schema).parquet(os.path.join(store.root, folder))
        sizes = file_sizes(stored, into).collect()
        if all(s.largest <= 1.5 * target_bytes and (s.files == 1 or s.smallest >= 0.5 * target_bytes) for s in sizes):
            break
        plan, first = [], 0
        for s in sizes:
            files = max(1, math.ceil(s.total / (1.2 * target_bytes)))
            plan.append((s[into], files, first))
            first += files
        files = spark.createDataFrame(plan, f"_part {table.schema[into].dataType.simpleString()}, _files int, _first int")
        place = (F.col("_first") + F.pmod(F.monotonically_increasing_id(), F.col("_files"))).cast("int")
        dealt = (stored.join(F.broadcast(files), F.col(into).eqNullSafe(F.col("_part")))
                 .withColumn("_file", place).repartitionById(first, "_file"))
        folder = store.write(name, dealt.select(table.columns), (into,))
    store.release({name: folder})
    return file_sizes(store.read()[name], into)
