"""Surrogate keys that last: a row keeps its key over all later loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.sources.tables import cut_lineage

#: A generated row id holds the number of its partition above these bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """``df`` with consecutive numbers from ``after`` + 1 on, in no particular order.

    Every task numbers its own rows; only the row count of each task is brought together.
    """
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    task = F.shiftright("_row", _ROW_BITS)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(task.alias("_task")).count()
              .select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    number = F.lit(after) + F.col("_before") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return (rows.withColumn("_task", task).join(blocks, "_task")
            .withColumn(name, number.cast("bigint")).drop("_task", "_row", "_before"))


def assign_keys(rows: DataFrame, known: DataFrame | None, natural: Sequence[str], name: str) -> DataFrame:
    """Keys of all distinct ``natural`` keys in ``known`` and ``rows``: ``known`` ones stay.

    Returns the whole key table, which is the next load's ``known``; so no key is given twice,
    also when the row it belonged to has gone.
    """
    wanted = rows.select(*natural).distinct()
    if known is None:
        return number_rows(wanted, name)
    known = known.select(*natural, name)
    last = known.agg(F.max(name)).head()[0] or 0
    return known.unionByName(number_rows(wanted.join(known, list(natural), "left_anti"), name, last))
