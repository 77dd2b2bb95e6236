"""Keeping one row per key.

``latest_per_key`` is written as a grouped ``max`` of a struct rather than a
``row_number`` window: the aggregate combines partially on the map side, so a key
that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically, NULL lowest. Rows tying on the whole
    order tuple are resolved by comparing the kept values, so the result does not
    depend on partitioning.
    """
    keep = [c for c in (keep or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(keep)])
    out = df.groupBy(*keys).agg(F.max(ordering).alias("_row"))
    return out.select(*keys, *[F.col("_row")[f"_v{i}"].alias(c) for i, c in enumerate(keep)])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keep = [c for c in (keep or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(keep)])
    out = df.groupBy(*keys).agg(F.min(ordering).alias("_row"))
    return out.select(*keys, *[F.col("_row")[f"_v{i}"].alias(c) for i, c in enumerate(keep)])
