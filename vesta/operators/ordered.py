"""Order-dependent statistics without a single-task global window.

A window with no partition key (or one partitioned by a two-valued label) puts
every row into one task. These helpers instead range-partition the rows on the
ordering (``repartitionByRange`` samples the data to pick balanced ranges, and
equal keys always share a range), compute the statistic inside each range, and
add the totals of all earlier ranges. The ranged rows are checkpointed first: range
boundaries are sampled anew by every exchange, and the totals must belong to the very
ranges that the rows lie in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesta.sources.tables import cut_lineage


def _n_ranges(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _orders(order: Sequence[Column | str], descending: bool) -> list[Column]:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def running_aggregates(df: DataFrame, order: Sequence[Column | str],
                       measures: dict[str, tuple[str, Column]],
                       group_cols: Sequence[str] = (), descending: bool = False,
                       include_ties: bool = True, n_ranges: int | None = None) -> DataFrame:
    """Add inclusive running aggregates in ``order`` within ``group_cols``.

    ``measures`` maps an output name to (kind, column) with kind 'sum' or 'max'.
    With ``include_ties`` the running value at a row covers every row whose order
    key is <= its own (ties included, a RANGE frame); otherwise rows are counted one
    by one in order (a ROWS frame, ``order`` should then be a total order).
    """
    n = _n_ranges(df, n_ranges)
    group_cols = list(group_cols)
    ords = _orders(order, descending)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *ords)
                .withColumn("_range", F.spark_partition_id()))
    ranged = cut_lineage(ranged)
    w = Window.partitionBy(*group_cols, "_range").orderBy(*ords)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if include_ties
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for name, (kind, col) in measures.items():
        fn = F.sum if kind == "sum" else F.max
        local = local.withColumn(f"_local_{name}", fn(col).over(w))
    totals_aggs = []
    for name, (kind, col) in measures.items():
        fn = F.sum if kind == "sum" else F.max
        totals_aggs.append(fn(col).alias(f"_tot_{name}"))
    totals = ranged.groupBy(*group_cols, "_range").agg(*totals_aggs)
    wp = (Window.partitionBy(*group_cols).orderBy("_range")
          .rowsBetween(Window.unboundedPreceding, -1))
    keys = [*group_cols, "_range"]
    prefix = totals.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[(F.sum if kind == "sum" else F.max)(F.col(f"_tot_{name}")).over(wp).alias(f"_pre_{name}")
          for name, (kind, _) in measures.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = local.join(prefix, on=same, how="left")
    for name, (kind, _) in measures.items():
        loc, pre = F.col(f"_local_{name}"), F.col(f"_pre_{name}")
        if kind == "sum":
            val = loc + F.coalesce(pre, F.lit(0))
        else:
            val = F.greatest(loc, pre)
        joined = joined.withColumn(name, val)
    drop = ["_range"] + [f"_key{i}" for i in range(len(keys))] + [f"_local_{k}" for k in measures] + [f"_pre_{k}" for k in measures]
    return joined.drop(*drop)


def positions(df: DataFrame, order: Sequence[Column | str], group_cols: Sequence[str] = (),
              name: str = "_pos", descending: bool = False,
              n_ranges: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` within ``group_cols``.

    ``order`` should be a total order (add a unique tie-breaker) for the positions
    to be reproducible.
    """
    out = running_aggregates(df, order, {name: ("sum", F.lit(1))}, group_cols,
                             descending=descending, include_ties=False, n_ranges=n_ranges)
    return out.withColumn(name, F.col(name) - 1)
