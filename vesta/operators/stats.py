"""Distributed descriptive statistics: exact and approximate quantiles, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.operators.ordered import running_aggregates


def long_format(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = (),
                name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (id_cols..., column, value) rows, values as double."""
    exprs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.selectExpr(*[f"`{c}`" for c in id_cols],
                         f"stack({len(columns)}, {exprs}) AS ({name}, {value})")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of the non-NULL ``value`` per group.

    With the n values sorted, h = p x (n - 1) and the result is
    x[floor(h)] + (h - floor(h)) x (x[ceil(h)] - x[floor(h)]).

    Values are first counted per distinct value (combined map-side), their
    cumulative counts come from range-partitioned running sums, and only the
    distinct values holding the wanted positions are kept. Returns
    (group_cols..., p, value).
    """
    group_cols = list(group_cols)
    vals = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = vals.groupBy(*group_cols, F.col(value).alias("_v")).agg(F.count("*").alias("_c"))
    cum = running_aggregates(counts, ["_v"], {"_cum": ("sum", F.col("_c"))}, group_cols)
    cum = cum.withColumn("_lo", F.col("_cum") - F.col("_c"))
    totals = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (totals.select(*group_cols, "_n", F.explode(probs_arr).alias("p"))
                     .withColumn("_h", F.col("p") * (F.col("_n") - 1))
                     .withColumn("_f", F.floor("_h"))
                     .withColumn("_k", F.ceil("_h"))
                     .withColumn("_frac", F.col("_h") - F.col("_f")))
    # One row per (group, p); targets has groups x probs rows, so it is broadcast.
    t = F.broadcast(targets.alias("t"))

    def value_at(pos: str, out: str) -> DataFrame:
        cond = [F.col(f"t.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group_cols]
        cond += [F.col(f"t.{pos}") >= F.col("c._lo"), F.col(f"t.{pos}") < F.col("c._cum")]
        return (cum.alias("c").join(t, cond, "inner")
                   .select(*[F.col(f"t.{g}").alias(g) for g in group_cols],
                           F.col("t.p").alias("p"), F.col("c._v").alias(out)))

    lo = value_at("_f", "_xf")
    hi = value_at("_k", "_xk")
    keys = [*group_cols, "p"]
    frac = targets.select(*group_cols, "p", "_frac")
    out = (frac.join(lo, keys, "left").join(hi, keys, "left")
               .select(*group_cols, "p",
                       (F.col("_xf") + F.col("_frac") * (F.col("_xk") - F.col("_xf")))
                       .alias("value")))
    return out


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (relative rank error 1/accuracy) as (p, value) rows."""
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = df.filter(F.col(value).isNotNull()).agg(arr.alias("_q"))
    return agg.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "p"),
                      "_q").select("p", F.col("_q")[F.col("_i")].alias("value"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, NULL count and distinct count with NULL as a value.

    All counts come from one aggregate over the table.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.struct(F.col(f"`{c}`"))).alias(f"d{i}"))
    row = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"'{c}', '{types[c]}', n{i}, d{i}" for i, c in enumerate(cols))
    return row.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column, data_type, nulls, distinct_values)")
