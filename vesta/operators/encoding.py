"""Category encoders and numeric preparation with explicit fit / transform steps.

Each ``fit_*`` computes its statistics with Spark aggregates (only the small
fitted mapping reaches the driver or is joined back), so encoders can be fitted
on training rows and applied to any rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def indicator_name(column: str, value: str) -> str:
    return f"{column}_{re.sub('-', '_', value.lower())}"


def one_hot(df: DataFrame, column: str, categories: Sequence[str],
            drop_first: bool = False) -> list:
    """Indicator columns (int) for ``categories`` in code-point order; an unknown
    value or NULL gives 0 everywhere. ``drop_first`` drops the first category."""
    cats = sorted(categories)
    if drop_first:
        cats = cats[1:]
    return [F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0))
            .alias(indicator_name(column, v)) for v in cats]


def category_stats(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Per (column, non-NULL category): code-point label, count, share, target mean."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"`{target}` AS _t", f"stack({len(columns)}, {stack}) AS (column, category)")
    g = (long.filter(F.col("category").isNotNull())
             .groupBy("column", "category")
             .agg(F.count("*").alias("contagem"), F.avg(F.col("_t").cast("double")).alias("media_alvo")))
    # Windows over the fitted table: one row per (column, category).
    w = Window.partitionBy("column")
    return g.select(
        "column", "category",
        (F.dense_rank().over(w.orderBy("category")) - 1).cast("int").alias("label"),
        "contagem", (F.col("contagem") / F.sum("contagem").over(w)).alias("frequencia"),
        "media_alvo")


@dataclass
class NumericPrep:
    """Fitted median imputation, missing flags and standardisation."""
    columns: list[str]
    medians: dict[str, float]
    flagged: list[str]
    means: dict[str, float]
    stds: dict[str, float]

    def feature_columns(self) -> list:
        out = []
        for c in self.columns:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            out.append(((x - F.lit(self.means[c])) / F.lit(self.stds[c])).alias(c))
        for c in self.flagged:
            f = F.col(c).isNull().cast("double")
            k = f"{c}_missing"
            out.append(((f - F.lit(self.means[k])) / F.lit(self.stds[k])).alias(k))
        return out

    def names(self) -> list[str]:
        return list(self.columns) + [f"{c}_missing" for c in self.flagged]


def _middle_values(df: DataFrame, values: list, bounds: list, sizes: list) -> dict[int, float]:
    """Exact median per position in ``values``. ``bounds`` enclose it; ``sizes`` are the values
    below them and in all. Only the distinct values within the bounds are put in order."""
    within = [F.when(v.between(*b), F.struct(F.lit(i).alias("i"), v.alias("v")))
              for i, (v, b) in enumerate(zip(values, bounds)) if b]
    if not within:
        return {}
    below, n = (F.array(*[F.lit(s[k]) for s in sizes])[F.col("i")] for k in (0, 1))
    upto = F.sum("c").over(Window.partitionBy("i").orderBy("v")) + below
    low, high = F.floor((n - 1) / 2), F.ceil((n - 1) / 2)
    middle = df.select(F.inline(F.array_compact(F.array(*within)))).groupBy("i", "v").agg(F.count("*").alias("c")) \
        .withColumn("upto", upto).filter((F.col("upto") > low) & (F.col("upto") - F.col("c") <= high)) \
        .groupBy("i").agg(F.min("v").alias("a"), F.max("v").alias("b"))
    return {r.i: r.a + 0.5 * (r.b - r.a) for r in middle.collect()}  # one row per column


def fit_numeric_prep(df: DataFrame, columns: Sequence[str]) -> NumericPrep:
    """Fit medians (mean of the two middle values for an even count), the columns
    that need a missing flag, and the mean / population deviation of every imputed
    column and flag. Three aggregates; only the fitted numbers are collected.

    The first finds bounds that enclose each median with 1% of the values on either side."""
    cols = list(columns)
    values = [F.nullif(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols]
    bounds = df.agg(*[F.percentile_approx(v, [0.49, 0.51], 10_000) for v in values]).head()
    aggs = [F.count("*").alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(values[i]).alias(f"s{i}"),
                 F.count_if(values[i] < F.lit(bounds[i][0] if bounds[i] else None)).alias(f"b{i}")]
        aggs += [F.count_if(x.isNull()).alias(f"z{i}"), F.avg(x).alias(f"a{i}"),
                 F.var_pop(x).alias(f"v{i}"), (F.min(x) == F.max(x)).alias(f"c{i}")]
    row = df.agg(*aggs).head()
    n = row["_n"]
    middle = _middle_values(df, values, bounds, [(row[f"b{i}"], row[f"s{i}"]) for i in range(len(cols))])
    medians = {cols[i]: m for i, m in middle.items()}
    means, stds, flagged = {}, {}, []
    for i, c in enumerate(cols):
        z, m = row[f"z{i}"], medians.get(c, 0.0)
        own = m if row[f"a{i}"] is None else row[f"a{i}"]
        share = z / n if n else 0.0
        mean = own + share * (m - own)
        # Imputed rows all hold the median; a constant column keeps the divisor 1.
        var = (1 - share) * ((row[f"v{i}"] or 0.0) + share * (m - own) ** 2)
        means[c], stds[c] = mean, 1.0 if row[f"c{i}"] else (var ** 0.5) or 1.0
        if z:
            flagged.append(c)
            p = z / n
            means[f"{c}_missing"], stds[f"{c}_missing"] = p, ((p * (1 - p)) ** 0.5) or 1.0
    return NumericPrep(cols, medians, flagged, means, stds)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-NULL value per column (lowest value on ties), one aggregate."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in columns]).head()
    return {c: row[c] for c in columns}


def impute_mode(df: DataFrame, modes: dict) -> DataFrame:
    """Fill NULL categories with the fitted training modes."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items()})
