"""Binary-classifier evaluation over a (label, score) table.

Everything is computed from counts per distinct score: rows are first reduced
to (group, score) -> (positives, negatives) with map-side combining, then
cumulative counts in descending score order come from range-partitioned running
sums. No step sorts all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.operators.ordered import running_aggregates
from vesta.operators.stats import exact_quantiles


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_metrics(df: DataFrame, label: str = "y", score: str = "p",
                      threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp at ``score >= threshold`` plus accuracy, precision, recall, F1.

    A zero denominator gives 0.
    """
    pos = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    c = df.agg(F.count_if(~y & ~pos).alias("tn"), F.count_if(~y & pos).alias("fp"),
               F.count_if(y & ~pos).alias("fn"), F.count_if(y & pos).alias("tp"))
    return _with_rates(c.withColumn("threshold", F.lit(float(threshold))))


def _with_rates(c: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    return c.select(
        "threshold", "tn", "fp", "fn", "tp",
        _safe_div(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_counts(df: DataFrame, label: str = "y", score: str = "p",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score, with cumulative counts of rows
    scoring at least as high (``cum_pos``, ``cum_neg``) and group totals."""
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_aggregates(counts, ["s"], {"cum_pos": ("sum", F.col("pos")),
                                             "cum_neg": ("sum", F.col("neg"))},
                             group_cols, descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if group_cols:
        named = totals.withColumnsRenamed({g: f"_t_{g}" for g in group_cols})
        same = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in group_cols]
        return cum.join(named, same, "left").drop(*[f"_t_{g}" for g in group_cols])
    return cum.join(F.broadcast(totals.withColumn("_k", F.lit(1))),
                    F.lit(1) == F.col("_k"), "inner").drop("_k")


def ranking_metrics(df: DataFrame, label: str = "y", score: str = "p",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC-AUC (ties count one half; NULL when a class is absent), average precision
    (no interpolation) and Brier score, per group."""
    group_cols = list(group_cols)
    sc = score_counts(df, label, score, group_cols)
    auc_term = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") * 0.5)
    ap_term = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = sc.groupBy(*group_cols).agg(
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    res = agg.select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N")))
         .alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("average_precision"))
    brier = df.groupBy(*group_cols).agg(
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))
    if group_cols:
        return res.join(brier, group_cols, "left")
    return res.join(F.broadcast(brier.withColumn("_k", F.lit(1))),
                    F.lit(1) == F.col("_k")).drop("_k")


def roc_curve(df: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """One point per distinct score s: fpr and tpr of the rule score >= s."""
    sc = score_counts(df, label, score)
    return sc.select(F.col("s").alias("threshold"),
                     F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
                     F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"))


def pr_curve(df: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    sc = score_counts(df, label, score)
    return sc.select(F.col("s").alias("threshold"),
                     (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                     F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"))


def class_report(df: DataFrame, label: str = "y", score: str = "p",
                 threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    c = confusion_metrics(df, label, score, threshold)
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * tp, 2 * tp + fp + fn)
    f0 = _safe_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    wide = c.select(p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
                    n.alias("n"))
    w0, w1 = "s0 / n", "s1 / n"
    return wide.selectExpr(
        "stack(4, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, "
        f"'weighted avg', coalesce(p0 * {w0} + p1 * {w1}, 0D), "
        f"coalesce(r0 * {w0} + r1 * {w1}, 0D), coalesce(f0 * {w0} + f1 * {w1}, 0D), n) "
        "AS (label, precision, recall, f1, support)")


def threshold_sweep(df: DataFrame, label: str = "y", score: str = "p", low: int = 2,
                    high: int = 80, fn_cost: float = 10000.0,
                    fp_cost: float = 500.0) -> DataFrame:
    """Confusion metrics and cost at thresholds k / 100 for k = low..high.

    Each row is bucketed once by how many grid thresholds it reaches; the
    confusion counts of every threshold then come from the bucket table, which
    has at most (high - low + 2) rows per label.
    """
    p = F.col(score)
    k = F.floor(p * 100).cast("int")
    k = (F.when(p >= (k + 1) / F.lit(100.0), k + 1)
          .when(p < k / F.lit(100.0), k - 1).otherwise(k))
    bucket = F.greatest(F.least(k, F.lit(high)), F.lit(low - 1))
    buckets = df.groupBy(bucket.alias("b")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    spark = df.sparkSession
    grid = spark.range(low, high + 1).select(F.col("id").cast("int").alias("k"))
    # Both sides are bounded by the grid size (at most 79 x 81 pairs).
    j = F.broadcast(grid.withColumn("_c", F.lit(1))).join(
        buckets.withColumn("_c", F.lit(1)), "_c", "left").drop("_c")
    reached = F.col("b") >= F.col("k")
    c = j.groupBy("k").agg(
        F.coalesce(F.sum(F.when(reached, F.col("pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(reached, F.col("neg"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(~reached, F.col("pos"))), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when(~reached, F.col("neg"))), F.lit(0)).alias("tn"))
    c = c.withColumn("threshold", F.col("k") / F.lit(100.0))
    r = _with_rates(c.select("threshold", *[F.col(x).cast("bigint").alias(x)
                                             for x in ["tn", "fp", "fn", "tp"]]))
    return r.select("threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
                    "accuracy",
                    (F.col("fn") * F.lit(fn_cost) + F.col("fp") * F.lit(fp_cost)).alias("cost"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The lowest-cost threshold, the lowest threshold on ties."""
    best = sweep.agg(F.min_by(F.struct("threshold", "cost", "precision", "recall"),
                              F.struct("cost", "threshold")).alias("b"))
    return best.select("b.threshold", "b.cost", "b.precision", "b.recall")


def calibration_bins(df: DataFrame, label: str = "y", score: str = "p",
                     n_bins: int = 8) -> DataFrame:
    """Quantile bins of the score (right-closed) with mean score and observed rate.

    Edges are the exact k / n quantiles; a row's bin is the number of inner edges
    strictly below its score. Empty bins are omitted.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = exact_quantiles(df, score, probs).agg(
        F.sort_array(F.collect_list("value")).alias("edges"))  # n_bins - 1 values
    j = df.withColumn("_c", F.lit(1)).join(F.broadcast(edges.withColumn("_c", F.lit(1))),
                                           "_c").drop("_c")
    b = F.size(F.filter(F.col("edges"), lambda e: e < F.col(score))).cast("int")
    return j.groupBy(b.alias("bin")).agg(
        F.count("*").alias("rows"), F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("fraction_positive"))
