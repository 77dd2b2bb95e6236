import random

import numpy as np
from pyspark.sql import functions as F

from vesta.operators.ordered import positions, running_aggregates
from vesta.operators.stats import exact_quantiles


def test_positions_match_sorted_order_within_groups(spark):
    random.seed(3)
    rows = [(random.choice("abc"), random.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r.g, r.id): r._pos for r in positions(df, ["v", "id"], ["g"], n_ranges=7).collect()}
    for g in "abc":
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        for pos, (_, i) in enumerate(ordered):
            assert got[(g, i)] == pos


def test_running_sum_includes_ties_and_max_is_running(spark):
    rows = [(1, 5.0), (2, 1.0), (2, 2.0), (3, 4.0), (5, 10.0)]
    df = spark.createDataFrame(rows, "k int, x double")
    out = running_aggregates(df, ["k"], {"s": ("sum", F.col("x")), "m": ("max", F.col("x"))},
                             n_ranges=3).collect()
    by_k = {}
    for r in out:
        by_k.setdefault(r.k, set()).add((r.s, r.m))
    assert by_k == {1: {(5.0, 5.0)}, 2: {(8.0, 5.0)}, 3: {(12.0, 5.0)}, 5: {(22.0, 10.0)}}


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in rng.integers(0, 50, 301)] + [None, None]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        xs = [v for i, v in enumerate(vals) if v is not None and i % 3 == g]
        for p in probs:
            assert abs(got[(g, p)] - float(np.quantile(xs, p))) < 1e-9


def test_exact_quantiles_of_even_count_average_the_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).head().value == 2.5


def test_positions_on_stored_rows_with_extra_columns(spark, scratch):
    """Totals and rows must share their ranges also when each branch reads other columns."""
    import os

    from pyspark.sql import functions as F

    from vesta.operators.ordered import positions

    path = os.path.join(scratch, "ranged_rows")
    (spark.range(200_000).select("id", F.xxhash64("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("extra"),
                                 F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g")).write.parquet(path))
    got = positions(spark.read.parquet(path), ["k"], ["g"], n_ranges=16)
    per_group = got.groupBy("g").agg(F.count_distinct("_pos").alias("kinds"), F.min("_pos").alias("low"),
                                     F.max("_pos").alias("high"), F.count("*").alias("n")).collect()
    assert len(per_group) == 3
    assert all((r.kinds, r.low, r.high) == (r.n, 0, r.n - 1) for r in per_group)
