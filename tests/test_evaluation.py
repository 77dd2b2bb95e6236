import random

from vesta.operators import evaluation as ev


def _df(spark, rows):
    return spark.createDataFrame(rows, "y int, p double")


def test_ranking_metrics_on_small_case(spark):
    r = ev.ranking_metrics(_df(spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])).head()
    assert abs(r.roc_auc - 0.75) < 1e-12
    assert abs(r.average_precision - 0.8333333333) < 1e-9
    assert abs(r.brier - 0.158125) < 1e-12


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    s = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def _brute_ap(rows):
    P = sum(y for y, _ in rows)
    ap, prev = 0.0, 0.0
    for s in sorted({p for _, p in rows}, reverse=True):
        sel = [y for y, p in rows if p >= s]
        rec = sum(sel) / P
        ap += (rec - prev) * (sum(sel) / len(sel))
        prev = rec
    return ap


def test_ranking_metrics_match_brute_force_with_ties(spark):
    random.seed(5)
    rows = [(random.random() < 0.3 and 1 or 0, round(random.random(), 1)) for _ in range(300)]
    r = ev.ranking_metrics(_df(spark, rows)).head()
    assert abs(r.roc_auc - _brute_auc(rows)) < 1e-12
    assert abs(r.average_precision - _brute_ap(rows)) < 1e-12


def test_curves_match_direct_counts(spark):
    random.seed(7)
    rows = [(int(random.random() < 0.3), round(random.random(), 1)) for _ in range(200)]
    positives = sum(y for y, _ in rows)
    roc = {r.threshold: (r.fpr, r.tpr) for r in ev.roc_curve(_df(spark, rows)).collect()}
    pr = {r.threshold: (r.precision, r.recall) for r in ev.pr_curve(_df(spark, rows)).collect()}
    assert set(roc) == set(pr) == {p for _, p in rows}
    for s in roc:
        taken = [y for y, p in rows if p >= s]
        hits = sum(taken)
        assert roc[s] == ((len(taken) - hits) / (len(rows) - positives), hits / positives)
        assert pr[s] == (hits / len(taken), hits / positives)
    assert {r.tpr for r in ev.roc_curve(_df(spark, [(0, 0.2), (0, 0.3)])).collect()} == {None}


def test_auc_is_null_with_one_class(spark):
    assert ev.ranking_metrics(_df(spark, [(0, 0.2), (0, 0.3)])).head().roc_auc is None


def test_confusion_and_class_report(spark):
    rows = [(0, 0.1)] * 103 + [(0, 0.9)] * 27 + [(1, 0.2)] * 79 + [(1, 0.7)] * 291
    c = ev.confusion_metrics(_df(spark, rows), threshold=0.5).head()
    assert (c.tn, c.fp, c.fn, c.tp) == (103, 27, 79, 291)
    assert round(c.accuracy, 4) == 0.788 and round(c.precision, 4) == 0.9151
    assert round(c.recall, 4) == 0.7865 and round(c.f1, 4) == 0.8459
    rep = {r.label: r for r in ev.class_report(_df(spark, rows)).collect()}
    assert rep["1"].support == 370 and rep["macro avg"].support == 500
    assert abs(rep["macro avg"].f1 - (rep["0"].f1 + rep["1"].f1) / 2) < 1e-12


def test_threshold_sweep_matches_direct_counts(spark):
    random.seed(9)
    rows = [(int(random.random() < 0.2), round(random.random() * 0.9, 2)) for _ in range(400)]
    df = _df(spark, rows)
    sweep = {round(r.threshold, 2): r for r in ev.threshold_sweep(df).collect()}
    assert len(sweep) == 79
    for k in (2, 29, 57, 80):
        t = k / 100
        fp = sum(1 for y, p in rows if y == 0 and p >= t)
        fn = sum(1 for y, p in rows if y == 1 and p < t)
        assert (sweep[t].fp, sweep[t].fn) == (fp, fn)
        assert sweep[t].cost == 10000 * fn + 500 * fp
    best = ev.best_threshold(ev.threshold_sweep(df)).head()
    assert best.cost == min(r.cost for r in sweep.values())


def test_calibration_bins_are_right_closed_on_quantile_edges(spark):
    import numpy as np

    random.seed(2)
    rows = [(int(random.random() < 0.3), round(random.random(), 2)) for _ in range(200)]
    got = {r.bin: r.rows for r in ev.calibration_bins(_df(spark, rows)).collect()}
    ps = [p for _, p in rows]
    edges = [float(np.quantile(ps, k / 8)) for k in range(1, 8)]
    want = {}
    for p in ps:
        b = sum(1 for e in edges if e < p)
        want[b] = want.get(b, 0) + 1
    assert got == want
