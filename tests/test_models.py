import os
from vesta.plans import credit


def test_split_sizes_and_folds_are_balanced(spark, small):
    apps = spark.read.parquet(os.path.join(small, "credit_applications.parquet"))
    split = credit.stratified_split(apps)
    sizes = {(r.default_90d, r.split): r["count"] for r in split.groupBy("default_90d", "split").count().collect()}
    for y in (0, 1):
        n = sizes.get((y, "train"), 0) + sizes.get((y, "test"), 0)
        assert sizes.get((y, "test"), 0) == int(n * 0.25 + 0.5)
    again = credit.stratified_split(apps.repartition(7))
    assert sorted(split.collect()) == sorted(again.collect())
    folds = credit.stratified_folds(apps).groupBy("default_90d", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in folds if r.default_90d == y]
        assert max(counts) - min(counts) <= 1
