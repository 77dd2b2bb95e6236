from statistics import median

from pyspark.sql import functions as F

from vesta.operators.encoding import fit_numeric_prep


def test_medians_are_exact_and_take_few_jobs(spark):
    rows = spark.range(5000).select(
        F.pmod(F.xxhash64("id"), F.lit(100_003)).alias("wide"), (F.col("id") % 3).alias("tied"),
        F.when(F.col("id") % 7 > 0, F.rand(1)).alias("gaps"), F.when(F.col("id") < 2, F.col("id")).alias("pair"),
        F.lit(None).cast("double").alias("empty")).persist()
    known = [[v for v in column if v is not None] for column in zip(*rows.collect())]
    spark.sparkContext.setJobGroup("medians", "medians")
    found = fit_numeric_prep(rows, rows.columns).medians
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("medians")) <= 8
    assert found == {c: median(v) for c, v in zip(rows.columns, known) if v}
