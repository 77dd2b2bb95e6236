"""What a corrected card-sale file changed against the one it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesta.functions.money import money_sum
from vesta.sources.releases import ReleasedTables
from vesta.sources.tables import job_dir, read_table

FILE = ["anomesdia", "entrega"]


def delivery_changes(day_files: DataFrame) -> DataFrame:
    """Distinct rows of each file or the one before, with ``antes`` and ``depois``, their copies.

    Each row counts for its own delivery and, as what was there before, for the next one of its
    day. One grouped count pairs them off; no delivery is joined with another.
    """
    in_turn = Window.partitionBy("anomesdia").orderBy("entrega")
    turns = (day_files.select(*FILE).distinct()
             .withColumn("seguinte", F.lead("entrega").over(in_turn))
             .withColumn("anterior", F.lag("entrega").over(in_turn)))
    values = [c for c in day_files.columns if c not in FILE]
    sides = F.array(F.struct(F.when(F.col("anterior").isNotNull(), F.col("entrega")).alias("para"), F.lit(1).alias("novo")),
                    F.struct(F.col("seguinte").alias("para"), F.lit(0).alias("novo")))
    return (day_files.join(turns, FILE).select("anomesdia", *values, F.inline(sides)).where("para IS NOT NULL")
            .groupBy("anomesdia", F.col("para").alias("entrega"), *values)
            .agg(F.count_if(F.col("novo") == 0).alias("antes"), F.count_if(F.col("novo") == 1).alias("depois")))


def delivery_report(changes: DataFrame) -> DataFrame:
    """One row per replacing delivery: rows kept, added and withdrawn, and what they are worth."""
    added = F.greatest(F.col("depois") - F.col("antes"), F.lit(0))
    withdrawn = F.greatest(F.col("antes") - F.col("depois"), F.lit(0))
    ids = (changes.groupBy(*FILE, "transaction_id")
           .agg(F.sum(F.least("antes", "depois")).alias("mantidas"), F.sum(added).alias("adicionadas"),
                F.sum(withdrawn).alias("retiradas"),
                F.sum((F.col("depois") - F.col("antes")) * F.coalesce(F.col("valor_total").cast("decimal(28,6)"), F.lit(0)))
                .alias("delta")))
    both = F.col("transaction_id").isNotNull() & (F.col("adicionadas") > 0) & (F.col("retiradas") > 0)
    return ids.groupBy(*FILE).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("mantidas", "adicionadas", "retiradas")],
        F.count_if(both).alias("corrigidas"), money_sum("delta").alias("delta_valor"))


def run_txn_delivery_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the added and withdrawn rows for review, and report on every replacing delivery."""
    changes = delivery_changes(read_table(spark, base_dir, "txn_day_files"))
    store = ReleasedTables(spark, job_dir(spark, "txn_delivery_diff", fresh=True))
    tables = store.publish(comparadas=changes)
    changed = tables["comparadas"].where("antes <> depois")
    store.publish(alteradas=changed)
    return delivery_report(tables["comparadas"])
