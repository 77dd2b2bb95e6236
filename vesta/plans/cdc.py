"""Customer change capture: reduce I/U/D row images to current customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesta.operators.dedup import latest_per_key
from vesta.sources.tables import job_dir, read_table

CUSTOMER_FIELDS = ["nome_cliente", "email", "cidade", "estado", "segmento", "data_cadastro"]


def _flatten(cdc: DataFrame) -> DataFrame:
    return cdc.select(
        F.col("data.id_cliente").cast("bigint").alias("id_cliente"),
        *[F.col(f"data.{f}").alias(f) for f in CUSTOMER_FIELDS],
        F.col("Op").alias("op"), "commit_timestamp")


def customer_cdc_latest(cdc: DataFrame) -> DataFrame:
    """Newest inserted or updated image per customer; deletes are ignored, so a
    deleted customer keeps its last image (the bronze customer table)."""
    rows = _flatten(cdc).filter(F.col("op").isin("I", "U") & F.col("id_cliente").isNotNull())
    return latest_per_key(rows, ["id_cliente"], ["commit_timestamp"],
                          keep=CUSTOMER_FIELDS + ["op", "commit_timestamp"])


def _op_rank(op):
    return F.when(op == "D", 3).when(op == "U", 2).when(op == "I", 1).otherwise(0)


def latest_changes(cdc: DataFrame) -> DataFrame:
    """Newest change per id of any Op; on equal commit time D beats U beats I."""
    rows = _flatten(cdc).filter(F.col("id_cliente").isNotNull())
    return latest_per_key(rows, ["id_cliente"], ["commit_timestamp", _op_rank(F.col("op"))],
                          keep=CUSTOMER_FIELDS + ["op", "commit_timestamp"])


def merge_customer_changes(state: DataFrame, cdc_batch: DataFrame) -> DataFrame:
    """Apply one batch of changes to the kept customer state.

    The state holds the newest change of every customer, deletions included, so a change
    that arrives late or twice never brings a deleted customer back, and any split into
    batches gives the same table. ``live_customers`` reads the customers from it.
    """
    new = latest_changes(cdc_batch).withColumnRenamed("commit_timestamp", "last_change")
    return latest_per_key(state.unionByName(new), ["id_cliente"],
                          ["last_change", _op_rank(F.col("op"))],
                          keep=CUSTOMER_FIELDS + ["op", "last_change"])


def live_customers(state: DataFrame) -> DataFrame:
    """Customers whose newest change is not a deletion."""
    return state.filter("op <> 'D'").select("id_cliente", *CUSTOMER_FIELDS, "last_change")


def empty_customer_state(spark: SparkSession) -> DataFrame:
    fields = ", ".join(f"{f} string" for f in [*CUSTOMER_FIELDS, "op", "last_change"])
    return spark.createDataFrame([], f"id_cliente bigint, {fields}")


def customer_cdc_merge(cdc: DataFrame) -> DataFrame:
    """Current customer table after applying all changes to an empty state."""
    return live_customers(merge_customer_changes(empty_customer_state(cdc.sparkSession), cdc))


def customer_history(cdc: DataFrame) -> DataFrame:
    """One row per version of a customer with its validity period.

    One change counts per customer and commit time. A change whose data equal the open
    version's starts nothing new, and a deletion only closes the open version. The window
    sorts one customer's changes at a time, and spills when they are many.
    """
    rows = _flatten(cdc).filter(F.col("id_cliente").isNotNull())
    changes = latest_per_key(rows, ["id_cliente", "commit_timestamp"], [_op_rank(F.col("op"))],
                             keep=CUSTOMER_FIELDS + ["op"])
    in_time = Window.partitionBy("id_cliente").orderBy("commit_timestamp")
    data = F.when(F.col("op") != "D", F.struct(*CUSTOMER_FIELDS))  # null for a deletion
    turns = changes.withColumn("_data", data).withColumn("_before", F.lag("_data").over(in_time)) \
        .filter(~F.col("_data").eqNullSafe(F.col("_before")))
    versions = turns.withColumn("valid_to", F.lead("commit_timestamp").over(in_time))
    return versions.filter(F.col("op") != "D").select(
        "id_cliente", *CUSTOMER_FIELDS, F.col("commit_timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def write_bronze_customers(cdc: DataFrame, path: str) -> DataFrame:
    """Replace the bronze customer table with the newest image per customer."""
    latest_df = customer_cdc_latest(cdc)
    latest_df.write.mode("overwrite").parquet(path)
    return cdc.sparkSession.read.parquet(path)


def run_customer_cdc_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cdc_latest(read_table(spark, base_dir, "customer_cdc"))


def run_customer_cdc_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cdc_merge(read_table(spark, base_dir, "customer_cdc"))


def run_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer history table and return it."""
    path = job_dir(spark, "customer_history")
    customer_history(read_table(spark, base_dir, "customer_cdc")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
