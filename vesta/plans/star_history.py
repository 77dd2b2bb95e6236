"""Sales joined to the customer as known on the sale date.

The customer dimension holds every version with a lasting surrogate key. Facts refer to the
version in force, so a report on old sales doesn't change when a customer moves.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators.keys import assign_keys
from vesta.plans.cdc import customer_history
from vesta.plans.lake import refined_sales
from vesta.sources.releases import ReleasedTables
from vesta.sources.tables import job_dir, read_table

VERSION = ["id_cliente", "valid_from"]


def sales_by_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with the customer version in force when its day ended, if there was one."""
    day_end = F.date_format(F.date_add("data_venda", 1), "yyyy-MM-dd'T'00:00:00")
    in_force = ((F.col("s.id_cliente") == F.col("v.id_cliente")) & (F.col("v.valid_from") < F.col("s.day_end"))
                & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") >= F.col("s.day_end"))))
    return (sales.withColumn("day_end", day_end).alias("s").join(versions.alias("v"), in_force, "left")
            .select("s.id_venda", "s.id_cliente", "s.data_venda", "s.valor_total", "v.cliente_sk",
                    "v.valid_from", "v.segmento", "v.estado"))


def load_star_history(store: ReleasedTables, customer_cdc: DataFrame, sales: DataFrame) -> DataFrame:
    """Bring dimension and fact up to date, release both, and return the fact.

    Versions that ``store`` has seen before keep their keys, also when their period changed.
    """
    history = customer_history(customer_cdc)
    keys = store.write("chaves_cliente", assign_keys(history, store.read().get("chaves_cliente"), VERSION,
                                                     "cliente_sk"))
    stored_keys = store.spark.read.parquet(os.path.join(store.root, keys))
    versions = store.write("dim_cliente", history.join(stored_keys, VERSION))
    fact = sales_by_version(sales, store.spark.read.parquet(os.path.join(store.root, versions)))
    store.release({"chaves_cliente": keys, "dim_cliente": versions, "fato_vendas": store.write("fato_vendas", fact)})
    return store.read()["fato_vendas"]


def run_star_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the change capture and sales of ``base_dir``; reruns find their earlier keys."""
    own = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    store = ReleasedTables(spark, os.path.join(job_dir(spark, "star_history"), own))
    return load_star_history(store, read_table(spark, base_dir, "customer_cdc"),
                             refined_sales(read_table(spark, base_dir, "vendas_raw")))
