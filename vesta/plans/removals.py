"""Removal of customers and products from the stored warehouse tables.

A removed customer takes all sales along. A withdrawn product stays as long as a sale refers
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.numbers import lenient_integer
from vesta.functions.text import trim_spaces
from vesta.plans.cdc import customer_cdc_merge
from vesta.plans.lake import Lake
from vesta.sources.releases import ReleasedTables
from vesta.sources.tables import job_dir


def deleted_customers(customer_cdc: DataFrame) -> DataFrame:
    """Ids that change capture knows but that are no customers any more."""
    known = customer_cdc.select(F.col("data.id_cliente").cast("bigint").alias("id_cliente"))
    return (known.where("id_cliente IS NOT NULL").distinct()
            .join(customer_cdc_merge(customer_cdc), "id_cliente", "left_anti"))


def withdrawn_products(produtos_raw: DataFrame) -> DataFrame:
    """Ids of products with a row that is no longer active."""
    return (produtos_raw.where(F.upper(trim_spaces("ativo")) == "N")
            .select(lenient_integer("id_produto").alias("id_produto"))
            .where("id_produto IS NOT NULL").distinct())


def remove_from_warehouse(store: ReleasedTables, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Remove what ``customers(id_cliente)`` and ``products(id_produto)`` ask for; report each.

    The stored tables ``clientes``, ``vendas`` and ``produtos`` are released together, along
    with the report: ``tabela``, ``id``, ``removido`` and ``vendas``, which are the sales that went
    with a customer or that still refer to a product. Sales without a customer stay.
    """
    tables = store.read()

    def without(table: str, ids: DataFrame, key: str) -> DataFrame:
        return tables[table].join(ids, key, "left_anti").select(tables[table].columns)

    sales = tables["vendas"]
    left = without("vendas", customers, "id_cliente")

    def asked(ids: DataFrame, key: str, table: str, rows: DataFrame) -> DataFrame:
        found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("vendas"))
        return ids.join(found, key, "left").select(
            F.lit(table).alias("tabela"), F.col(key).alias("id"), F.coalesce("vendas", F.lit(0)).alias("vendas"))

    report = (asked(customers, "id_cliente", "clientes", sales)
              .unionByName(asked(products, "id_produto", "produtos", left))
              .select("tabela", "id", ((F.col("tabela") == "clientes") | (F.col("vendas") == 0)).alias("removido"),
                      F.col("vendas").cast("bigint").alias("vendas")))
    written = store.write("remocoes", report)
    gone = (store.spark.read.parquet(f"{store.root}/{written}").where("tabela = 'produtos' AND removido")
            .select(F.col("id").alias("id_produto")))
    store.release({"remocoes": written, "vendas": store.write("vendas", left),
                   "clientes": store.write("clientes", without("clientes", customers, "id_cliente")),
                   "produtos": store.write("produtos", without("produtos", gone, "id_produto"))})
    return store.read()["remocoes"]


def _stored_warehouse(lake: Lake, job: str) -> ReleasedTables:
    store = ReleasedTables(lake.spark, job_dir(lake.spark, job, fresh=True))
    store.publish(clientes=lake.customers(), vendas=lake.sales(), produtos=lake.products())
    return store


def run_warehouse_removal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the three tables, then remove deleted customers and withdrawn products."""
    lake = Lake(spark, base_dir)
    return remove_from_warehouse(_stored_warehouse(lake, "warehouse_removal"),
                                 deleted_customers(lake.raw("customer_cdc")),
                                 withdrawn_products(lake.raw("produtos_raw")))


def run_customer_erasure_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase deleted customers and their sales from the stored tables; products stay."""
    lake = Lake(spark, base_dir)
    deleted = deleted_customers(lake.raw("customer_cdc"))
    nothing = withdrawn_products(lake.raw("produtos_raw").limit(0))
    report = remove_from_warehouse(_stored_warehouse(lake, "customer_erasure"), deleted, nothing)
    return report.select(F.col("id").alias("id_cliente"), F.col("vendas").alias("vendas_removidas"))
