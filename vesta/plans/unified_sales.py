"""Online and store sales in one table, and what each customer bought through either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.money import money_sum
from vesta.functions.numbers import iso_date
from vesta.functions.text import trim_spaces
from vesta.operators.nested import union_by_name
from vesta.plans.lake import refined_sales
from vesta.plans.medallion import sales_current_state
from vesta.sources.tables import job_dir, read_table


def unified_sales(online: DataFrame, store: DataFrame) -> DataFrame:
    """Completed sales of both, with ``canal``; columns that one lacks are null there.

    Exact repeats of a store row count once. An id that occurs in both names two sales.
    """
    shop = store.where("status_venda = 'Concluída'").distinct()
    web = online.where(F.lower(trim_spaces("status_bruto")) == "ok").withColumn("data_venda", iso_date("data_venda"))
    return union_by_name(web.withColumnRenamed("valor_bruto", "valor_total").withColumn("canal", F.lit("online")),
                         shop.withColumn("canal", F.lit("loja")))


def purchases_by_channel(sales: DataFrame) -> DataFrame:
    """Per known customer: sales and revenue of each channel, and the last purchase."""
    def of(channel: str, value: str):
        return F.when(F.col("canal") == channel, F.col(value))

    return sales.where("id_cliente IS NOT NULL").groupBy("id_cliente").agg(
        F.count_distinct(of("online", "id_venda")).alias("vendas_online"),
        F.coalesce(money_sum(of("online", "valor_total")), F.lit(0.0)).alias("receita_online"),
        F.count_distinct(of("loja", "id_venda")).alias("vendas_loja"),
        F.coalesce(money_sum(of("loja", "valor_total")), F.lit(0.0)).alias("receita_loja"),
        F.max("data_venda").alias("ultima_compra"))


def run_unified_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = job_dir(spark, "unified_sales")
    unified_sales(sales_current_state(read_table(spark, base_dir, "sale_change_log")),
                  refined_sales(read_table(spark, base_dir, "vendas_raw"))).write.mode("overwrite").parquet(path)
    return purchases_by_channel(spark.read.parquet(path))
