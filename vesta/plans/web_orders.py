"""Web shop orders: validate, quarantine, deduplicate, standardise, KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators.dedup import latest_per_key
from vesta.sources.tables import read_table

DEFAULT_RUN_DATE = "2026-01-20"
COLUMNS = ["id_pedido", "data_pedido", "cliente_nome", "cliente_email", "categoria",
           "valor_total", "estado_entrega"]


def is_valid(run_date: str = DEFAULT_RUN_DATE):
    """Order rule: id and name present, positive amount, '@' in e-mail, not future-dated."""
    return F.coalesce(
        F.col("id_pedido").isNotNull() & F.col("cliente_nome").isNotNull()
        & (F.col("valor_total") > 0) & F.col("cliente_email").contains("@")
        & (F.col("data_pedido") <= F.lit(run_date)), F.lit(False))


def split_orders(orders: DataFrame, run_date: str = DEFAULT_RUN_DATE):
    flagged = orders.withColumn("_valid", is_valid(run_date))
    return (flagged.filter("_valid").drop("_valid"),
            flagged.filter(~F.col("_valid")).drop("_valid"))


def cleanse(valid: DataFrame) -> DataFrame:
    """One row per order id (copies are identical in practice), upper-case state."""
    one = latest_per_key(valid, ["id_pedido"], [F.struct(*COLUMNS[1:])], keep=COLUMNS[1:])
    return one.select(*COLUMNS[:-1], F.upper(F.trim("estado_entrega")).alias("estado_entrega"))


def web_orders_cleanse(orders: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    valid, _ = split_orders(orders, run_date)
    return cleanse(valid)


def order_kpis(silver: DataFrame) -> DataFrame:
    """Revenue per state (with mean and count) and per category, in one long table."""
    by_state = silver.groupBy("estado_entrega").agg(
        F.sum("valor_total").alias("total_vendas"), F.avg("valor_total").alias("ticket_medio"),
        F.count("*").alias("qtd_pedidos"))
    by_cat = silver.groupBy("categoria").agg(F.sum("valor_total").alias("total_vendas"))
    return (by_state.select(F.lit("estado").alias("dimensao"),
                            F.col("estado_entrega").alias("valor"), "total_vendas",
                            "ticket_medio", "qtd_pedidos")
            .unionByName(by_cat.select(F.lit("categoria").alias("dimensao"),
                                       F.col("categoria").alias("valor"), "total_vendas",
                                       F.lit(None).cast("double").alias("ticket_medio"),
                                       F.lit(None).cast("bigint").alias("qtd_pedidos"))))


def web_orders_etl_job(spark: SparkSession, orders: DataFrame, out_dir: str,
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Land bronze, quarantine invalid rows, write clean silver and gold KPIs."""
    orders.write.mode("overwrite").parquet(f"{out_dir}/bronze")
    bronze = spark.read.parquet(f"{out_dir}/bronze")
    valid, invalid = split_orders(bronze, run_date)
    invalid.write.mode("overwrite").parquet(f"{out_dir}/quarentena")
    cleanse(valid).write.mode("overwrite").parquet(f"{out_dir}/silver")
    silver = spark.read.parquet(f"{out_dir}/silver")
    kpis = order_kpis(silver)
    kpis.filter("dimensao = 'estado'").drop("dimensao").write.mode("overwrite") \
        .parquet(f"{out_dir}/gold_estado")
    kpis.filter("dimensao = 'categoria'").select("valor", "total_vendas").write \
        .mode("overwrite").parquet(f"{out_dir}/gold_categoria")
    counts = [("bronze", bronze.count()),
              ("quarentena", spark.read.parquet(f"{out_dir}/quarentena").count()),
              ("silver", silver.count())]
    return spark.createDataFrame(counts, "etapa string, linhas bigint")


def run_web_orders_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    return web_orders_cleanse(read_table(spark, base_dir, "web_orders"))


def run_web_order_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_kpis(web_orders_cleanse(read_table(spark, base_dir, "web_orders")))


# Reference SQL (DuckDB) for the KPI table.
WEB_ORDER_KPIS_SQL = """
WITH v AS (
  SELECT DISTINCT id_pedido, data_pedido, cliente_nome, cliente_email, categoria, valor_total,
         upper(trim(estado_entrega)) AS estado_entrega
  FROM web_orders
  WHERE id_pedido IS NOT NULL AND cliente_nome IS NOT NULL AND valor_total > 0
    AND contains(cliente_email, '@') AND data_pedido <= '2026-01-20')
SELECT 'estado' AS dimensao, estado_entrega AS valor, sum(valor_total) AS total_vendas,
       avg(valor_total) AS ticket_medio, count(*) AS qtd_pedidos FROM v GROUP BY estado_entrega
UNION ALL
SELECT 'categoria', categoria, sum(valor_total), NULL, NULL FROM v GROUP BY categoria
"""
