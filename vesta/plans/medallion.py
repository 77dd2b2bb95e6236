"""Sale change stream through bronze, silver and gold.

Change records carry typed attribute images (``S`` text, ``N`` number as text,
``NULL``, ``L`` list of ``M`` maps). Bronze unwraps the tags and emits one row
per sale item; a current-state table applies inserts, modifications and
removals by sale id; silver refines items; gold aggregates by category and by
state and customer segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.money import MONEY, money_avg, money_sum
from vesta.functions.numbers import iso_date, slash_date
from vesta.operators.dedup import latest_per_key
from vesta.plans.cdc import customer_cdc_latest
from vesta.sources.tables import read_table

_TXT = "struct<S: string, N: string, `NULL`: boolean>"
_ITEM = (f"struct<M: struct<produto: {_TXT}, categoria: {_TXT}, quantidade: {_TXT}, "
         f"preco_unitario: {_TXT}>>")
_IMAGE = (f"struct<id_venda: {_TXT}, data_venda: {_TXT}, estado: {_TXT}, id_cliente: {_TXT}, "
          f"cupom: {_TXT}, origem: {_TXT}, status_bruto: {_TXT}, "
          f"itens: struct<L: array<{_ITEM}>>>")
EVENT_SCHEMA = (
    "eventID string, eventName string, eventSource string, "
    "dynamodb struct<ApproximateCreationDateTime: double, "
    "Keys: struct<pk: struct<S: string>>, SequenceNumber: string, "
    f"NewImage: {_IMAGE}, OldImage: {_IMAGE}>")

SALE_FIELDS = ["data_venda", "estado", "cupom", "origem", "status_bruto"]


def parse_events(log: DataFrame) -> DataFrame:
    """Parse each raw record with the declared schema; unparseable records drop out."""
    e = log.select(F.from_json("raw_event", EVENT_SCHEMA).alias("e"))
    return e.filter(F.col("e.eventID").isNotNull() | F.col("e.dynamodb").isNotNull()).select(
        F.col("e.eventID").alias("event_id"), F.col("e.eventName").alias("event_name"),
        F.timestamp_seconds(F.col("e.dynamodb.ApproximateCreationDateTime")).alias("approx_created"),
        F.col("e.dynamodb.SequenceNumber").alias("sequence_number"),
        F.col("e.dynamodb.Keys.pk.S").alias("pk"),
        F.col("e.dynamodb.NewImage").alias("img"))


def _s(field: str):
    return F.col(f"img.{field}.S")


def sale_events_bronze(log: DataFrame) -> DataFrame:
    """One typed row per item of every sale image (INSERT or MODIFY)."""
    ev = parse_events(log).filter(F.col("img").isNotNull())
    items = ev.select("*", F.explode(F.col("img.itens.L")).alias("it"))
    return items.select(
        "event_id", "event_name", "approx_created", "sequence_number",
        F.col("img.id_venda.N").try_cast("bigint").alias("id_venda"),
        _s("data_venda").alias("data_venda"), _s("estado").alias("estado"),
        F.col("img.id_cliente.N").try_cast("bigint").alias("id_cliente"),
        _s("cupom").alias("cupom"), _s("origem").alias("origem"),
        _s("status_bruto").alias("status_bruto"),
        F.col("it.M.produto.S").alias("produto"), F.col("it.M.categoria.S").alias("categoria"),
        F.col("it.M.quantidade.N").try_cast("int").alias("quantidade"),
        F.col("it.M.preco_unitario.N").try_cast("double").alias("preco_unitario"))


def _seq(c):
    return F.col(c).try_cast("decimal(38,0)")


def _sale_id(pk):
    return F.regexp_extract(pk, r"^VENDA#(\d+)$", 1).try_cast("bigint")


def readable_changes(log: DataFrame) -> DataFrame:
    """The raw records that parse and name a sale."""
    pk = F.from_json("raw_event", EVENT_SCHEMA)["dynamodb"]["Keys"]["pk"]["S"]
    return log.filter(_sale_id(pk).isNotNull())


def latest_sale_changes(log: DataFrame) -> DataFrame:
    """Newest record per sale id by (creation time, sequence number)."""
    ev = parse_events(log).withColumn("id_venda", _sale_id("pk"))
    ev = ev.filter(F.col("id_venda").isNotNull()).withColumn("_seq", _seq("sequence_number"))
    return latest_per_key(ev, ["id_venda"], ["approx_created", "_seq"],
                          keep=["event_name", "img", "approx_created", "_seq"])


def _state_rows(latest: DataFrame) -> DataFrame:
    items = F.coalesce(F.col("img.itens.L"), F.array())
    gross = F.aggregate(
        items, F.lit(0).cast(MONEY),
        lambda acc, x: (acc + F.coalesce(
            (x["M"]["quantidade"]["N"].try_cast("int").cast(MONEY)
             * x["M"]["preco_unitario"]["N"].try_cast("double").cast(MONEY)).cast(MONEY),
            F.lit(0).cast(MONEY))).cast(MONEY))
    return latest.select(
        "id_venda", *[_s(f).alias(f) for f in ["data_venda", "estado"]],
        F.col("img.id_cliente.N").try_cast("bigint").alias("id_cliente"),
        *[_s(f).alias(f) for f in ["cupom", "origem", "status_bruto"]],
        F.size(items).cast("int").alias("n_itens"),
        F.round(gross, 2).cast("double").alias("valor_bruto"),
        "event_name", "approx_created", "_seq")


def sales_current_state(log: DataFrame) -> DataFrame:
    """Current sale table: newest record per sale; a REMOVE leaves no row."""
    return live_sales(_state_rows(latest_sale_changes(log)))


def merge_sale_changes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one batch of change records into the kept sale state.

    The state holds each sale's newest record with its version (approx_created, _seq),
    removals included, so late or repeated records never bring a removed sale back.
    ``live_sales`` reads the sales from it. Without a current state the batch founds one.
    """
    new = _state_rows(latest_sale_changes(batch))
    if current is None:
        return new
    both = current.withColumn("_src", F.lit(0)).unionByName(
        new.withColumn("_src", F.lit(1)))
    cols = [c for c in new.columns if c != "id_venda"]
    return latest_per_key(both, ["id_venda"], ["approx_created", "_seq", "_src"], keep=cols)


def live_sales(state: DataFrame) -> DataFrame:
    """Sales whose newest record is not a removal."""
    return state.filter(F.col("event_name") != "REMOVE").drop("event_name", "approx_created", "_seq")


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Refined sale items, one row per (sale, product, customer, date)."""
    total = F.col("quantidade") * F.col("preco_unitario")
    refined = bronze.select(
        "id_venda", iso_date("data_venda").alias("dt_venda"), "produto", "categoria",
        "quantidade", F.coalesce("preco_unitario", F.lit(0.0)).alias("preco_unitario"),
        F.coalesce("estado", F.lit("NAO_INFORMADO")).alias("estado_final"), "id_cliente",
        F.coalesce("cupom", F.lit("SEM_CUPOM")).alias("cupom"),
        F.regexp_replace("origem", "-", "_").alias("origem_padronizada"),
        F.trim(F.regexp_replace("status_bruto", "-", " ")).alias("status_tratado"),
        total.alias("valor_total"), F.lit("Loja Online").alias("canal"),
        F.when(total >= 3000, "Alta").when(total >= 1000, "Media").otherwise("Baixa")
         .alias("faixa_valor"),
        "approx_created", _seq("sequence_number").alias("_seq"))
    refined = refined.filter(F.col("produto").isNotNull() & F.col("id_cliente").isNotNull())
    keys = ["id_venda", "produto", "id_cliente", "dt_venda"]
    keep = [c for c in refined.columns if c not in keys]
    one = latest_per_key(refined, keys, ["approx_created", "_seq", "quantidade",
                                         "preco_unitario"], keep=keep)
    return one.select("id_venda", "dt_venda", "produto", "categoria", "quantidade",
                      "preco_unitario", "estado_final", "id_cliente", "cupom",
                      "origem_padronizada", "status_tratado", "valor_total", "canal",
                      "faixa_valor")


def silver_customers(latest_customers: DataFrame) -> DataFrame:
    return latest_customers.select("id_cliente", "nome_cliente", "email", "cidade", "estado",
                                   "segmento", slash_date("data_cadastro").alias("data_cadastro"))


def _with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return sales.join(customers.select("id_cliente", "segmento"), "id_cliente", "left")


def gold_category_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return _with_customers(sales, customers).groupBy("categoria").agg(
        F.count("*").alias("qtd_vendas"), money_sum("valor_total").alias("receita_total"),
        money_avg("valor_total").alias("ticket_medio"),
        F.count_distinct("id_cliente").alias("clientes_distintos"))


def gold_state_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return _with_customers(sales, customers).groupBy("estado_final", "segmento").agg(
        money_sum("valor_total").alias("receita_total"), F.count("*").alias("qtd_vendas"))


def medallion_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Bronze -> silver -> gold, each table replaced; returns rows per written table.

    Inputs are checked before anything is written; each layer is read back from
    storage to build the next.
    """
    log = read_table(spark, base_dir, "sale_change_log")
    cdc = read_table(spark, base_dir, "customer_cdc")
    counts = []

    def save(df: DataFrame, layer: str, name: str, stamp: bool = False) -> DataFrame:
        path = f"{out_dir}/{layer}/{name}"
        if stamp:
            df = df.withColumn("_processed_at", F.current_timestamp())
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        counts.append((layer, name, back.count()))
        return back.drop("_processed_at", "_loaded_at", "_source")

    bronze = save(sale_events_bronze(log).withColumn("_loaded_at", F.current_timestamp())
                  .withColumn("_source", F.lit("sale_change_log")), "bronze", "vendas")
    bronze_c = save(customer_cdc_latest(cdc), "bronze", "clientes")
    sales = save(silver_sales(bronze), "silver", "vendas", stamp=True)
    customers = save(silver_customers(bronze_c), "silver", "clientes", stamp=True)
    save(gold_category_summary(sales, customers), "gold", "categoria")
    save(gold_state_segment(sales, customers), "gold", "estado_segmento")
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def run_sale_events_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return sale_events_bronze(read_table(spark, base_dir, "sale_change_log"))


def run_sales_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_current_state(read_table(spark, base_dir, "sale_change_log"))


def run_silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_sales(run_sale_events_bronze(spark, base_dir))


def run_silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_customers(customer_cdc_latest(read_table(spark, base_dir, "customer_cdc")))


def run_gold_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_category_summary(run_silver_sales(spark, base_dir),
                                 run_silver_customers(spark, base_dir))


def run_gold_state_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_state_segment(run_silver_sales(spark, base_dir),
                              run_silver_customers(spark, base_dir))


# Reference SQL (DuckDB) for the current-state table, using DuckDB's JSON functions.
SALES_CURRENT_STATE_SQL = r"""
WITH e AS (SELECT CAST(raw_event AS JSON) AS j FROM sale_change_log WHERE json_valid(raw_event)),
r AS (
  SELECT TRY_CAST(regexp_extract(json_extract_string(j, '$.dynamodb.Keys.pk.S'),
                                 '^VENDA#(\d+)$', 1) AS BIGINT) AS id,
         json_extract_string(j, '$.eventName') AS ev,
         TRY_CAST(json_extract(j, '$.dynamodb.ApproximateCreationDateTime') AS DOUBLE) AS t,
         TRY_CAST(json_extract_string(j, '$.dynamodb.SequenceNumber') AS DECIMAL(38,0)) AS sq,
         json_extract(j, '$.dynamodb.NewImage') AS img
  FROM e),
l AS (SELECT id, arg_max(struct_pack(ev := ev, img := img), struct_pack(t := t, sq := sq)) AS x
      FROM r WHERE id IS NOT NULL GROUP BY id),
items AS (
  SELECT id, unnest(CAST(json_extract(x.img, '$.itens.L') AS JSON[])) AS it FROM l)
SELECT l.id AS id_venda,
       json_extract_string(x.img, '$.data_venda.S') AS data_venda,
       json_extract_string(x.img, '$.estado.S') AS estado,
       TRY_CAST(json_extract_string(x.img, '$.id_cliente.N') AS BIGINT) AS id_cliente,
       json_extract_string(x.img, '$.cupom.S') AS cupom,
       json_extract_string(x.img, '$.origem.S') AS origem,
       json_extract_string(x.img, '$.status_bruto.S') AS status_bruto,
       coalesce(json_array_length(x.img, '$.itens.L'), 0)::INT AS n_itens,
       coalesce((SELECT round(sum(coalesce(
                   CAST(TRY_CAST(json_extract_string(it, '$.M.quantidade.N') AS INT) AS DECIMAL(28,6))
                 * CAST(TRY_CAST(json_extract_string(it, '$.M.preco_unitario.N') AS DOUBLE)
                        AS DECIMAL(28,6)), 0)), 2)
                 FROM items WHERE items.id = l.id), 0)::DOUBLE AS valor_bruto
FROM l WHERE x.ev <> 'REMOVE'
"""
