"""The sales lake: landed store-sale text -> refined tables -> curated marts.

Raw tables are all text. Refining reads numbers leniently (bad values become
NULL), drops sales without an id or with a missing or negative amount, and
standardises the dimensions. The curated layer is one wide sale table plus
aggregate marts of completed sales. A strictly typed warehouse variant (the star
schema) refuses to load when any value does not take its declared type.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesta.functions.money import as_money, money_avg, money_sum, pct
from vesta.functions.numbers import (iso_date, lenient_double, lenient_integer, slash_date,
                                     strict_reads)
from vesta.functions.text import join_labels, title_case, trim_spaces
from vesta.operators.dedup import latest_per_key
from vesta.operators.ordered import positions
from vesta.operators.stats import approx_quantiles, exact_quantiles
from vesta.plans.cdc import customer_cdc_latest, customer_cdc_merge
from vesta.sources.tables import job_dir, read_table

COMPLETED = "Concluída"  # the completed-sale status, exact text
LOG = logging.getLogger("vesta.lake")


class StagingError(ValueError):
    """Raised when staged text does not take its declared type."""


# ---------------------------------------------------------------- refined layer

def refined_sales(vendas_raw: DataFrame) -> DataFrame:
    """Lenient typing of landed sales; one row per kept input row (repeats stay)."""
    typed = vendas_raw.select(
        lenient_integer("id_venda").alias("id_venda"),
        lenient_integer("id_cliente").alias("id_cliente"),
        lenient_integer("id_produto").alias("id_produto"),
        iso_date("data_venda").alias("data_venda"),
        lenient_integer("quantidade", "int").alias("quantidade"),
        lenient_double("valor_total").alias("valor_total"),
        lenient_integer("id_loja").alias("id_loja"),
        lenient_integer("id_vendedor").alias("id_vendedor"),
        lenient_double("preco_unitario").alias("preco_unitario"),
        lenient_integer("desconto_percentual", "int").alias("desconto_percentual"),
        trim_spaces("forma_pagamento").alias("forma_pagamento"),
        trim_spaces("canal_venda").alias("canal_venda"),
        trim_spaces("status_venda").alias("status_venda"),
    )
    return typed.filter(F.col("id_venda").isNotNull() & (F.col("valor_total") >= 0))


def refined_customers(latest_customers: DataFrame) -> DataFrame:
    """Standardised current customers: title-case names and cities, lower e-mail,
    upper state, typed sign-up date."""
    return latest_customers.select(
        "id_cliente",
        title_case(trim_spaces("nome_cliente")).alias("nome_cliente"),
        F.lower(trim_spaces("email")).alias("email"),
        title_case(trim_spaces("cidade")).alias("cidade"),
        F.upper(trim_spaces("estado")).alias("estado"),
        trim_spaces("segmento").alias("segmento"),
        slash_date("data_cadastro").alias("data_cadastro"),
    )


def _one_per_id(df: DataFrame, key: str) -> DataFrame:
    # Dimension ids are unique as landed; after trimming and parsing two texts could
    # name one id, so keep one row per id to never multiply fact rows in a join.
    return latest_per_key(df, [key], [F.struct(*[c for c in df.columns if c != key])])


def refined_products(produtos_raw: DataFrame) -> DataFrame:
    df = produtos_raw.select(
        lenient_integer("id_produto").alias("id_produto"),
        trim_spaces("nome_produto").alias("nome_produto"),
        trim_spaces("categoria").alias("categoria"),
        trim_spaces("marca").alias("marca"),
        lenient_double("preco_lista").alias("preco_lista"),
        trim_spaces("ativo").alias("ativo"),
    ).filter(F.col("id_produto").isNotNull())
    return _one_per_id(df, "id_produto")


def refined_stores(lojas_raw: DataFrame) -> DataFrame:
    df = lojas_raw.select(
        lenient_integer("id_loja").alias("id_loja"),
        trim_spaces("nome_loja").alias("nome_loja"),
        title_case(trim_spaces("cidade")).alias("cidade"),
        F.upper(trim_spaces("estado")).alias("estado"),
        trim_spaces("tipo_loja").alias("tipo_loja"),
    ).filter(F.col("id_loja").isNotNull())
    return _one_per_id(df, "id_loja")


def refined_sellers(vendedores_raw: DataFrame) -> DataFrame:
    df = vendedores_raw.select(
        lenient_integer("id_vendedor").alias("id_vendedor"),
        title_case(trim_spaces("nome_vendedor")).alias("nome_vendedor"),
        lenient_integer("id_loja").alias("id_loja"),
        trim_spaces("equipe").alias("equipe"),
    ).filter(F.col("id_vendedor").isNotNull())
    return _one_per_id(df, "id_vendedor")


class Lake:
    """The refined tables of one lake load, read from a folder of landed tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def sales(self) -> DataFrame:
        return refined_sales(self.raw("vendas_raw"))

    def latest_customers(self) -> DataFrame:
        return customer_cdc_latest(self.raw("customer_cdc"))

    def customers(self) -> DataFrame:
        return refined_customers(self.latest_customers())

    def products(self) -> DataFrame:
        return refined_products(self.raw("produtos_raw"))

    def stores(self) -> DataFrame:
        return refined_stores(self.raw("lojas_raw"))

    def sellers(self) -> DataFrame:
        return refined_sellers(self.raw("vendedores_raw"))

    def enriched(self) -> DataFrame:
        return enriched_sales(self.sales(), self.customers(), self.products(),
                              self.stores(), self.sellers())


# ---------------------------------------------------------------- curated layer

def enriched_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
                   stores: DataFrame, sellers: DataFrame) -> DataFrame:
    """Wide sale table: calendar fields plus customer, product, store and seller
    attributes. Ids come from the dimension side, so an unmatched sale gets NULL
    there. Equi-joins only; the runtime picks broadcast or sort-merge by size and
    splits skewed keys adaptively."""
    s = sales.alias("s")
    c = customers.select(F.col("id_cliente").alias("c_id"), "nome_cliente", "segmento",
                         F.col("cidade").alias("cidade_cliente"),
                         F.col("estado").alias("estado_cliente"))
    p = products.select(F.col("id_produto").alias("p_id"), "nome_produto", "categoria", "marca")
    lj = stores.select(F.col("id_loja").alias("l_id"), "nome_loja",
                       F.col("cidade").alias("cidade_loja"), F.col("estado").alias("estado_loja"))
    v = sellers.select(F.col("id_vendedor").alias("v_id"), "nome_vendedor", "equipe")
    j = (s.join(c, F.col("s.id_cliente") == F.col("c_id"), "left")
          .join(p, F.col("s.id_produto") == F.col("p_id"), "left")
          .join(lj, F.col("s.id_loja") == F.col("l_id"), "left")
          .join(v, F.col("s.id_vendedor") == F.col("v_id"), "left"))
    return j.select(
        "s.id_venda", "s.data_venda",
        F.year("s.data_venda").alias("ano"), F.month("s.data_venda").alias("mes"),
        F.date_format("s.data_venda", "yyyy-MM").alias("ano_mes"),
        "s.quantidade", "s.preco_unitario", "s.desconto_percentual", "s.valor_total",
        "s.forma_pagamento", "s.canal_venda", "s.status_venda",
        F.col("c_id").alias("id_cliente"), "nome_cliente", "segmento", "cidade_cliente",
        "estado_cliente",
        F.col("p_id").alias("id_produto"), "nome_produto", "categoria", "marca",
        F.col("l_id").alias("id_loja"), "nome_loja", "cidade_loja", "estado_loja",
        F.col("v_id").alias("id_vendedor"), "nome_vendedor", "equipe",
    )


def completed(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("status_venda") == COMPLETED)


def monthly_category_revenue(enriched: DataFrame) -> DataFrame:
    """Completed sales per month and category: distinct sales, units, revenue, mean."""
    return completed(enriched).groupBy("ano_mes", "categoria").agg(
        F.count_distinct("id_venda").alias("total_vendas"),
        F.sum("quantidade").cast("bigint").alias("itens_vendidos"),
        money_sum("valor_total").alias("faturamento_total"),
        money_avg("valor_total").alias("ticket_medio"))


def customer_360(enriched: DataFrame) -> DataFrame:
    """Per customer, completed purchases: distinct sales, revenue, mean, last date."""
    keys = ["id_cliente", "nome_cliente", "segmento", "cidade_cliente", "estado_cliente"]
    return completed(enriched).groupBy(*keys).agg(
        F.count_distinct("id_venda").alias("quantidade_compras"),
        money_sum("valor_total").alias("faturamento_cliente"),
        money_avg("valor_total").alias("ticket_medio"),
        F.max("data_venda").alias("ultima_compra"))


def store_performance(enriched: DataFrame) -> DataFrame:
    keys = ["id_loja", "nome_loja", "cidade_loja", "estado_loja"]
    return completed(enriched).groupBy(*keys).agg(
        F.count_distinct("id_venda").alias("total_vendas"),
        money_sum("valor_total").alias("faturamento_total"),
        money_avg("valor_total").alias("ticket_medio"))


def channel_performance(enriched: DataFrame) -> DataFrame:
    return completed(enriched).groupBy("canal_venda").agg(
        F.count_distinct("id_venda").alias("total_vendas"),
        money_sum("valor_total").alias("faturamento"),
        money_avg("valor_total").alias("ticket_medio"))


def state_revenue(enriched: DataFrame) -> DataFrame:
    return completed(enriched).groupBy("estado_cliente").agg(
        F.count_distinct("id_cliente").alias("clientes"),
        money_sum("valor_total").alias("faturamento"))


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    # orderBy + limit plans as a partial top-k per partition; only k rows meet.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k products (name, category) with the highest completed revenue."""
    g = completed(enriched).groupBy("nome_produto", "categoria").agg(
        money_sum("valor_total").alias("faturamento"),
        F.count_distinct("id_venda").alias("total_vendas"),
        F.sum("quantidade").cast("bigint").alias("unidades"))
    order = [F.col("faturamento").desc_nulls_last(), F.col("nome_produto").asc_nulls_last(),
             F.col("categoria").asc_nulls_last()]
    return _ranked_top(g, order, k).select("rank", "nome_produto", "categoria", "faturamento",
                                          "total_vendas", "unidades")


def top_customers(c360: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("faturamento_cliente").desc_nulls_last(), F.col("id_cliente").asc_nulls_last(),
             F.col("nome_cliente").asc_nulls_last(), F.col("segmento").asc_nulls_last()]
    return _ranked_top(c360, order, k).select(
        "rank", "id_cliente", "nome_cliente", "segmento", "cidade_cliente", "estado_cliente",
        "quantidade_compras", "faturamento_cliente", "ticket_medio", "ultima_compra")


def status_share(enriched: DataFrame) -> DataFrame:
    """Rows per status and their percent of all rows (the cancellation rate)."""
    g = enriched.groupBy("status_venda").agg(F.count("*").alias("total_vendas"))
    # The window runs over the already aggregated statuses, a handful of rows.
    total = F.sum("total_vendas").over(Window.partitionBy())
    return g.select("status_venda", "total_vendas",
                    F.round((F.col("total_vendas") * 100).cast("decimal(38,6)") / total, 2)
                    .cast("double").alias("percentual"))


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame,
                 stores: DataFrame, sellers: DataFrame) -> DataFrame:
    """Refined sales with at least one missing reference, naming the missing ones."""
    def marker(dim: DataFrame, key: str, flag: str) -> DataFrame:
        return dim.select(F.col(key).alias(f"_{flag}")).distinct() \
                  .withColumn(flag, F.lit(True))

    j = sales
    for dim, key, fk, flag in [(customers, "id_cliente", "id_cliente", "_has_c"),
                               (products, "id_produto", "id_produto", "_has_p"),
                               (stores, "id_loja", "id_loja", "_has_l"),
                               (sellers, "id_vendedor", "id_vendedor", "_has_v")]:
        m = marker(dim, key, flag)
        j = j.join(m, F.col(fk) == F.col(f"_{flag}"), "left").drop(f"_{flag}")
    missing = join_labels([(F.col("_has_c").isNull(), "cliente"),
                           (F.col("_has_p").isNull(), "produto"),
                           (F.col("_has_l").isNull(), "loja"),
                           (F.col("_has_v").isNull(), "vendedor")])
    return (j.withColumn("missing", missing).filter(F.col("missing").isNotNull())
             .select("id_venda", "id_cliente", "id_produto", "id_loja", "id_vendedor", "missing"))


def purchase_sequence(sales: DataFrame) -> DataFrame:
    """Number each customer's purchases in time order, with previous and next amounts.

    Positions come from range-partitioned running counts, so one very active
    customer is split over many tasks. Each purchase then hands its amount to the positions
    before and after its own, and one grouping by position brings the three together.
    """
    rows = sales.filter(F.col("id_cliente").isNotNull()).select(
        "id_cliente", "id_venda", "data_venda", "valor_total")
    # NULL dates sort last; id and amount break ties so positions are reproducible.
    order = ["_nulldate", "data_venda", "id_venda", "valor_total"]
    ranked = positions(rows.withColumn("_nulldate", F.col("data_venda").isNull()),
                       order, ["id_cliente"], name="_p").drop("_nulldate")
    own, amount, none = F.struct("id_venda", "data_venda", "valor_total"), F.col("valor_total"), F.lit(None)
    handed = F.array(*[F.struct((F.col("_p") + at).cast("int").alias("compra_n"), row.alias("own"),
                                before.alias("valor_anterior"), after.alias("valor_seguinte"))
                       for at, row, before, after in [(1, own, none, none), (2, none, amount, none),
                                                      (0, none, none, amount)]])
    return (ranked.select("id_cliente", F.inline(handed)).groupBy("id_cliente", "compra_n")
            .agg(F.any_value("own", True).alias("own"), F.max("valor_anterior").alias("valor_anterior"),
                 F.max("valor_seguinte").alias("valor_seguinte"))
            .where("own IS NOT NULL")
            .select("id_cliente", "own.*", "compra_n", "valor_anterior", "valor_seguinte"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers and revenue per month of first purchase and months since then.

    Sales are first reduced to one row per customer and month, so the windows below see at
    most one row per calendar month of a customer, and one per month of a cohort.
    """
    month = (F.year("data_venda") * 12 + F.month("data_venda")).cast("int")
    done = sales.filter((F.col("status_venda") == COMPLETED) & F.col("id_cliente").isNotNull()
                        & F.col("data_venda").isNotNull())
    monthly = done.groupBy("id_cliente", month.alias("mes")).agg(
        F.min(F.date_format("data_venda", "yyyy-MM")).alias("ano_mes"),
        F.sum(as_money("valor_total")).alias("valor"))
    customer, cohort = Window.partitionBy("id_cliente"), Window.partitionBy("coorte")
    placed = monthly.select("id_cliente", "valor", F.min("ano_mes").over(customer).alias("coorte"),
                            (F.col("mes") - F.min("mes").over(customer)).alias("mes_n"))
    grouped = placed.groupBy("coorte", "mes_n").agg(
        F.count("*").alias("clientes"), F.round(F.sum("valor"), 2).cast("double").alias("faturamento"))
    # Every customer of a cohort bought in its month 0, which makes that the largest count.
    sized = grouped.withColumn("tamanho", F.max("clientes").over(cohort))
    return sized.select("coorte", "mes_n", "tamanho", "clientes",
                        pct("clientes", "tamanho", 1).alias("retencao_pct"), "faturamento")


def date_dimension(sales: DataFrame) -> DataFrame:
    """Calendar attributes for every sale date that occurs (not a dense calendar)."""
    d = sales.select("data_venda").filter(F.col("data_venda").isNotNull()).distinct()
    return d.select(
        "data_venda",
        F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"),
        F.date_format("data_venda", "yyyy-MM").alias("ano_mes"),
        F.quarter("data_venda").alias("trimestre"),
        F.dayofweek("data_venda").alias("dia_semana_numero"),
        F.date_format("data_venda", "EEEE").alias("dia_semana"))


def completed_amounts(sales: DataFrame) -> DataFrame:
    return sales.filter((F.col("status_venda") == COMPLETED) & F.col("valor_total").isNotNull())


def exact_amount_quantiles(sales: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    q = exact_quantiles(completed_amounts(sales), "valor_total", probs)
    probs_df = sales.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    return probs_df.join(q, "p", "left").select("p", "value")


def approx_amount_quartiles(sales: DataFrame, probs=(0.25, 0.5, 0.75),
                            accuracy: int = 10000) -> DataFrame:
    return approx_quantiles(completed_amounts(sales), "valor_total", probs, accuracy)


def sample_sales(sales: DataFrame, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement (each row kept independently)."""
    return sales.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "id_venda", "id_cliente", "data_venda", "valor_total", "status_venda")


# ---------------------------------------------------------------- strict warehouse

STAGING_TYPES = {
    "vendas": ("vendas_raw", {
        "id_venda": "bigint", "id_cliente": "bigint", "id_produto": "bigint",
        "data_venda": "date", "quantidade": "int", "valor_total": "double",
        "id_loja": "bigint", "id_vendedor": "bigint", "preco_unitario": "double",
        "desconto_percentual": "int"}),
    "produtos": ("produtos_raw", {"id_produto": "bigint", "preco_lista": "double"}),
    "lojas": ("lojas_raw", {"id_loja": "bigint"}),
    "vendedores": ("vendedores_raw", {"id_vendedor": "bigint", "id_loja": "bigint"}),
}


def _staging_failures(df: DataFrame, table: str, types: dict[str, str]) -> DataFrame:
    """One aggregate per table: failing count and smallest failing text per column."""
    aggs = []
    for i, (c, t) in enumerate(types.items()):
        bad = strict_reads(F.col(c).cast("string"), t) == F.lit(False)
        aggs.append(F.count_if(bad).alias(f"b{i}"))
        aggs.append(F.min(F.when(bad, F.trim(F.col(c).cast("string")))).alias(f"e{i}"))
    stack = ", ".join(f"'{c}', b{i}, e{i}" for i, c in enumerate(types))
    return (df.agg(*aggs)
              .selectExpr(f"'{table}' AS table_name",
                          f"stack({len(types)}, {stack}) AS (column_name, bad_values, example)")
              .filter(F.col("bad_values") > 0))


def warehouse_staging_check(lake: Lake) -> DataFrame:
    """Per (table, column) the values that cannot take their declared type."""
    parts = [_staging_failures(lake.raw(src), name, types)
             for name, (src, types) in STAGING_TYPES.items()]
    cust = lake.latest_customers()
    parts.insert(1, _staging_failures(cust, "clientes",
                                      {"id_cliente": "bigint", "data_cadastro": "date_slash"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _strict(c: str, t: str):
    v = F.trim(F.col(c).cast("string"))
    v = F.when(v != "", v)
    if t in ("date", "date_slash"):
        return F.try_to_date(v, "yyyy-MM-dd" if t == "date" else "yyyy/MM/dd").alias(c)
    return v.try_cast(t).alias(c)


# Published columns and types per table of the star, and the staging table each comes from.
STAR_COLUMNS = {
    "fato_vendas": ("vendas", {
        "id_venda": "bigint", "id_cliente": "bigint", "id_produto": "bigint",
        "id_loja": "bigint", "id_vendedor": "bigint", "data_venda": "date",
        "quantidade": "int", "preco_unitario": "double", "desconto_percentual": "int",
        "valor_total": "double", "forma_pagamento": "string", "canal_venda": "string",
        "status_venda": "string"}),
    "dim_produto": ("produtos", {
        "id_produto": "bigint", "nome_produto": "string", "categoria": "string",
        "marca": "string", "preco_lista": "double", "ativo": "string"}),
    "dim_cliente": ("clientes", {
        "id_cliente": "bigint", "nome_cliente": "string", "email": "string",
        "cidade": "string", "estado": "string", "segmento": "string",
        "data_cadastro": "date_slash"}),
    "dim_loja": ("lojas", {
        "id_loja": "bigint", "nome_loja": "string", "cidade": "string", "estado": "string",
        "tipo_loja": "string"}),
    "dim_vendedor": ("vendedores", {
        "id_vendedor": "bigint", "nome_vendedor": "string", "id_loja": "bigint",
        "equipe": "string"}),
}


def star_schema(lake: Lake) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The strictly typed star on natural keys, and the staged rows it leaves out.

    A staged row with any value that does not read as its column's type goes, as landed
    and with the names of those columns, to the quarantine of its staging table. All other
    rows are published; nulls and ids without a dimension row are no fault.
    """
    published, quarantined = {}, {}
    for name, (table, types) in STAR_COLUMNS.items():
        staged = (lake.latest_customers() if table == "clientes"
                  else lake.raw(STAGING_TYPES[table][0]))
        unreadable = join_labels([(strict_reads(F.col(c).cast("string"), t) == F.lit(False), c)
                                  for c, t in types.items()])
        staged = staged.withColumn("colunas_ilegiveis", unreadable)
        published[name] = staged.filter(F.col("colunas_ilegiveis").isNull()).select(
            *[_strict(c, t) for c, t in types.items()])
        quarantined[table] = staged.filter(F.col("colunas_ilegiveis").isNotNull())
    published["dim_data"] = date_dimension(published["fato_vendas"])
    return published, quarantined


def publish_star(lake: Lake, out_dir: str, strict: bool = False) -> dict[str, DataFrame]:
    """Write the star and its quarantine, replacing them, and return the published tables.

    ``strict`` refuses the whole load, before anything is written, if any value does not read.
    """
    if strict:
        bad = warehouse_staging_check(lake).collect()  # one row per failing column
        if bad:
            names = ", ".join(f"{r.table_name}.{r.column_name} ({r.bad_values})" for r in bad)
            raise StagingError(f"staging values do not take their types: {names}")
    published, quarantined = star_schema(lake)
    for table, rows in quarantined.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/quarentena/{table}")
    for name, rows in published.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    star = {name: lake.spark.read.parquet(f"{out_dir}/{name}") for name in published}
    LOG.info("fato_vendas: %d rows published", star["fato_vendas"].count())
    return star


def star_monthly_revenue(star: dict[str, DataFrame]) -> DataFrame:
    f = star["fato_vendas"].filter(F.col("status_venda") == COMPLETED)
    j = (f.join(star["dim_produto"].select("id_produto", "categoria"), "id_produto", "inner")
          .join(star["dim_data"].select("data_venda", "ano_mes"), "data_venda", "inner"))
    return j.groupBy("ano_mes", "categoria").agg(money_sum("valor_total").alias("faturamento"))


def constraint_audit(lake: Lake) -> DataFrame:
    """Declared keys and references of the warehouse tables: violations per check."""
    v = lake.raw("vendas_raw").select(*[lenient_integer(c).alias(c) for c in
                                        ["id_venda", "id_cliente", "id_produto", "id_loja",
                                         "id_vendedor"]])
    cust = lake.latest_customers().select("id_cliente")
    prod = lake.raw("produtos_raw").select(lenient_integer("id_produto").alias("id_produto"))
    loja = lake.raw("lojas_raw").select(lenient_integer("id_loja").alias("id_loja"))
    vend = lake.raw("vendedores_raw").select(lenient_integer("id_vendedor").alias("id_vendedor"),
                                             lenient_integer("id_loja").alias("id_loja"))

    def pk(df: DataFrame, key: str, name: str) -> DataFrame:
        g = df.groupBy(key).agg(F.count("*").alias("n"))
        return g.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1),
                                             F.col("n"))), F.lit(0)).alias("violations")) \
                .select(F.lit(name).alias("check_name"), "violations")

    def fk(child: DataFrame, key: str, parent: DataFrame, pkey: str, name: str) -> DataFrame:
        parents = parent.select(F.col(pkey).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        dangling = child.join(parents, F.col(key) == F.col("_k"), "left_anti")
        return dangling.agg(F.count("*").alias("violations")) \
                       .select(F.lit(name).alias("check_name"), "violations")

    parts = [pk(v, "id_venda", "vendas.pk"), pk(cust, "id_cliente", "clientes.pk"),
             pk(prod, "id_produto", "produtos.pk"), pk(loja, "id_loja", "lojas.pk"),
             pk(vend, "id_vendedor", "vendedores.pk"),
             fk(v, "id_cliente", cust, "id_cliente", "vendas.fk_cliente"),
             fk(v, "id_produto", prod, "id_produto", "vendas.fk_produto"),
             fk(v, "id_loja", loja, "id_loja", "vendas.fk_loja"),
             fk(v, "id_vendedor", vend, "id_vendedor", "vendas.fk_vendedor"),
             fk(vend, "id_loja", loja, "id_loja", "vendedores.fk_loja")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))


# ---------------------------------------------------------------- the lake job

def lake_sql_job(lake: Lake, out_dir: str) -> DataFrame:
    """Raw -> refined -> curated, each table replaced; returns row counts per layer.

    Each layer is read back from storage before the next one is built, so the
    curated marts never recompute the raw parsing and a rerun is idempotent.
    """
    spark = lake.spark
    counts = []

    def save(df: DataFrame, layer: str, name: str) -> DataFrame:
        path = f"{out_dir}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        counts.append((layer, name, back.count()))
        return back

    counts.append(("raw", "vendas", lake.raw("vendas_raw").count()))
    sales = save(lake.sales(), "refined", "vendas")
    customers = save(lake.customers(), "refined", "clientes")
    products = save(lake.products(), "refined", "produtos")
    stores = save(lake.stores(), "refined", "lojas")
    sellers = save(lake.sellers(), "refined", "vendedores")
    enriched = save(enriched_sales(sales, customers, products, stores, sellers),
                    "curated", "vendas_enriquecidas")
    save(monthly_category_revenue(enriched), "curated", "faturamento_categoria_mensal")
    save(customer_360(enriched), "curated", "cliente_360")
    save(store_performance(enriched), "curated", "desempenho_loja")
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def warehouse_jdbc_export(sales: DataFrame, url: str, table: str,
                          properties: dict | None = None) -> None:
    """Replace a relational table with the refined sale rows."""
    sales.write.mode("overwrite").jdbc(url, table, properties=properties or {})


# ---------------------------------------------------------------- entry points

def run_lake_refined_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return Lake(spark, base_dir).sales()


def run_lake_refined_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Lake(spark, base_dir).customers()


def run_lake_enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return Lake(spark, base_dir).enriched()


def run_monthly_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_category_revenue(Lake(spark, base_dir).enriched())


def run_customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_360(Lake(spark, base_dir).enriched())


def run_store_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_performance(Lake(spark, base_dir).enriched())


def run_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(Lake(spark, base_dir).enriched())


def run_channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_performance(Lake(spark, base_dir).enriched())


def run_state_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_revenue(Lake(spark, base_dir).enriched())


def run_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(customer_360(Lake(spark, base_dir).enriched()))


def run_status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_share(Lake(spark, base_dir).sales())


def run_orphan_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    lk = Lake(spark, base_dir)
    return orphan_sales(lk.sales(), lk.customers(), lk.products(), lk.stores(), lk.sellers())


def run_purchase_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_sequence(Lake(spark, base_dir).sales())


def run_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(Lake(spark, base_dir).sales())


def run_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_dimension(Lake(spark, base_dir).sales())


def run_warehouse_staging_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse_staging_check(Lake(spark, base_dir))


def run_star_schema_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_star(Lake(spark, base_dir), job_dir(spark, "star_schema"))["fato_vendas"]


def run_star_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    published, _ = star_schema(Lake(spark, base_dir))
    return star_monthly_revenue(published)


def run_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraint_audit(Lake(spark, base_dir))


def run_sample_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_sales(Lake(spark, base_dir).sales())


def run_approx_amount_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_amount_quartiles(Lake(spark, base_dir).sales())


def run_exact_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_amount_quantiles(Lake(spark, base_dir).sales())


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_INT = r"'^[+-]?[0-9]+$'"


def _i(c, t="BIGINT"):
    return f"CASE WHEN regexp_full_match(trim({c}), {_INT}) THEN TRY_CAST(trim({c}) AS {t}) END"


def _d(c):
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _title(c):
    return (f"array_to_string(list_transform(string_split(lower(trim({c})), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


ENRICHED_SALES_SQL = f"""
WITH s AS (
  SELECT {_i('id_venda')} AS id_venda, {_i('id_cliente')} AS id_cliente,
         {_i('id_produto')} AS id_produto,
         CASE WHEN regexp_full_match(data_venda, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(TRY_STRPTIME(data_venda, '%Y-%m-%d') AS DATE) END AS data_venda,
         {_i('quantidade', 'INTEGER')} AS quantidade, {_d('valor_total')} AS valor_total,
         {_i('id_loja')} AS id_loja, {_i('id_vendedor')} AS id_vendedor,
         {_d('preco_unitario')} AS preco_unitario,
         {_i('desconto_percentual', 'INTEGER')} AS desconto_percentual,
         trim(forma_pagamento) AS forma_pagamento, trim(canal_venda) AS canal_venda,
         trim(status_venda) AS status_venda
  FROM vendas_raw),
rs AS (SELECT * FROM s WHERE id_venda IS NOT NULL AND valor_total >= 0),
c AS (
  SELECT data.id_cliente AS id_cliente,
         arg_max(data, commit_timestamp) AS d
  FROM customer_cdc WHERE Op IN ('I', 'U') AND data.id_cliente IS NOT NULL GROUP BY 1),
rc AS (SELECT id_cliente, {_title('d.nome_cliente')} AS nome_cliente, trim(d.segmento) AS segmento,
              {_title('d.cidade')} AS cidade, upper(trim(d.estado)) AS estado FROM c),
rp AS (SELECT {_i('id_produto')} AS id_produto, trim(nome_produto) AS nome_produto,
              trim(categoria) AS categoria, trim(marca) AS marca FROM produtos_raw
       WHERE {_i('id_produto')} IS NOT NULL),
rl AS (SELECT {_i('id_loja')} AS id_loja, trim(nome_loja) AS nome_loja,
              {_title('cidade')} AS cidade, upper(trim(estado)) AS estado FROM lojas_raw
       WHERE {_i('id_loja')} IS NOT NULL),
rv AS (SELECT {_i('id_vendedor')} AS id_vendedor FROM vendedores_raw
       WHERE {_i('id_vendedor')} IS NOT NULL),
e AS (
  SELECT rs.id_venda, rs.data_venda, strftime(rs.data_venda, '%Y-%m') AS ano_mes, rs.quantidade,
         rs.valor_total, rs.canal_venda, rs.status_venda,
         rc.id_cliente, rc.nome_cliente, rc.segmento, rc.cidade AS cidade_cliente,
         rc.estado AS estado_cliente, rp.categoria, rp.nome_produto,
         rl.id_loja, rl.nome_loja, rl.cidade AS cidade_loja, rl.estado AS estado_loja
  FROM rs LEFT JOIN rc ON rs.id_cliente = rc.id_cliente
          LEFT JOIN rp ON rs.id_produto = rp.id_produto
          LEFT JOIN rl ON rs.id_loja = rl.id_loja
          LEFT JOIN rv ON rs.id_vendedor = rv.id_vendedor),
done AS (SELECT * FROM e WHERE status_venda = 'Concluída')
"""

_MONEY = "round(sum(CAST(valor_total AS DECIMAL(28,6))), 2)::DOUBLE"
# Means in integer cents, rounded half up (amounts are non-negative with 2 decimals).
_MEAN = ("((2 * sum(CAST(round(valor_total * 100) AS HUGEINT)) + count(valor_total))"
         " // (2 * count(valor_total)) / 100.0)::DOUBLE")

MONTHLY_CATEGORY_REVENUE_SQL = ENRICHED_SALES_SQL + f"""
SELECT ano_mes, categoria, count(DISTINCT id_venda) AS total_vendas,
       sum(quantidade)::BIGINT AS itens_vendidos, {_MONEY} AS faturamento_total,
       {_MEAN} AS ticket_medio
FROM done GROUP BY ano_mes, categoria
"""

STORE_PERFORMANCE_SQL = ENRICHED_SALES_SQL + f"""
SELECT id_loja, nome_loja, cidade_loja, estado_loja, count(DISTINCT id_venda) AS total_vendas,
       {_MONEY} AS faturamento_total, {_MEAN} AS ticket_medio
FROM done GROUP BY ALL
"""

CHANNEL_PERFORMANCE_SQL = ENRICHED_SALES_SQL + f"""
SELECT canal_venda, count(DISTINCT id_venda) AS total_vendas, {_MONEY} AS faturamento,
       {_MEAN} AS ticket_medio
FROM done GROUP BY canal_venda
"""

STATE_REVENUE_SQL = ENRICHED_SALES_SQL + f"""
SELECT estado_cliente, count(DISTINCT id_cliente) AS clientes, {_MONEY} AS faturamento
FROM done GROUP BY estado_cliente
"""

CUSTOMER_360_SQL = ENRICHED_SALES_SQL + f"""
SELECT id_cliente, nome_cliente, segmento, cidade_cliente, estado_cliente,
       count(DISTINCT id_venda) AS quantidade_compras, {_MONEY} AS faturamento_cliente,
       {_MEAN} AS ticket_medio, max(data_venda) AS ultima_compra
FROM done GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY faturamento_cliente DESC NULLS LAST, id_cliente NULLS LAST) AS rank, *
FROM ({CUSTOMER_360_SQL}) ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_SQL = ENRICHED_SALES_SQL + f""",
g AS (SELECT nome_produto, categoria, {_MONEY} AS faturamento, count(DISTINCT id_venda) AS total_vendas,
             sum(quantidade)::BIGINT AS unidades FROM done GROUP BY nome_produto, categoria)
SELECT row_number() OVER (ORDER BY faturamento DESC NULLS LAST, nome_produto NULLS LAST,
                                   categoria NULLS LAST) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

ORPHAN_SALES_SQL = ENRICHED_SALES_SQL + """,
o AS (SELECT id_venda, id_cliente, id_produto, id_loja, id_vendedor, concat_ws(', ',
        CASE WHEN NOT EXISTS (FROM rc WHERE rc.id_cliente = rs.id_cliente) THEN 'cliente' END,
        CASE WHEN NOT EXISTS (FROM rp WHERE rp.id_produto = rs.id_produto) THEN 'produto' END,
        CASE WHEN NOT EXISTS (FROM rl WHERE rl.id_loja = rs.id_loja) THEN 'loja' END,
        CASE WHEN NOT EXISTS (FROM rv WHERE rv.id_vendedor = rs.id_vendedor) THEN 'vendedor' END) AS missing
      FROM rs)
SELECT * FROM o WHERE missing <> ''
"""

PURCHASE_SEQUENCE_SQL = ENRICHED_SALES_SQL + """
SELECT id_cliente, id_venda, data_venda, valor_total, row_number() OVER p AS compra_n,
       lag(valor_total) OVER p AS valor_anterior, lead(valor_total) OVER p AS valor_seguinte
FROM rs WHERE id_cliente IS NOT NULL
WINDOW p AS (PARTITION BY id_cliente ORDER BY data_venda NULLS LAST, id_venda, valor_total)
"""

DATE_DIMENSION_SQL = ENRICHED_SALES_SQL + """
SELECT DISTINCT data_venda, year(data_venda) AS ano, month(data_venda) AS mes,
       strftime(data_venda, '%Y-%m') AS ano_mes, quarter(data_venda) AS trimestre,
       dayofweek(data_venda) + 1 AS dia_semana_numero, dayname(data_venda) AS dia_semana
FROM rs WHERE data_venda IS NOT NULL
"""

STATUS_SHARE_SQL = ENRICHED_SALES_SQL + """
SELECT status_venda, count(*) AS total_vendas,
       round(CAST(count(*) * 100 AS DECIMAL(38,6)) / sum(count(*)) OVER (), 2)::DOUBLE
         AS percentual
FROM e GROUP BY status_venda
"""

COHORT_RETENTION_SQL = ENRICHED_SALES_SQL + """,
m AS (SELECT *, min(ano_mes) OVER (PARTITION BY id) AS coorte
      FROM (SELECT id_cliente AS id, strftime(data_venda, '%Y-%m') AS ano_mes, valor_total FROM rs
            WHERE status_venda = 'Concluída' AND id_cliente IS NOT NULL AND data_venda IS NOT NULL)),
g AS (SELECT coorte, datediff('month', strptime(coorte, '%Y-%m'), strptime(ano_mes, '%Y-%m')) AS n,
             count(DISTINCT id) AS clientes,
             round(sum(CAST(valor_total AS DECIMAL(28,6))), 2)::DOUBLE AS faturamento
      FROM m GROUP BY ALL),
t AS (SELECT coorte, count(DISTINCT id) AS tamanho FROM m GROUP BY coorte)
SELECT coorte, n::INT AS mes_n, tamanho, clientes,
       round(CAST(100.0 * clientes / tamanho AS DECIMAL(38,12)), 1)::DOUBLE AS retencao_pct, faturamento
FROM g JOIN t USING (coorte)
"""

STAR_MONTHLY_REVENUE_SQL = f"""
WITH f AS (
  SELECT {_i('id_produto')} AS id_produto, TRY_CAST(trim(data_venda) AS DATE) AS data_venda,
         {_d('valor_total')} AS valor_total
  FROM vendas_raw
  WHERE trim(status_venda) = 'Concluída'
    AND {' AND '.join(f"(coalesce(trim({c}), '') = '' OR {_i(c)} IS NOT NULL)"
                      for c in ['id_venda', 'id_cliente', 'id_produto', 'id_loja', 'id_vendedor'])}
    AND {' AND '.join(f"(coalesce(trim({c}), '') = '' OR {_i(c, 'INTEGER')} IS NOT NULL)"
                      for c in ['quantidade', 'desconto_percentual'])}
    AND {' AND '.join(f"(coalesce(trim({c}), '') = '' OR {_d(c)} IS NOT NULL)"
                      for c in ['preco_unitario', 'valor_total'])}
    AND (coalesce(trim(data_venda), '') = ''
         OR (regexp_full_match(trim(data_venda), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(trim(data_venda) AS DATE) IS NOT NULL))),
p AS (SELECT {_i('id_produto')} AS id_produto, nullif(trim(categoria), '') AS categoria
      FROM produtos_raw
      WHERE (coalesce(trim(id_produto), '') = '' OR {_i('id_produto')} IS NOT NULL)
        AND (coalesce(trim(preco_lista), '') = '' OR {_d('preco_lista')} IS NOT NULL))
SELECT strftime(data_venda, '%Y-%m') AS ano_mes, categoria,
       round(sum(CAST(valor_total AS DECIMAL(28,6))), 2)::DOUBLE AS faturamento
FROM f JOIN p USING (id_produto) WHERE data_venda IS NOT NULL GROUP BY ALL
"""
