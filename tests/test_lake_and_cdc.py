import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vesta.plans import cdc, lake

SALE_COLS = ("id_venda string, id_cliente string, id_produto string, data_venda string, "
             "quantidade string, valor_total string, id_loja string, id_vendedor string, "
             "preco_unitario string, desconto_percentual string, forma_pagamento string, "
             "canal_venda string, status_venda string")


def test_refined_sales_drops_bad_ids_and_amounts_keeps_repeats(spark):
    rows = [
        ("1", "10", " 3 ", "2025-01-02", "2", "10.50", "1", "5", "5.25", "0", "Pix", "App", " Concluída "),
        ("1", "10", " 3 ", "2025-01-02", "2", "10.50", "1", "5", "5.25", "0", "Pix", "App", " Concluída "),
        (None, "10", "3", "2025-01-02", "1", "1.00", "1", "5", "1", "0", "Pix", "App", "Concluída"),
        ("2", "", "3", "02/01/2025", "dois", "-3.00", "1", "5", "1", "0", "Pix", "App", "Concluída"),
        ("3", "11", "3", "", "1", "4,50", "1", "5", "38,95", "0", "Pix", "App", "Cancelada"),
        ("4", "12", "9", "2025-01-05", "1", "0", "1", "5", "0", "0", None, None, None),
    ]
    out = lake.refined_sales(spark.createDataFrame(rows, SALE_COLS)).collect()
    assert [r.id_venda for r in out] == [1, 1, 4]
    assert out[0].id_produto == 3 and out[0].status_venda == "Concluída"
    assert out[0].data_venda == dt.date(2025, 1, 2)


CDC_SCHEMA = ("Op string, table_name string, commit_timestamp string, data struct<id_cliente "
              "bigint, nome_cliente string, email string, cidade string, estado string, segmento "
              "string, data_cadastro string>")


def _cust(i, seg, ts, op):
    return (op, "clientes", ts, (i, "nome", "e@x.test", "cidade", "SP", seg, "2024/01/02"))


def test_cdc_latest_ignores_deletes_and_merge_applies_them(spark):
    rows = [_cust(1, "Novo", "2025-01-01T00:00:00", "I"),
            _cust(1, "Premium", "2025-02-01T00:00:00", "U"),
            _cust(1, "Premium", "2025-03-01T00:00:00", "D"),
            _cust(2, "Novo", "2025-01-01T00:00:00", "I"),
            _cust(2, "Gold", "2025-01-01T00:00:00", "U"),   # tie: U beats I
            _cust(3, "Novo", "2025-01-01T00:00:00", "I"),
            _cust(3, "Novo", "2025-01-01T00:00:00", "D"),   # tie: D beats I
            _cust(None, "x", "2025-01-01T00:00:00", "I")]
    df = spark.createDataFrame(rows, CDC_SCHEMA)
    latest = {r.id_cliente: r for r in cdc.customer_cdc_latest(df).collect()}
    assert set(latest) == {1, 2, 3} and latest[1].segmento == "Premium" and latest[1].op == "U"
    merged = {r.id_cliente: r for r in cdc.customer_cdc_merge(df).collect()}
    assert set(merged) == {2} and merged[2].segmento == "Gold"


def test_cdc_merge_in_batches_equals_one_pass_and_is_idempotent(spark):
    rows = [_cust(1, "Novo", "2025-01-01T00:00:00", "I"), _cust(2, "Novo", "2025-01-02T00:00:00", "I"),
            _cust(1, "Gold", "2025-02-01T00:00:00", "U"), _cust(2, "Novo", "2025-03-01T00:00:00", "D"),
            _cust(3, "Novo", "2025-03-02T00:00:00", "I")]
    df = spark.createDataFrame(rows, CDC_SCHEMA)
    b1 = spark.createDataFrame(rows[:2], CDC_SCHEMA)
    b2 = spark.createDataFrame(rows[2:], CDC_SCHEMA)
    t = cdc.merge_customer_changes(cdc.empty_customer_state(spark), b1)
    t = cdc.merge_customer_changes(t, b2)
    again = cdc.merge_customer_changes(cdc.merge_customer_changes(t, b2), b1)
    one = cdc.customer_cdc_merge(df)
    key = lambda d: sorted(tuple(r) for r in d.collect())
    assert key(cdc.live_customers(t)) == key(one) == key(cdc.live_customers(again))


def test_purchase_sequence_matches_python_order(spark):
    rows = [(1, 10, dt.date(2025, 1, 3), 5.0), (1, 11, None, 7.0), (1, 9, dt.date(2025, 1, 3), 1.0),
            (1, 12, dt.date(2025, 1, 1), 2.0), (2, 1, dt.date(2025, 5, 1), 9.0)]
    df = spark.createDataFrame(rows, "id_cliente long, id_venda long, data_venda date, valor_total double")
    out = {(r.id_cliente, r.compra_n): r for r in lake.purchase_sequence(
        df.withColumn("status_venda", F.lit("x"))).collect()}
    assert [out[(1, n)].id_venda for n in range(1, 5)] == [12, 9, 10, 11]
    assert out[(1, 1)].valor_anterior is None and out[(1, 1)].valor_seguinte == 1.0
    assert out[(1, 4)].valor_seguinte is None and out[(2, 1)].valor_anterior is None


def test_lake_marts_on_small_tables(spark, small):
    lk = lake.Lake(spark, small)
    enriched = lk.enriched()
    n_sales = lk.sales().count()
    assert enriched.count() == n_sales
    share = lake.status_share(enriched).agg(F.sum("percentual")).head()[0]
    assert abs(share - 100) < 0.1
    top = lake.top_products(enriched).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(top[i].faturamento >= top[i + 1].faturamento for i in range(len(top) - 1))


def test_star_publishes_readable_rows_and_keeps_the_rest_in_quarantine(spark, small, scratch):
    lk, out = lake.Lake(spark, small), os.path.join(scratch, "star")
    star = lake.publish_star(lk, out)
    unread = spark.read.parquet(f"{out}/quarentena/vendas")
    assert star["fato_vendas"].count() + unread.count() == lk.raw("vendas_raw").count()
    assert unread.count() > 0 and unread.filter("colunas_ilegiveis IS NULL").count() == 0
    assert star["dim_data"].count() == star["fato_vendas"].select("data_venda").na.drop() \
        .distinct().count()


def test_strict_star_load_fails_before_writing(spark, small, scratch):
    out = os.path.join(scratch, "strict-star")
    with pytest.raises(lake.StagingError, match="vendas.data_venda"):
        lake.publish_star(lake.Lake(spark, small), out, strict=True)
    assert not os.path.exists(out)


def test_customer_history_opens_continues_and_closes_versions(spark):
    day = "2025-0{}-01T00:00:00".format
    rows = [_cust(1, "Novo", day(1), "I"), _cust(1, "Novo", day(2), "U"),   # goes on
            _cust(1, None, day(3), "U"), _cust(1, None, day(3), "U"),       # repeated change
            _cust(1, None, day(4), "D"), _cust(1, None, day(5), "D"),
            _cust(1, None, day(6), "I"),
            _cust(2, "Novo", day(1), "I"), _cust(2, "Gold", day(1), "U"),   # tie: U beats I
            _cust(3, "Novo", day(1), "D"), _cust(None, "Novo", day(1), "I")]
    changes = spark.createDataFrame(rows, CDC_SCHEMA)
    got = sorted(((r.id_cliente, r.valid_from, r.segmento, r.valid_to, r.is_current)
                  for r in cdc.customer_history(changes).collect()), key=lambda r: r[:2])
    assert got == [(1, day(1), "Novo", day(3), False), (1, day(3), None, day(4), False),
                   (1, day(6), None, None, True), (2, day(1), "Gold", None, True)]


def test_current_versions_are_the_merged_customers(spark, small):
    changes = lake.Lake(spark, small).raw("customer_cdc")
    fields = ["id_cliente", *cdc.CUSTOMER_FIELDS]
    current = cdc.customer_history(changes).filter("is_current").select(fields)
    merged = cdc.customer_cdc_merge(changes).select(fields)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, merged.collect()))
