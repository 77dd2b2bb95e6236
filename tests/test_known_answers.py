"""API, sale and credit tables with answers worked out by hand or by plain Python.

All records are made up for these tests.
"""

import json
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from vesta.operators.quality import quality_scores
from vesta.plans import api, credit, lake, medallion
from vesta.sources import catalog


def _user(i, name, city, **more):
    return {"id": i, "name": name, "username": " Big_One ", "email": f" U{i}@Mail.COM", "phone": "(11) 99-8 x7", "website": "w",
            "address": {"street": "s", "suite": "u", "city": city, "zipcode": "z", "geo": {"lat": "-1.5", "lng": "abc"}},
            "company": {"name": "c", "catchPhrase": "p", "bs": "b"}, **more}


@pytest.fixture(scope="module")
def records(spark):
    day = datetime(2026, 2, 1)
    users = [_user(1, "ana  maria", "X"), _user(2, "JOÃO", "Y"), _user(3, "eva", "X")]
    posts = [{"userId": 1, "id": i, "title": " one two ", "body": "a b\nc"} for i in range(10)]
    posts += [{"userId": 2, "id": i, "title": "three", "body": "abcd"} for i in range(10, 15)]
    todos = [{"userId": 1, "id": i, "title": "do it", "completed": i < 7} for i in range(10)] + [
        {"userId": 3, "id": 10, "title": "x", "completed": None}, {"userId": 3, "id": 11, "title": "x", "completed": False}]
    pages = [("users", 1, day, json.dumps(users)), ("posts", 1, day, json.dumps(posts)), ("todos", 1, day, json.dumps(todos)),
             ("users", 1, datetime(2026, 2, 3), json.dumps([_user(3, "eva nova", "Y")])), ("users", 2, day, "no array")]
    return api.bronze_records(spark.createDataFrame(pages, "entity string, page long, fetched_at timestamp, body string"))


def test_users_take_their_latest_fetch(records):
    got = {r.user_id: r for r in api.silver_users(records).collect()}
    assert {i: (r.name, r.addr_city) for i, r in got.items()} == {1: ("Ana  Maria", "X"), 2: ("João", "Y"), 3: ("Eva Nova", "Y")}
    assert (got[1].username, got[1].email, got[1].geo_lat, got[1].geo_lng) == ("big_one", "u1@mail.com", -1.5, None)


def test_engagement_from_posts_and_tasks(records):
    posts, tasks = api.silver_posts(records), api.silver_tasks(records)
    one = posts.where("post_id = 0").head()
    assert (one.title, one.title_word_count, one.body, one.body_word_count, one.body_length) == ("One Two", 2, "a b c", 3, 5)
    assert {(r.todo_id, r.status) for r in tasks.where("user_id = 3").collect()} == {(10, "PENDING"), (11, "PENDING")}
    metrics = {r.user_id: tuple(r)[1:] for r in api.post_metrics(posts).collect()}
    assert metrics == {1: (10, 2.0, 5.0, 50), 2: (5, 1.0, 4.0, 20)}
    done = {r.user_id: tuple(r)[1:] for r in api.task_metrics(tasks).collect()}
    assert done == {1: (10, 7, 3, 70.0), 3: (2, 0, 2, 0.0)}
    profile = api.user_engagement(api.silver_users(records), api.post_metrics(posts), api.task_metrics(tasks)).cache()
    assert {r.user_id: r.engagement_level for r in profile.collect()} == {1: "HIGH", 2: "MEDIUM", 3: "LOW"}
    assert {tuple(r) for r in api.city_engagement(profile).collect()} == {("X", 1, 10, 70.0, 1, 0), ("Y", 2, 5, 0.0, 0, 1)}
    assert tuple(api.engagement_kpis(profile).head()) == (3, 15, 35.0, 1)


def _sale(event, number, sale, items, kind="INSERT", **fields):
    def text(v):
        return {"NULL": True} if v is None else {"S": v}

    image = {"id_venda": {"N": str(sale)}, "id_cliente": {"N": str(fields.get("id_cliente", 1))},
             **{k: text(fields.get(k, v)) for k, v in {"data_venda": "2025-03-01", "estado": "SP", "cupom": "C", "origem": "app-ios",
                                                       "status_bruto": " em-rota "}.items()},
             "itens": {"L": [{"M": {"produto": text(p), "categoria": text("cat"), "quantidade": {"N": str(q)},
                                    "preco_unitario": {"NULL": True} if v is None else {"N": str(v)}}} for p, q, v in items]}}
    return json.dumps({"eventID": event, "eventName": kind, "eventSource": "s", "dynamodb": {
        "ApproximateCreationDateTime": number, "Keys": {"pk": {"S": f"VENDA#{sale}"}}, "SequenceNumber": str(number), "NewImage": image}})


def test_sale_items_are_refined_by_rule(spark):
    log = [_sale("a", 1, 1, [("tv", 1, 3000.0), ("pen", 2, 1.5), (None, 1, 9.0)]), _sale("b", 2, 1, [("tv", 2, 500.0)], "MODIFY", estado=None),
           _sale("b", 2, 1, [("tv", 2, 500.0)], "MODIFY", estado=None), _sale("c", 3, 2, [("cup", 1, None)], cupom=None, data_venda="2025/03/01"),
           _sale("d", 4, 3, []), "no record"]
    bronze = medallion.sale_events_bronze(spark.createDataFrame([(x,) for x in log], "raw_event string"))
    assert bronze.count() == 6
    silver = medallion.silver_sales(bronze).cache()
    got = {r.produto: r for r in silver.collect()}
    assert len(got) == silver.count() == 3
    tv, pen, cup = got["tv"], got["pen"], got["cup"]
    assert (tv.valor_total, tv.faixa_valor, tv.estado_final, tv.origem_padronizada, tv.status_tratado) == (
        1000.0, "Media", "NAO_INFORMADO", "app_ios", "em rota")
    assert (pen.valor_total, pen.faixa_valor, pen.estado_final, pen.canal) == (3.0, "Baixa", "SP", "Loja Online")
    assert (cup.valor_total, cup.preco_unitario, cup.faixa_valor, cup.cupom, cup.dt_venda) == (None, 0.0, "Baixa", "SEM_CUPOM", None)
    customers = spark.createDataFrame([(1, "VIP")], "id_cliente long, segmento string")
    assert [tuple(r) for r in medallion.gold_category_summary(silver, customers).collect()] == [("cat", 3, 1003.0, 501.5, 1)]
    assert {tuple(r) for r in medallion.gold_state_segment(silver, customers).collect()} == {
        ("SP", "VIP", 3.0, 2), ("NAO_INFORMADO", "VIP", 1000.0, 1)}


def test_purchases_know_their_neighbours(spark):
    rows = [(1, i, f"2025-01-{1 + i % 28:02}" if i % 9 else None, float(i)) for i in range(200)] + [(2, 900, None, 5.0), (None, 1, None, 1.0)]
    sales = spark.createDataFrame(rows, "id_cliente long, id_venda long, day string, valor_total double").selectExpr(
        "id_cliente", "id_venda", "to_date(day) AS data_venda", "valor_total")
    got = {(r.id_cliente, r.compra_n): (r.id_venda, r.valor_anterior, r.valor_seguinte) for r in lake.purchase_sequence(sales).collect()}
    own = sorted((r for r in rows if r[0] == 1), key=lambda r: (r[2] is None, r[2] or "", r[1]))
    want = {(1, n + 1): (r[1], own[n - 1][3] if n else None, own[n + 1][3] if n + 1 < len(own) else None) for n, r in enumerate(own)}
    assert got == want | {(2, 1): (900, None, None)}


@pytest.fixture(scope="module")
def apps(spark, small):
    return spark.read.parquet(os.path.join(small, "credit_applications.parquet")).cache()


def test_fairness_per_group(apps):
    scored = apps.selectExpr("*", "default_90d AS y", "1 - score_credito / 1000 AS p")
    table = scored.toPandas()
    got = {r.segment: r for r in credit.segment_fairness(scored).where("segment_type = 'regiao'").collect()}
    assert set(got) == set(table["regiao"])
    for region, own in table.groupby("regiao"):
        bad, good = own[own.y == 1].p.to_numpy(), own[own.y == 0].p.to_numpy()
        wins = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2 if len(bad) and len(good) else None
        r = got[region]
        assert (r.records, r.default_rate, r.mean_predicted) == pytest.approx((len(own), own.y.mean(), own.p.mean()))
        assert r.roc_auc == (pytest.approx(wins) if wins is not None else None)


def test_quality_scores_count_checks(records):
    users, posts = api.silver_users(records), api.silver_posts(records)
    suites = api.quality_suites(users, posts, users.limit(0).selectExpr("*", "1 AS total_posts", "1 AS total_tasks", "1.0 AS completion_rate_pct"))
    from vesta.operators.quality import run_checks

    entity, layer, df, checks = suites[0]
    report = run_checks(df, checks).select(F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "*")
    score = quality_scores(report).head().asDict()
    assert score["entity"] == "users" and len(checks) == report.count() == 9
