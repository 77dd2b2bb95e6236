"""Landing without a declared schema, file layout, and sales united from two channels."""

import json
import os
from collections import Counter

import duckdb
import pytest

from vesta.plans import compaction, schema_merge, unified_sales
from vesta.sources.catalog import bucketed_table
from vesta.sources.releases import ReleasedTables


@pytest.fixture
def store(spark, tmp_path):
    return ReleasedTables(spark, str(tmp_path / "store"))


def widest(values):
    """Type of a field's values by the rules of the merged schema."""
    values = [v for v in values if v is not None]
    if not values:
        return "void"
    if all(type(v) is int and -2**63 <= v < 2**63 for v in values):
        return "bigint"
    if all(type(v) in (int, float) for v in values):
        return "double"
    return "boolean" if all(type(v) is bool for v in values) else "string"


def expected_growth(rows):
    seen, out = {}, {}
    for month in sorted({m for m, _ in rows}):
        new = Counter()
        for m, body in rows:
            try:
                record = json.loads(body)
            except ValueError:
                continue
            if m == month and isinstance(record, dict):
                new.update(record.keys())
                for name, value in record.items():
                    seen.setdefault(name, []).append(value)
        for name, values in seen.items():
            out[month, name] = (new[name], widest(values), len(values) == new[name])
    return out


def test_fields_only_widen(spark, store):
    rows = [("2026-01", '{"a": 1, "b": null, "c": true, "Ab.c": 1}'), ("2026-01", '{"a": 2, "A": "x"}'), ("2026-01", "[1]"),
            ("2026-02", '{"a": 1.0, "b": 3, "c": false}'), ("2026-02", '{"a": 5'), ("2026-03", '{"a": "n/a", "c": 1, "d": {"e": [1]}}'),
            ("2026-04", '{"b": 99999999999999999999, "f": 1e2, "mes": 7}'), ("2026-05", "7")]
    df = spark.createDataFrame(rows, "mes string, body string").repartition(3)
    got = {(r.mes, r.campo): (r.presentes, r.tipo, r.novo) for r in schema_merge.land_records(store, df).collect()}
    assert got == expected_growth(rows)
    landed = {r.mes: r.asDict() for r in store.read()["registros"].collect() if r.texto is None and r.mes != "2026-01"}
    assert landed["2026-02"]["a_2"] in ("1", "1.0") and landed["2026-03"]["a_2"] == "n/a"
    assert json.loads(landed["2026-03"]["d"]) == {"e": [1]} and landed["2026-04"]["f"] == 100.0
    assert landed["2026-04"]["mes_2"] == 7 and landed["2026-04"]["b"] == 1e20
    texts = [r.texto for r in store.read()["registros"].collect() if r.texto is not None]
    assert sorted(texts) == ["7", "[1]", '{"a": 5']


def test_schema_of_landed_requests(spark, small):
    rows = duckdb.connect().execute(
        f"SELECT strftime(received_at, '%Y-%m'), body FROM '{os.path.join(small, 'credit_requests.parquet')}'").fetchall()
    got = {(r.mes, r.campo): (r.presentes, r.tipo, r.novo) for r in schema_merge.run_schema_merge_job(spark, small).collect()}
    assert got == expected_growth(rows)


def test_headed_csv_lands_like_json(spark, store, tmp_path):
    (tmp_path / "in.csv").write_text("id,name\n1,Ana\n2,\n")
    records = schema_merge.csv_records(spark, str(tmp_path / "in.csv")).selectExpr("'2026-01' AS mes", "body")
    got = {r.campo: (r.presentes, r.tipo) for r in schema_merge.land_records(store, records).collect()}
    assert got == {"id": (2, "bigint"), "name": (1, "string")}


def test_compaction_makes_even_files_and_loses_nothing(spark, small, store):
    log = spark.read.parquet(os.path.join(small, "sale_change_log.parquet"))
    log = log.union(log.limit(50)).repartition(9)
    for target in (8_000, 10_000_000):
        report = compaction.compact_change_log(store, log, target).collect()
        stored = store.read()["sale_change_log"]
        assert sum(r.linhas for r in report) == log.count() == stored.count()
        assert stored.select(log.columns).exceptAll(log).isEmpty()
        assert all(r.maior_bytes <= 1.5 * target and (r.arquivos == 1 or r.menor_bytes >= target / 2) for r in report)
        assert (max(r.arquivos for r in report) > 1) == (target == 8_000)


def test_bucketed_tables_join_without_shuffle(spark):
    one = bucketed_table(spark.range(500).withColumnRenamed("id", "k"), "bucketed_one", "k", 4)
    other = bucketed_table(spark.range(300).withColumnRenamed("id", "k"), "bucketed_other", "k", 4)
    joined = one.hint("merge").join(other, "k")
    assert joined.count() == 300 and "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_sales_of_both_channels_unite(spark):
    online = [(1, "2025-03-01", 10, " OK ", 5.005), (2, "2025/04/01", 10, "ok", 1.0), (3, "2025-09-01", 10, "erro", 9.0),
              (4, "2025-01-01", None, "ok", 2.0), (5, None, 30, "ok", 3.0)]
    shop = [(1, 10, "2025-02-01", 7.0, "Concluída"), (1, 10, "2025-02-01", 7.0, "Concluída"), (1, 10, "2025-02-02", 8.0, "Concluída"),
            (6, 20, None, 4.0, "Concluída"), (7, 20, "2025-05-05", 4.0, "Cancelada")]
    sales = unified_sales.unified_sales(
        spark.createDataFrame(online, "id_venda long, data_venda string, id_cliente long, status_bruto string, valor_bruto double"),
        spark.createDataFrame(shop, "id_venda long, id_cliente long, data string, valor_total double, status_venda string")
        .selectExpr("id_venda", "id_cliente", "to_date(data) AS data_venda", "valor_total", "status_venda"))
    got = {r.id_cliente: tuple(r)[1:5] + (str(r.ultima_compra),) for r in unified_sales.purchases_by_channel(sales).collect()}
    assert got == {10: (2, 6.01, 1, 15.0, "2025-03-01"), 20: (0, 0.0, 1, 4.0, "None"), 30: (1, 3.0, 0, 0.0, "None")}
