"""Jobs that keep warehouse tables: removal, customer versions with lasting keys, file audits."""

import os
from collections import Counter

import pytest

from vesta.operators.keys import assign_keys
from vesta.plans import deliveries, removals, star_history
from vesta.sources.releases import ReleasedTables


@pytest.fixture
def store(spark, tmp_path):
    return ReleasedTables(spark, str(tmp_path / "store"))


def test_release_shows_all_tables_at_once(spark, store):
    assert store.read() == {}
    store.publish(a=spark.range(3), b=spark.range(4))
    unseen = store.write("a", spark.range(9))  # a job that stops here changes nothing
    assert {name: t.count() for name, t in store.read().items()} == {"a": 3, "b": 4}
    store.release({"a": unseen})
    assert {name: t.count() for name, t in store.read().items()} == {"a": 9, "b": 4}


def test_removal_takes_sales_along_and_spares_products_in_use(spark, store):
    sales = [(1, 10, 100), (2, 10, 101), (2, 10, 101), (3, 20, 102), (4, None, 103), (5, 30, None)]
    store.publish(vendas=spark.createDataFrame(sales, "id_venda long, id_cliente long, id_produto long"),
                  clientes=spark.createDataFrame([(10,), (20,), (40,)], "id_cliente long"),
                  produtos=spark.createDataFrame([(p,) for p in range(100, 106)], "id_produto long"))
    report = removals.remove_from_warehouse(
        store, spark.createDataFrame([(10,), (40,)], "id_cliente long"),
        spark.createDataFrame([(101,), (102,), (103,), (105,)], "id_produto long"))
    assert sorted(map(tuple, report.collect())) == [
        ("clientes", 10, True, 3), ("clientes", 40, True, 0), ("produtos", 101, True, 0),
        ("produtos", 102, False, 1), ("produtos", 103, False, 1), ("produtos", 105, True, 0)]
    left = {name: sorted(r[0] for r in t.collect()) for name, t in store.read().items() if name != "remocoes"}
    assert left == {"vendas": [3, 4, 5], "clientes": [20], "produtos": [100, 102, 103, 104]}


def test_products_are_withdrawn_by_any_inactive_row(spark):
    rows = [("1", " N"), ("1", "S"), (" 2 ", "n"), ("3", "s"), ("x", "N"), (None, "N"), ("4", None)]
    got = removals.withdrawn_products(spark.createDataFrame(rows, "id_produto string, ativo string"))
    assert sorted(r[0] for r in got.collect()) == [1, 2]


def test_keys_last_and_are_never_given_twice(spark):
    schema = "id long, valid_from string"
    first = assign_keys(spark.createDataFrame([(i % 40, str(i // 40)) for i in range(80)] * 2, schema).repartition(7),
                        None, ["id", "valid_from"], "sk").cache()
    assert sorted(r.sk for r in first.collect()) == list(range(1, 81))
    more = spark.createDataFrame([(i, "0") for i in range(30, 60)], schema)
    second = assign_keys(more, first, ["id", "valid_from"], "sk").collect()
    assert {(r.id, r.valid_from, r.sk) for r in first.collect()} <= {tuple(r) for r in second}
    assert sorted(r.sk for r in second) == list(range(1, 101))
    assert assign_keys(more.limit(0), None, ["id", "valid_from"], "sk").count() == 0


def _changes(spark, rows):
    data = "id_cliente long, nome_cliente string, email string, cidade string, estado string, segmento string, data_cadastro string"
    return spark.createDataFrame([(op, "clientes", at, (i, "n", "e", "c", estado, segmento, None))
                                  for op, at, i, estado, segmento in rows],
                                 f"Op string, table_name string, commit_timestamp string, data struct<{data.replace(' long', ': long').replace(' string', ': string')}>")


def test_sales_point_to_the_version_of_their_day(spark, store):
    changes = [("I", "2025-01-10T12:00:00", 1, "SP", "Novo"), ("U", "2025-02-01T00:00:00", 1, "RJ", "Novo"),
               ("I", "2025-01-05T08:00:00", 2, "MG", None)]
    schema = "id_venda long, id_cliente long, data_venda string, valor_total double"
    sales = [(1, 1, "2025-01-09"), (2, 1, "2025-01-10"), (3, 1, "2025-01-31"), (4, 1, "2025-02-01"), (5, 2, "2025-03-01"),
             (5, 2, "2025-03-01"), (6, 3, "2025-03-01"), (7, 1, None), (8, None, "2025-03-01")]
    sales = spark.createDataFrame([(*r, 1.0) for r in sales], schema).withColumn("data_venda", _date("data_venda"))

    def load(rows):
        fact = star_history.load_star_history(store, _changes(spark, rows), sales).collect()
        assert len(fact) == 9
        return {r.id_venda: (r.cliente_sk, r.valid_from and r.valid_from[:10], r.estado) for r in fact}

    before = load(changes)
    assert {i: v[1:] for i, v in before.items()} == {
        1: (None, None), 2: ("2025-01-10", "SP"), 3: ("2025-01-10", "SP"), 4: ("2025-02-01", "RJ"),
        5: ("2025-01-05", "MG"), 6: (None, None), 7: (None, None), 8: (None, None)}
    after = load([*changes, ("D", "2025-02-20T00:00:00", 2, "MG", None), ("I", "2025-01-01T00:00:00", 3, "BA", "VIP")])
    assert after[5] == (None, None, None) and after[6][1:] == ("2025-01-01", "BA")
    assert all(after[i] == before[i] for i in (1, 2, 3, 4, 7, 8)) and after[6][0] not in {v[0] for v in before.values()}


def _date(column):
    from pyspark.sql import functions as F

    return F.to_date(column)


def test_deliveries_pair_off_their_rows(spark):
    rows = [("d1", 1, "a", 1.0), ("d1", 1, "a", 1.0), ("d1", 1, "a", 1.0), ("d1", 1, "b", 2.0), ("d1", 1, None, 5.0),
            ("d1", 3, "a", 1.0), ("d1", 3, "a", 1.0), ("d1", 3, "b", 2.5), ("d1", 3, None, 5.0), ("d1", 3, "c", None),
            ("d1", 4, "c", None), ("d2", 1, "a", 1.0)]
    changes = deliveries.delivery_changes(
        spark.createDataFrame(rows, "anomesdia string, entrega long, transaction_id string, valor_total double"))
    got = {(r.anomesdia, r.entrega): tuple(r)[2:] for r in deliveries.delivery_report(changes).collect()}
    assert got == {("d1", 3): (3, 2, 2, 1, -0.5), ("d1", 4): (1, 0, 4, 0, -9.5)}


def test_delivery_audit_on_landed_files(spark, small):
    import duckdb

    got = {(r.anomesdia, r.entrega): r for r in deliveries.run_txn_delivery_diff(spark, small).collect()}
    files = {}
    for row in duckdb.connect().execute(f"SELECT * FROM '{os.path.join(small, 'txn_day_files.parquet')}'").fetchall():
        files.setdefault(row[:2], Counter())[row[2:]] += 1
    for day, turn in files:
        earlier = [t for d, t in files if d == day and t < turn]
        assert ((day, turn) in got) == bool(earlier)
        if earlier:
            old, new, r = files[day, max(earlier)], files[day, turn], got[day, turn]
            assert (r.mantidas, r.adicionadas, r.retiradas) == tuple(
                sum(x.values()) for x in (old & new, new - old, old - new))
