import os


from vesta.operators.nested import (audit_columns, flatten_structs, nested_to_json, strip_audit,
                                    union_by_name)
from vesta.sources import catalog


def test_csv_scan_keeps_rows_with_malformed_fields(spark, scratch):
    path = os.path.join(scratch, "csv-in")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,valor,nome\n1,10.5,Ana\n2,abc,João\n3,,\n")
    df = catalog.csv_scan(spark, path, "id int, valor double, nome string")
    rows = sorted(df.collect())
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[1].valor is None and rows[1].nome == "João"


def test_flatten_and_json(spark):
    df = spark.createDataFrame([(1, ("Rua A", ("-1.5", "2.0")), [1, 2])],
                               "id long, Address struct<street: string, Geo: struct<lat: string, lng: string>>, tags array<int>")
    flat = flatten_structs(df, renames={"address_geo_lat": "lat"})
    assert flat.columns == ["id", "address_street", "lat", "address_geo_lng", "tags"]
    js = nested_to_json(df).head()
    assert js.Address == '{"street":"Rua A","Geo":{"lat":"-1.5","lng":"2.0"}}' and js.tags == "[1,2]"


def test_audit_union_and_layer_counts(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2,)], "id int")
    u = union_by_name(a, b)
    assert sorted(u.collect(), key=lambda r: r.id)[1].v is None
    stamped = audit_columns(a, "landing", "vendas", "job", "test", load_time="2025-01-01 00:00:00")
    assert stamped.head()._source == "landing" and strip_audit(stamped).columns == ["id", "v"]
    counts = {r.table_name: r.row_count for r in catalog.layer_counts({"a": a, "u": u}).collect()}
    assert counts == {"a": 1, "u": 2}


def test_catalog_tables_and_sql_over_views(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0)], "id int, v double")
    t = catalog.managed_table(df, "default.vesta_catalog_test")
    assert t.count() == 2
    r = catalog.replace_table_as(spark, "default.vesta_ctas_test",
                                 "SELECT id FROM default.vesta_catalog_test WHERE v > 6")
    assert [x.id for x in r.collect()] == [2]
    got = catalog.sql_over_view(spark, "SELECT sum(v) AS s FROM (SELECT * FROM t WHERE id > 0)", t=df)
    assert got.head().s == 12.0
    import pytest

    with pytest.raises(catalog.MissingTable):
        catalog.read_required(spark, ["default.vesta_catalog_test", "default.nope_table"])
    layers = catalog.layer_catalog(spark, ["vesta_layer_test"])
    assert layers.count() == 0


def test_promote_layer_gates_and_replaces_the_day(spark, scratch):
    import pytest

    from vesta.operators.quality import GateFailed, Rule
    from vesta.plans.layers import promote_layer

    src, dst = os.path.join(scratch, "bronze-l"), os.path.join(scratch, "silver-l")
    rows = [(1, "a", 1), (1, "b", 2), (2, "c", 1)]
    df = spark.createDataFrame(rows, "id int, v string, seq int")
    df.write.mode("overwrite").parquet(os.path.join(src, "load_date=2026-02-03"))
    out = promote_layer(spark, src, dst, "2026-02-03", ["id"], ["seq"],
                        rules=[Rule("min_count"), Rule("unique", "id")])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "b"), (2, "c")]
    with pytest.raises(GateFailed):
        promote_layer(spark, src, dst, "2026-02-03", [], [], rules=[Rule("unique", "id")])


def test_impute_mode(spark):
    from vesta.operators.encoding import fit_modes, impute_mode

    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    modes = fit_modes(df, ["c"])
    assert modes == {"c": "b"}
    assert [r.c for r in impute_mode(df, modes).collect()] == ["a", "b", "b", "b"]
