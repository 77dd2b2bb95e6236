from vesta.operators.quality import Check, Rule, evaluate_gate, run_checks

TXN_SCHEMA = ("transaction_id string, cliente_nome string, cliente_cpf string, cliente_email string, "
              "produto string, categoria string, quantidade int, preco_unitario double, "
              "valor_total double, status string, data_transacao string, loja_id string, "
              "regiao string, parcelas int, desconto_pct double")


def _row(tid="T1", nome="Ana", email="ana@x.test", qtd=1, valor=10.0, status="APROVADO"):
    # Made-up customers for the test.
    return (tid, nome, "000.000.000-00", email, "P", "C", qtd, valor, valor, status,
            "2025-07-01 00:00:00", "LJ-1", "Sul", 1, 0.0)


def test_checks_share_one_aggregate_and_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "a@b.co"), (1, None), (2, "bad")], "id int, email string")
    res = {r.check: r for r in run_checks(df, [
        Check("row_count", minimum=5), Check("not_null", "email"), Check("unique", "id"),
        Check("regex", "email", severity="WARNING"), Check("not_null", "nope")]).collect()}
    assert res["row_count"].status == "FAIL"
    assert res["not_null:email"].violations == 1
    assert res["unique:id"].violations == 1
    assert res["regex:email"].status == "WARN"
    assert res["not_null:nope"].status == "FAIL"
    ok, failed = evaluate_gate(df, [Rule("min_count"), Rule("regex", "email", critical=False)])
    assert ok and failed == ["regex:email"]
