import os

from pyspark.sql import functions as F

from vesta.plans import cdc, medallion, merges, web_orders
from vesta.sources.tables import read_table


def test_medallion_counts_match_the_queries(spark, small, scratch):
    out = os.path.join(scratch, "medallion")
    counts = {(r.layer, r.table_name): r.row_count
              for r in medallion.medallion_job(spark, small, out).collect()}
    assert len(counts) == 6
    assert counts[("bronze", "vendas")] == medallion.run_sale_events_bronze(spark, small).count()
    assert counts[("silver", "vendas")] == medallion.run_silver_sales(spark, small).count()
    rerun = {(r.layer, r.table_name): r.row_count
             for r in medallion.medallion_job(spark, small, out).collect()}
    assert rerun == counts


def test_web_orders_job_reconciles(spark, small, scratch):
    out = os.path.join(scratch, "web")
    orders = read_table(spark, small, "web_orders")
    counts = {r.etapa: r.linhas for r in web_orders.web_orders_etl_job(spark, orders, out).collect()}
    valid, _ = web_orders.split_orders(orders)
    assert counts["bronze"] == counts["quarentena"] + valid.count()
    assert counts["silver"] == web_orders.web_orders_cleanse(orders).count()


def _day_file(spark, landing, day, delivery, rows):
    return landing.limit(rows).withColumn("anomesdia", F.lit(day)) \
        .withColumn("entrega", F.lit(delivery).cast("bigint"))


def test_monthly_merges_end_in_the_tables_of_one_pass(spark, small, scratch):
    customers = read_table(spark, small, "customer_cdc")
    sales = read_table(spark, small, "sale_change_log")
    out = os.path.join(scratch, "merges")
    report = merges.change_merge_job(customers, sales, out).collect()
    for table, live, whole in [
            ("clientes", cdc.live_customers, cdc.customer_cdc_merge(customers)),
            ("vendas", medallion.live_sales, medallion.sales_current_state(sales))]:
        rows = [r for r in report if r.tabela == table]
        total = 0
        for r in rows:
            total += r.inseridos - r.removidos
            assert r.linhas == total
        state = spark.read.parquet(os.path.join(out, table, f"state_{(len(rows) - 1) % 2}"))
        assert sorted(map(repr, live(state).collect())) == sorted(map(repr, whole.collect()))


def test_merges_read_their_feed_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def month(text):
        read.add(1)
        return text

    # Odd months too: an empty one, one that reads like a number, and one that is no file name.
    rows = [(1, "2025-02", "a"), (2, "", "b"), (3, "2025-02", None), (4, "07", "c"), (4, "07", "c"), (5, "a/b= %", "d")]
    feed = merges.Feed("plain", "id", spark.createDataFrame(rows, "id int, month string, v string")
                       .withColumn("lote", F.udf(month)("month")).drop("month"),
                       lambda state, batch: (batch if state is None else state.union(batch)).distinct(), lambda state: state)
    out = os.path.join(scratch, "read_once")
    for _ in range(2):
        assert merges.merge_by_month(feed, out) == [
            ("plain", "", 1, 0, 0, 1), ("plain", "07", 1, 0, 0, 2), ("plain", "2025-02", 2, 0, 0, 4), ("plain", "a/b= %", 1, 0, 0, 5)]
    assert read.value == 2 * len(rows)
    nothing = merges.Feed("nothing", "id", feed.changes.limit(0), feed.merge, feed.live)
    assert merges.merge_by_month(nothing, out) == []


def test_state_comparison_counts_inserts_updates_and_removals(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, None), (5, "e")], "id int, v string")
    assert tuple(merges.compare_states(before, after, "id").head()) == (1, 1, 1, 4)
