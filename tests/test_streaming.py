import datetime as dt

from pyspark.sql import functions as F

from vesta.streaming import messages as M
from vesta.streaming import windows as W

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _enriched(spark, rows):
    # rows: (txn, user, seconds, arrival rank)
    data = [(t, u, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=100 + a), 0, a, 10.0,
             False) for t, u, s, a in rows]
    return spark.createDataFrame(data, "transaction_id string, user_id string, event_time timestamp, "
                                       "process_time timestamp, kpartition int, koffset long, "
                                       "valor double, suspeita_fraude boolean")


def test_velocity_example(spark):
    secs = [0, 10, 20, 30, 40, 60, 61]
    df = _enriched(spark, [(f"t{s}", "u1", s, i) for i, s in enumerate(secs)]
                   + [("other", "u2", 61, 99)])
    got = sorted((r.transaction_id, r.n_eventos) for r in W.velocity_alerts(df).collect())
    assert got == [("t60", 6), ("t61", 6)]


def test_velocity_ties_count_only_earlier_arrivals(spark):
    df = _enriched(spark, [(f"t{i}", "u1", 5, i) for i in range(7)])
    got = sorted((r.transaction_id, r.n_eventos) for r in W.velocity_alerts(df).collect())
    assert got == [("t5", 6), ("t6", 7)]


def test_trailing_window_crosses_bucket_boundaries(spark):
    secs = [55, 58, 61, 84, 89, 130]
    df = _enriched(spark, [(f"t{s}", f"u{s}", s, i) for i, s in enumerate(secs)])
    got = {r.transaction_id: r.n_eventos for r in W.trailing_metrics(df).collect()}
    want = {f"t{s}": sum(1 for x in secs if s - 30 <= x <= s) for s in secs}
    assert got == want


def test_lateness_example(spark):
    secs = [100, 95, 94, 59, 150, 61, 151, 62]
    rows = [("topic", f"x{i}", 0, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "topic string, txn_id string, kpartition int, koffset long, "
                                     "event_time timestamp")
    got = [r.estado for r in W.classify_lateness(df).orderBy("koffset").collect()]
    assert got == ["ON_TIME", "ON_TIME", "LATE", "DROPPED", "ON_TIME", "LATE", "ON_TIME", "DROPPED"]


def _messages(spark, values):
    rows = [("t", 0, i, "k", v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, M.TOPIC_SCHEMA)


def test_dead_letters_classify_each_error(spark):
    # Made-up topic payloads for the test, including a truncated message.
    vals = ['{"txn_id": "a", "usr": "1", "val": 10.5, "ts": 1772409770424, "cat": "joias"}',
            '{"txn_id": "b", "usr": "1", "val": "10.5", "ts": 1772409770424}',
            '{"txn_id": "c", "usr": "1", "val": true, "ts": 1772409770424}',
            '{"txn_id": "d", "usr": "1", "val": null, "ts": 1772409770424}',
            '{"txn_id": "e", "usr": "1", "ts": 1772409770424}',
            '{"txn_id": "f", "usr": "1", "val": 5', '[1, 2]']
    got = [r.erro for r in M.dead_letter_routing(_messages(spark, vals)).orderBy("koffset").collect()]
    assert got == [None, "TypeError", "TypeError", "ValueError", "ValueError", "ParseError",
                   "ParseError"]
    dec = M.decode(_messages(spark, vals)).collect()
    assert [r.txn_id for r in dec] == ["a"] and dec[0].val == 10.5


def test_first_arrival_wins_and_report_rate(spark):
    vals = ['{"txn_id": "%s", "usr": "1", "val": 1, "ts": 1772409770424, "pid": "p"}' % t
            for t in ["a", "a", "a", "b", "b", "b", "c", "c", "c", "d", "d", "d", "e", "e", "e"]]
    dec = M.decode(_messages(spark, vals))
    firsts = {r.txn_id: r.koffset for r in M.first_arrivals(dec).collect()}
    assert firsts == {"a": 0, "b": 3, "c": 6, "d": 9, "e": 12}
    rep = M.dedup_report(dec).head()
    assert (rep.unicas, rep.duplicadas, rep.taxa_duplicacao) == (5, 10, 66.7)


def test_enrich_boundaries(spark):
    vals = ['{"txn_id": "a", "usr": "7", "val": 5000, "ts": 1772409770424}',
            '{"txn_id": "b", "usr": "7", "val": 5000.01, "ts": 1772409770424, "cat": "joias"}']
    out = {r.transaction_id: r for r in M.enrich(M.decode(_messages(spark, vals))).collect()}
    assert out["a"].faixa_valor == "GRANDE" and not out["a"].suspeita_fraude
    assert out["a"].categoria == "desconhecida" and out["a"].nivel_risco == "MEDIO"
    assert out["b"].suspeita_fraude and out["b"].nivel_risco == "MUITO_ALTO"
    assert out["a"].user_id == "usr_7"


def test_stream_job_equals_batch_and_restart_changes_nothing(spark, small, scratch):
    import os

    from vesta.streaming import job, queries

    out = os.path.join(scratch, "stream-job")
    j = job.StreamJob(spark, out)
    first = {r.sink: r.linhas for r in j.run(small).collect()}
    second = {r.sink: r.linhas for r in j.run(small).collect()}
    assert first == second
    assert first["enriched"] == queries.run_stream_enrich(spark, small).count()
    assert first["velocity_alerts"] == queries.run_velocity_alerts(spark, small).count()
    assert first["window_metrics"] == queries.run_tumbling_window_metrics(spark, small).count()
    assert first["dead_letters"] == queries.run_dead_letter_routing(spark, small) \
        .filter(F.col("erro").isNotNull()).count()


def test_lateness_stream_keeps_the_maximum_across_batches(spark, scratch):
    import os

    from vesta.streaming import stateful

    secs = [100, 95, 94, 59, 150, 61, 151, 62]
    rows = [("topic", f"x{i}", 0, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    schema = "topic string, txn_id string, kpartition int, koffset long, event_time timestamp"
    src = os.path.join(scratch, "lateness-src")
    spark.createDataFrame(rows[:4], schema).coalesce(1).write.mode("overwrite").parquet(src + "/a")
    spark.createDataFrame(rows[4:], schema).coalesce(1).write.mode("overwrite").parquet(src + "/b")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    rows = stateful.write_lateness(stream, os.path.join(scratch, "lateness-out"))
    got = [r.estado for r in rows.orderBy("koffset").collect()]
    assert got == ["ON_TIME", "ON_TIME", "LATE", "DROPPED", "ON_TIME", "LATE", "ON_TIME", "DROPPED"]


def test_topic_stored_as_a_folder_streams_all_rows(spark, small, scratch):
    import os

    from vesta.streaming.messages import read_topic

    tables = os.path.join(scratch, "topic_folder")
    batch = read_topic(spark, small)
    batch.repartition(3).write.parquet(os.path.join(tables, "txn_messages.parquet"))
    out = os.path.join(scratch, "topic_rows")
    (read_topic(spark, tables, stream=True).writeStream.format("parquet").trigger(availableNow=True)
     .option("checkpointLocation", out + "_state").start(out).awaitTermination())
    assert spark.read.parquet(out).count() == batch.count()


def test_stream_job_over_late_batches_equals_batch(spark, scratch):
    import os

    from vesta.streaming import job

    # Made-up payloads: (id, second); the first batch holds only a truncated message.
    batches = [[], [("a", 0), ("b", 10), ("c", 20), ("d", 50), ("e", 55), ("f", 58), ("g", 59)],
               [("a", 0), ("late", 5), ("h", 115)], [("later", 57), ("c", 20)]]
    tables = os.path.join(scratch, "late_topic")
    topic = os.path.join(tables, "txn_messages.parquet")
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    runner = job.StreamJob(spark, os.path.join(scratch, "late_job"))
    offset = 0
    for batch in batches:
        values = ['{"txn_id": "%s", "usr": "1", "val": 1, "ts": %d}' % (t, 1000 * (start + s))
                  for t, s in batch] or ['{"txn_id": "x", "usr']
        rows = [("t", 0, offset + i, "k", v, T0 + dt.timedelta(seconds=200 + offset + i))
                for i, v in enumerate(values)]
        offset += len(rows)
        spark.createDataFrame(rows, M.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        counts = {r.sink: r.linhas for r in runner.run(tables).collect()}

    whole = M.enrich(M.first_arrivals(M.decode(M.read_topic(spark, tables))), keep_coordinates=True)

    def rows_of(df, *columns):
        return sorted(tuple(r) for r in df.select(*columns).collect())

    alert = ("transaction_id", "user_id", "event_time", "n_eventos")
    want = rows_of(W.velocity_alerts(whole), *alert)
    assert len(want) > 2 and rows_of(runner.read("velocity_alerts"), *alert) == want
    assert rows_of(runner.read("enriched"), *whole.columns) == rows_of(whole, *whole.columns)
    metrics = W.tumbling_metrics(whole)
    assert rows_of(runner.read("window_metrics"), *metrics.columns) == rows_of(metrics, *metrics.columns)
    assert counts == {"dead_letters": 1, "enriched": 10, "fraud_alerts": 0,
                      "window_metrics": metrics.count(), "velocity_alerts": len(want)}


def test_published_topics_keep_order_and_offsets(spark, scratch):
    import json
    import os

    from vesta.streaming import topics

    # Made-up payloads: (id, user, amount) in four deliveries, with replays of earlier ones.
    batches = [[(f"t{i}", i % 5, 9000 * (i % 3)) for i in range(40)], [("t3", 3, 0), ("t40", 1, 9000)],
               [("t40", 1, 9000), ("t41", 2, 1), ("t42", 1, 2)]]
    tables = os.path.join(scratch, "published_source")
    runner = topics.TopicPublisher(spark, os.path.join(scratch, "published"))
    start, offset, before = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()), 0, {}
    for batch in batches:
        rows = []
        for txn, user, amount in batch:
            number = int(txn[1:])
            value = json.dumps({"txn_id": txn, "usr": str(user), "val": amount, "ts": 1000 * (start + number)})
            rows.append(("t", user % 2, offset, str(user), value, T0 + dt.timedelta(seconds=200 + offset)))
            offset += 1
        spark.createDataFrame(rows, M.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(tables, "txn_messages.parquet"))
        found = runner.run(tables).collect()
        places = {(r.topic, r.transaction_id): (r.kpartition, r.koffset) for r in found}
        assert len(places) == len(found) and before.items() <= places.items()
        before = places
    assert {t for topic, t in before if topic == topics.ENRICHED} == {f"t{i}" for i in range(43)}
    assert {t for topic, t in before if topic == topics.ALERTS} == {f"t{i}" for i in [*range(40)] if i % 3} | {"t40"}
    by_partition, by_key = {}, {}
    for r in found:
        by_partition.setdefault((r.topic, r.kpartition), []).append(r.koffset)
        by_key.setdefault((r.topic, r.msg_key), []).append((r.koffset, int(r.transaction_id[1:]), r.kpartition))
        assert json.loads(r.msg_value)["transaction_id"] == r.transaction_id
    assert all(sorted(x) == list(range(len(x))) for x in by_partition.values())
    for sent in by_key.values():
        assert len({p for *_, p in sent}) == 1 and [t for _, t, _ in sorted(sent)] == sorted(t for _, t, _ in sent)
    assert runner.alerts.read({0: 3}).count() == runner.alerts.read().count() - 3


def test_messages_of_one_partition_are_written_by_many_tasks(spark, scratch):
    import json
    import os

    from vesta.streaming import stateful, topics

    # Made-up payloads, all suspicious, so that all go to the one partition of the alerts.
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    rows = [("t", 0, i, "u", json.dumps({"txn_id": f"t{i}", "usr": f"u{i % 9}", "val": 9000, "ts": 1000 * (start + i)}),
             T0 + dt.timedelta(seconds=i)) for i in range(400)]
    tables = os.path.join(scratch, "spread_source")
    spark.createDataFrame(rows, M.TOPIC_SCHEMA).write.parquet(os.path.join(tables, "txn_messages.parquet"))
    publisher = topics.TopicPublisher(spark, os.path.join(scratch, "spread"))
    publisher.run(tables)
    files = spark.read.parquet(publisher.alerts.messages).groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == 400 and max(f["count"] for f in files) < 300

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stateful.tasks_for(spark, 1000, per_task=10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_state_forgets_old_transactions(spark, scratch):
    import os

    from vesta.streaming import stateful

    schema = "topic string, kpartition int, koffset long, broker_time timestamp, msg_key string, txn_id string, " \
             "usr string, cat string, val double, event_time timestamp, src string, pid string, seq long"
    source, out = os.path.join(scratch, "forget_source"), []
    columns = [c.split()[0] for c in schema.split(", ")]
    for day in range(12):
        made_up = {"topic": "t", "kpartition": 0, "koffset": day, "broker_time": T0 + dt.timedelta(days=day),
                   "txn_id": f"x{day // 2}", "event_time": T0 + dt.timedelta(days=day // 2 * 2)}
        row = tuple(made_up.get(c) for c in columns)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        query = (stateful.first_arrivals_stream(stream, "3 days").writeStream.outputMode("update")
                 .foreachBatch(lambda df, _: out.extend(r.txn_id for r in df.collect()))
                 .option("checkpointLocation", source + "_state").trigger(availableNow=True).start())
        query.awaitTermination()
    assert out == [f"x{i}" for i in range(6)]
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 3


def test_trailing_windows_equal_a_plain_window(spark):
    import random

    rng = random.Random(9)
    rows = [(f"x{i}", f"u{min(i % 7, 3)}", i % 5 != 0, float(i % 9) if i % 11 else None,
             T0 + dt.timedelta(seconds=rng.choice([rng.randrange(40), 3000 + rng.randrange(3)])),
             T0 + dt.timedelta(seconds=4000 + rng.randrange(50)), i % 3, i) for i in range(600)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, suspeita_fraude boolean, valor double, "
                                     "event_time timestamp, process_time timestamp, kpartition int, koffset long").repartition(6)

    def window(row, others, seconds):
        order = row[4:8]
        return [o for o in others if o[4] >= row[4] - dt.timedelta(seconds=seconds) and o[4:8] <= order]

    got = {r.transaction_id: r for r in W.trailing_metrics(df).collect()}
    assert len(got) == len(rows)
    for row in rows:
        own, r = window(row, rows, 30), got[row[0]]
        values = [o[3] for o in own if o[3] is not None]
        assert (r.n_eventos, r.valor_total) == (len(own), sum(values)) and r.window_end == row[4]
        assert r.valor_medio == (sum(values) / len(values) if values else None)
        assert abs(r.taxa_suspeitas - 100 * sum(o[2] for o in own) / len(own)) <= 0.05001
    alerts = {r.transaction_id: r.n_eventos for r in W.velocity_alerts(df, 10, 5).collect()}
    counts = {row[0]: len(window(row, [o for o in rows if o[1] == row[1]], 10)) for row in rows}
    assert alerts == {i: n for i, n in counts.items() if n > 5}


def test_windows_are_written_once_when_they_close(spark, scratch):
    import os

    from vesta.streaming.queries import write_closed_windows

    # Made-up payloads: (id, second). "late" belongs to a window that closed in the second run.
    runs = [[("a", 0), ("b", 59), ("b", 59), ("c", 61)], [("a", 0), ("d", 40), ("e", 200)], [("late", 10), ("f", 175), ("g", 400)], []]
    tables, out = os.path.join(scratch, "closing_topic"), os.path.join(scratch, "closing")
    start, offset, found = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 * 60, 0, []
    for run in runs:
        rows = [("t", 0, offset + i, "k", '{"txn_id": "%s", "usr": "1", "val": 1, "ts": %d}' % (t, 1000 * (start + s)), T0)
                for i, (t, s) in enumerate(run)]
        offset += len(rows)
        if rows:
            spark.createDataFrame(rows, M.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(
                os.path.join(tables, "txn_messages.parquet"))
        windows = write_closed_windows(spark, tables, out).selectExpr(
            f"unix_seconds(window_start) - {start} AS at", "eventos", "soma").collect()
        found.append(sorted(map(tuple, windows)))
    assert found == [[], [(0, 3, 3.0), (60, 1, 1.0)], [(0, 3, 3.0), (60, 1, 1.0), (120, 1, 1.0), (180, 1, 1.0)],
                     [(0, 3, 3.0), (60, 1, 1.0), (120, 1, 1.0), (180, 1, 1.0)]]


def test_decoded_stream_equals_batch_and_resumes(spark, small, scratch):
    import os

    from vesta.streaming.queries import run_stream_running_totals, write_decoded

    out = os.path.join(scratch, "decoded_stream")
    whole = M.decode(M.read_topic(spark, small))
    for _ in range(2):
        got = write_decoded(spark, small, out)
        assert got.columns == whole.columns and got.count() == whole.count() and got.exceptAll(whole).isEmpty()
    totals, plain = run_stream_running_totals(spark, small).head(), M.running_totals(M.read_topic(spark, small)).head()
    assert totals.mensagens == plain.mensagens and abs(totals.valor_total - plain.valor_total) < 0.01
