"""Event-time windows over enriched transactions.

Trailing windows ("every event, the 30 s up to it") have no partition key, and the per-user
velocity rule has a user that sends a tenth of all messages. Both are differences of running
totals, which are computed over ranges of equal size in time order. Ties on event time are
resolved by arrival order (broker time, partition, offset): a later arrival with the same
event time does not count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.functions.money import as_money, half_up_exact, money_avg, money_sum
from vesta.operators.ordered import running_aggregates
from vesta.streaming.messages import TOPIC_SQL

ARRIVAL = ["process_time", "kpartition", "koffset"]


def floor_time(col: str, seconds: int):
    """Start of the epoch-aligned window of ``seconds`` holding the timestamp."""
    us = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(col) / F.lit(us)) * us).cast("bigint"))


def tumbling_metrics(enriched: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per epoch-aligned window: count, total, mean, max, top category, suspicious."""
    g = enriched.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count("*").alias("total_txns"), money_sum("valor").alias("valor_total"),
        money_avg("valor").alias("valor_medio"), F.max("valor").alias("valor_max"),
        F.mode("categoria", True).alias("categoria_top"),
        F.count_if(F.col("suspeita_fraude")).alias("suspeitas"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_txns", "valor_total", "valor_medio", "valor_max", "categoria_top",
                    "suspeitas")


def trailing_counts(df: DataFrame, keys: Sequence[str], window_s: int,
                    measures: dict[str, Column]) -> DataFrame:
    """For each event e, sums over events f of the same ``keys`` with event_time in
    [t - window, t] where f's event time < t, or equal to t and f arrived no later than e.
    ``measures`` maps a name to the column to sum, of an exact type.

    The sum of a window is the running total at its event less that just before its start.
    So each event enters one common order twice, at both ends of its window. That order is cut
    into ranges of equal size, and however many events a window holds, none is copied to
    another's.
    """
    at = F.unix_micros("event_time")
    values = [c.alias(n) for n, c in measures.items()]
    nothing = [F.lit(0).cast(f.dataType).alias(f.name) for f in df.select(*values).schema]
    ends = F.array(F.struct(at.alias("_at"), F.lit(1).alias("_end"), *values),
                   F.struct((at - window_s * 1_000_000).alias("_at"), F.lit(0).alias("_end"), *nothing))
    others = F.struct(*[c for c in df.columns if c not in (*keys, *ARRIVAL)])
    rows = df.select(*keys, *ARRIVAL, others.alias("_event"), F.inline(ends))
    rows = rows.withColumn("_event", F.when(F.col("_end") == 1, F.col("_event")))
    run = running_aggregates(rows, ["_at", "_end", *ARRIVAL], {f"_{n}": ("sum", F.col(n)) for n in measures},
                             keys, include_ties=False)
    sign = F.when(F.col("_end") == 1, 1).otherwise(-1)
    return (run.groupBy(*keys, *ARRIVAL)
            .agg(F.any_value("_event", True).alias("_event"),
                 *[F.sum(F.col(f"_{n}") * sign).alias(n) for n in measures])
            .select(*keys, *ARRIVAL, "_event.*", *measures))


def trailing_metrics(enriched: DataFrame, window_s: int = 30) -> DataFrame:
    """One row per event: statistics of all events in the window up to it."""
    t = trailing_counts(enriched, [], window_s, {
        "n_eventos": F.lit(1),
        "valor_total": F.coalesce(as_money("valor"), F.lit(0)),
        "_n_val": F.col("valor").isNotNull().cast("int"),
        "_susp": F.col("suspeita_fraude").cast("int")})
    total = F.col("valor_total").cast("double")
    return t.select(
        "transaction_id", F.col("event_time").alias("window_end"),
        F.col("n_eventos").cast("bigint").alias("n_eventos"), total.alias("valor_total"),
        F.try_divide(total, "_n_val").alias("valor_medio"),
        half_up_exact(F.col("_susp") * 100.0 / F.col("n_eventos"), 1).alias("taxa_suspeitas"),
        (F.col("n_eventos") / F.lit(float(window_s))).alias("eventos_por_sec"))


def velocity_alerts(enriched: DataFrame, window_s: int = 60, limit: int = 5) -> DataFrame:
    """An alert for every event whose user has more than ``limit`` events in the
    window up to it. A hot user's events are spread over several tasks."""
    t = trailing_counts(enriched, ["user_id"], window_s, {"n_eventos": F.lit(1)})
    return t.filter(F.col("n_eventos") > limit).select(
        F.lit("ALTA_FREQUENCIA").alias("alert_type"), "user_id", "transaction_id",
        "event_time", F.col("n_eventos").cast("bigint").alias("n_eventos"))


def event_vs_processing(enriched: DataFrame, size_s: int = 60) -> DataFrame:
    """Per-minute totals by event time and by processing time, and their gap.

    Each row is emitted once per time domain and aggregated once, so both totals
    come from a single shuffle.
    """
    both = enriched.select("valor", F.explode(F.array(
        F.struct(F.lit("e").alias("d"), floor_time("event_time", size_s).alias("janela")),
        F.struct(F.lit("p").alias("d"), floor_time("process_time", size_s).alias("janela"))))
        .alias("x")).select("valor", "x.d", "x.janela")
    g = both.groupBy("janela").agg(
        F.coalesce(money_sum(F.when(F.col("d") == "e", F.col("valor"))), F.lit(0.0))
         .alias("soma_evento"),
        F.coalesce(money_sum(F.when(F.col("d") == "p", F.col("valor"))), F.lit(0.0))
         .alias("soma_processamento"))
    diff = F.col("soma_evento") - F.col("soma_processamento")
    return g.select("janela", "soma_evento", "soma_processamento", diff.alias("diferenca"),
                    (F.abs(diff) > 0.01).alias("divergente"))


def classify_lateness(unique: DataFrame, window_s: int = 60, tolerance_s: int = 30,
                      grace_s: int = 5, newest: DataFrame | None = None) -> DataFrame:
    """ON_TIME / LATE / DROPPED against a per-partition running maximum event time.

    ``newest(topic, kpartition, newest)`` has the newest event times before these rows, if any.

    The running maximum in offset order is computed range-partitioned within each
    topic partition, so a partition is not processed by a single task.
    """
    base = unique.select("topic", "txn_id", "kpartition", "koffset", "event_time",
                         F.unix_micros("event_time").alias("_t"))
    run = running_aggregates(base, ["koffset"], {"_m": ("max", F.col("_t"))},
                             ["topic", "kpartition"], include_ties=False)
    if newest is not None:
        run = (run.join(newest, ["topic", "kpartition"], "left")
               .withColumn("_m", F.greatest("_m", F.unix_micros("newest"))))
    w_us, tol_us, grace_us = window_s * 10**6, tolerance_s * 10**6, grace_s * 10**6
    start_us = F.floor(F.col("_t") / w_us) * w_us
    estado = (F.when(start_us + w_us < F.col("_m") - tol_us, "DROPPED")
               .when(F.col("_t") < F.col("_m") - grace_us, "LATE").otherwise("ON_TIME"))
    return run.select("txn_id", "kpartition", "koffset", "event_time",
                      F.timestamp_micros(start_us.cast("bigint")).alias("window_start"),
                      F.timestamp_micros(F.col("_m")).alias("watermark_max"),
                      F.floor((F.col("_m") - F.col("_t")) / 1000).cast("bigint").alias("atraso_ms"),
                      estado.alias("estado"))


def watermarked_totals(lateness: DataFrame, unique: DataFrame) -> DataFrame:
    kept = lateness.filter(F.col("estado").isin("ON_TIME", "LATE")) \
                   .join(unique.select("txn_id", "val"), "txn_id")
    return kept.groupBy("window_start").agg(
        F.count("*").alias("eventos"), money_sum("val").alias("soma"),
        F.count_if(F.col("estado") == "LATE").alias("atrasados"))


def lateness_totals(lateness: DataFrame) -> DataFrame:
    return lateness.groupBy("estado").agg(F.count("*").alias("linhas"))


def closed_windows(stream: DataFrame, size: str = "60 seconds", tolerance: str = "30 seconds") -> DataFrame:
    """Totals of event-time windows by the engine's own watermark; for append mode.

    A window is written once, when the watermark (the newest event time less ``tolerance``) has
    passed its end. The watermark moves between micro-batches: rows that are older than it when
    their batch begins are dropped. ``classify_lateness`` judges each row by the events before
    it in its partition instead, so it can drop rows that are accepted here.
    """
    unique = stream.withWatermark("event_time", tolerance).dropDuplicatesWithinWatermark(["txn_id"])
    return (unique.groupBy(F.window("event_time", size).alias("w"))
            .agg(F.count("*").alias("eventos"), money_sum("val").alias("soma"))
            .select(F.col("w.start").alias("window_start"), "eventos", "soma"))


# Reference SQL (DuckDB) for the windows, on the views of the topic's SQL.
TUMBLING_METRICS_SQL = TOPIC_SQL + """,
w AS (SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time, TIMESTAMP '1970-01-01') AS s FROM n),
top AS (SELECT s, categoria FROM w GROUP BY s, categoria
        QUALIFY 1 = row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, categoria)),
g AS (SELECT s, count(*) AS total, sum(CAST(valor AS DECIMAL(28,6))) AS valor,
             sum(CAST(round(valor * 1000000) AS HUGEINT)) AS micro, count(valor) AS valores,
             max(valor) AS maior, count(*) FILTER (WHERE suspeita_fraude) AS suspeitas
      FROM w GROUP BY s)
SELECT s AS window_start, s + INTERVAL 10 SECONDS AS window_end, total AS total_txns,
       round(valor, 2)::DOUBLE AS valor_total,
       ((2 * micro + 10000 * valores) // (20000 * valores) / 100.0)::DOUBLE AS valor_medio,
       maior AS valor_max, categoria AS categoria_top, suspeitas
FROM g JOIN top USING (s)
"""

EVENT_VS_PROCESSING_SQL = TOPIC_SQL + """,
b AS (SELECT event_time AS t, CAST(valor AS DECIMAL(28,6)) AS e, 0 AS p FROM n
      UNION ALL SELECT process_time, 0, CAST(valor AS DECIMAL(28,6)) FROM n),
g AS (SELECT time_bucket(INTERVAL 60 SECONDS, t, TIMESTAMP '1970-01-01') AS janela,
             round(sum(e), 2)::DOUBLE AS e, round(sum(p), 2)::DOUBLE AS p FROM b GROUP BY janela)
SELECT janela, e AS soma_evento, p AS soma_processamento, e - p AS diferenca,
       abs(e - p) > 0.01 AS divergente FROM g
"""

_LATENESS_SQL = TOPIC_SQL + """,
m AS (SELECT *, time_bucket(INTERVAL 60 SECONDS, event_time, TIMESTAMP '1970-01-01') AS s,
             max(event_time) OVER (PARTITION BY kpartition ORDER BY koffset
                                   ROWS UNBOUNDED PRECEDING) AS newest FROM u),
l AS (SELECT *, CASE WHEN s + INTERVAL 60 SECONDS < newest - INTERVAL 30 SECONDS THEN 'DROPPED'
                     WHEN event_time < newest - INTERVAL 5 SECONDS THEN 'LATE'
                     ELSE 'ON_TIME' END AS estado FROM m)
"""

LATENESS_SQL = _LATENESS_SQL + """
SELECT txn_id, kpartition, koffset, event_time, s AS window_start, newest AS watermark_max,
       epoch_ms(newest) - epoch_ms(event_time) AS atraso_ms, estado
FROM l
"""

WATERMARKED_TOTALS_SQL = _LATENESS_SQL + """
SELECT s AS window_start, count(*) AS eventos, round(sum(CAST(val AS DECIMAL(28,6))), 2)::DOUBLE AS soma,
       count(*) FILTER (WHERE estado = 'LATE') AS atrasados
FROM l WHERE estado <> 'DROPPED' GROUP BY s
"""
