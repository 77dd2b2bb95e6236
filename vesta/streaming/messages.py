"""Per-message transforms of the transaction topic.

Every function here is stateless or a plain aggregate, so it accepts a batch
DataFrame or a streaming one (``readStream``) alike. Message values are JSON;
their field types are read with Spark's variant functions, so a number is told
apart from numeric text or a boolean without any Python code.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.money import money_sum, pct
from vesta.operators.dedup import first_per_key

TOPIC_SCHEMA = ("topic string, kpartition int, koffset bigint, msg_key string, "
                "msg_value string, broker_time timestamp")
COORDS = ["topic", "kpartition", "koffset"]
DECODED = ["topic", "kpartition", "koffset", "broker_time", "msg_key", "txn_id", "usr", "cat",
           "val", "event_time", "src", "pid", "seq"]

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

# Risk level per exact category text; any other category is MEDIO.
CATEGORY_RISK = {"joias": "MUITO_ALTO", "eletronicos": "ALTO", "viagens": "ALTO",
                 "roupas": "BAIXO", "alimentos": "BAIXO"}
FRAUD_LIMIT = 5000.0


def read_topic(spark: SparkSession, tables_dir: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic dump as a batch or as a file stream from the earliest offset."""
    path = os.path.join(tables_dir, "txn_messages.parquet")
    if not stream:
        return spark.read.schema(TOPIC_SCHEMA).parquet(path)
    r = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream reads folders: a table of one file is named within its own folder.
    files = spark.read.schema(TOPIC_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith("/txn_messages.parquet"):
        return r.option("pathGlobFilter", "txn_messages.parquet").parquet(tables_dir)
    return r.parquet(path)


# Every message field is parsed as a variant so its JSON type stays visible.
FIELDS_SCHEMA = ("txn_id variant, usr variant, cat variant, val variant, ts variant, "
                 "src variant, pid variant, seq variant, _corrupt string")
# Text that is not one JSON object (broken JSON, arrays, scalars) lands here.
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt"}


def _get(name: str, t: str) -> Column:
    return F.try_variant_get(F.col(f"_j.{name}"), "$", t)


def _type_of(name: str) -> Column:
    """JSON type of a field: NULL when absent, VOID for JSON null."""
    return F.schema_of_variant(F.col(f"_j.{name}"))


def classify(messages: DataFrame) -> DataFrame:
    """Parse each message once and attach its typed fields and its error kind.

    erro: ParseError (not a JSON object), ValueError (val, txn_id, usr or ts absent
    or null), TypeError (val not a JSON number, or ts not an integer), else NULL.
    """
    j = F.from_json("msg_value", FIELDS_SCHEMA, _CORRUPT)
    parsed = messages.select("*", j.alias("_j")).withColumn(
        "_obj", F.col("msg_value").isNotNull() & F.col("_j._corrupt").isNull())
    missing = F.lit(False)
    for name in ["val", "txn_id", "usr", "ts"]:
        missing = missing | (F.coalesce(_type_of(name), F.lit("VOID")) == "VOID")
    bad_type = ~_type_of("val").rlike(_NUMBER) | ~_type_of("ts").rlike(_INTEGER)
    erro = (F.when(~F.col("_obj"), "ParseError").when(missing, "ValueError")
             .when(bad_type, "TypeError"))
    return parsed.withColumn("erro", erro)


def _decoded_columns() -> list[Column]:
    return [*[F.col(c) for c in ["topic", "kpartition", "koffset", "broker_time", "msg_key"]],
            _get("txn_id", "string").alias("txn_id"), _get("usr", "string").alias("usr"),
            _get("cat", "string").alias("cat"), _get("val", "double").alias("val"),
            F.timestamp_millis(_get("ts", "bigint")).alias("event_time"),
            _get("src", "string").alias("src"), _get("pid", "string").alias("pid"),
            _get("seq", "bigint").alias("seq")]


def accepted(classified: DataFrame) -> DataFrame:
    """The typed columns of accepted messages.

    Written as ``inline`` of a one-element (or empty) array rather than a filter:
    a filter on the error column would be pushed below the parse and re-parse
    the JSON once per referenced field, while a generator keeps one parse.
    """
    row = F.when(F.col("erro").isNull(), F.array(F.struct(*_decoded_columns())))
    return classified.select(F.inline(row))


def decode(messages: DataFrame) -> DataFrame:
    """Valid messages as typed columns with their topic coordinates (replays kept)."""
    return accepted(classify(messages))


def dead_letter_routing(messages: DataFrame) -> DataFrame:
    """Every message with its error kind; accepted ones carry val x 1.1."""
    c = classify(messages)
    val = _get("val", "double")
    return c.select(*COORDS, "broker_time", "erro",
                    F.when(F.col("erro").isNull(), val * 1.1).alias("valor_processado"),
                    F.when(F.col("erro").isNotNull(), F.col("msg_value")).alias("payload"))


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """First arrival of each transaction id: smallest (broker_time, partition, offset).

    A grouped ``min_by`` combines partially before the shuffle, so a replay-heavy
    id never gathers all its copies in one task before reduction.
    """
    return first_per_key(decoded, ["txn_id"], ["broker_time", "kpartition", "koffset"],
                         keep=[c for c in DECODED if c != "txn_id"]).select(*DECODED)


def dedup_report(decoded: DataFrame) -> DataFrame:
    g = decoded.groupBy("pid").agg(F.count("*").alias("mensagens"),
                                   F.count_distinct("txn_id").alias("unicas"))
    g = g.withColumn("duplicadas", F.col("mensagens") - F.col("unicas"))
    return g.withColumn("taxa_duplicacao", pct("duplicadas", "mensagens", 1))


def idempotency_keys(decoded: DataFrame) -> DataFrame:
    """producer-sequence key, zero-padded to at least 6 digits."""
    key = F.when(F.col("pid").isNotNull() & F.col("seq").isNotNull(),
                 F.format_string("%s-%06d", F.col("pid"), F.col("seq")))
    return decoded.select("kpartition", "koffset", "txn_id", "pid", "seq", key.alias("chave"))


def risk_level(cat: Column) -> Column:
    expr = None
    for k, v in CATEGORY_RISK.items():
        expr = F.when(cat == k, v) if expr is None else expr.when(cat == k, v)
    return expr.otherwise("MEDIO")


def enrich(unique: DataFrame, keep_coordinates: bool = False) -> DataFrame:
    """Renamed fields, user prefix, defaults, risk, fraud flag, band, latency."""
    cat = F.coalesce(F.col("cat"), F.lit("desconhecida"))
    val = F.col("val")
    cols = [F.col("txn_id").alias("transaction_id"),
            F.concat(F.lit("usr_"), F.col("usr")).alias("user_id"),
            cat.alias("categoria"), val.alias("valor"),
            F.coalesce(F.col("src"), F.lit("desconhecido")).alias("canal"),
            risk_level(cat).alias("nivel_risco"),
            (val > F.lit(FRAUD_LIMIT)).alias("suspeita_fraude"),
            F.when(val < 50, "MICRO").when(val < 500, "PEQUENO").when(val < 5000, "MEDIO")
             .otherwise("GRANDE").alias("faixa_valor"),
            "event_time", F.col("broker_time").alias("process_time"),
            (F.unix_millis("broker_time") - F.unix_millis("event_time")).alias("latencia_ms")]
    if keep_coordinates:
        cols += ["kpartition", "koffset"]
    return unique.select(*cols)


def topic_records(df: DataFrame, key: str) -> DataFrame:
    """Rows as keyed JSON records (key, value), the shape a topic sink publishes; one
    key always maps to one topic partition."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def fraud_alerts(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("suspeita_fraude")).select(
        F.lit("FRAUDE_POTENCIAL").alias("alert_type"), "transaction_id", "user_id", "valor",
        "nivel_risco", "categoria", "event_time")


def alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("nivel_risco").agg(F.count("*").alias("alertas"),
                                             money_sum("valor").alias("valor_em_risco"))


def running_totals(messages: DataFrame) -> DataFrame:
    """Messages that parse as JSON objects, their amount total and mean (one row).

    One aggregate with conditional terms, so the JSON is parsed once per message.
    """
    c = classify(messages)
    is_obj = F.col("_obj")
    number = F.coalesce(_type_of("val").rlike(_NUMBER), F.lit(False))
    amount = F.when(is_obj & number, _get("val", "double")).otherwise(F.lit(0.0))
    g = c.agg(F.count_if(is_obj).alias("mensagens"),
              F.coalesce(F.sum(amount), F.lit(0.0)).alias("valor_total"))
    return g.withColumn("valor_medio", F.try_divide(F.col("valor_total"), F.col("mensagens")))


def partition_lag(messages: DataFrame, cutoff: str = "2026-03-05 00:00:00") -> DataFrame:
    """Per partition: messages, log-end offset, committed offset at ``cutoff``, lag."""
    before = F.col("broker_time") < F.lit(cutoff).cast("timestamp")
    g = messages.groupBy("topic", "kpartition").agg(
        F.count("*").alias("mensagens"), (F.max("koffset") + 1).alias("log_end_offset"),
        F.max(F.when(before, F.col("koffset"))).alias("_last"),
        F.min("koffset").alias("_first"))
    g = g.withColumn("committed_offset", F.coalesce(F.col("_last") + 1, F.col("_first")))
    lag = messages.join(g.select("topic", "kpartition", "committed_offset"),
                        ["topic", "kpartition"]) \
        .filter(F.col("koffset") >= F.col("committed_offset")) \
        .groupBy("topic", "kpartition").agg(F.count("*").alias("lag"))
    return g.join(lag, ["topic", "kpartition"], "left").select(
        "topic", "kpartition", "mensagens", "log_end_offset", "committed_offset",
        F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"))


# Reference SQL (DuckDB) for the partition lag report.
PARTITION_LAG_SQL = """
WITH g AS (
  SELECT topic, kpartition, count(*) AS mensagens, max(koffset) + 1 AS log_end_offset,
         coalesce(max(koffset) FILTER (WHERE broker_time < TIMESTAMP '2026-03-05 00:00:00') + 1,
                  min(koffset)) AS committed_offset
  FROM txn_messages GROUP BY topic, kpartition)
SELECT g.topic, g.kpartition, mensagens, log_end_offset, committed_offset,
       (SELECT count(*) FROM txn_messages m WHERE m.topic = g.topic
          AND m.kpartition = g.kpartition AND m.koffset >= g.committed_offset) AS lag
FROM g
"""

# Reference SQL (DuckDB) for the per-producer dedup report; validity is checked with
# DuckDB's own JSON type functions.
DEDUP_REPORT_SQL = """
WITH v AS (
  SELECT msg_value AS m FROM txn_messages
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.val') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(msg_value, '$.txn_id'), 'NULL') <> 'NULL'
    AND coalesce(json_type(msg_value, '$.usr'), 'NULL') <> 'NULL'
    AND json_type(msg_value, '$.ts') IN ('UBIGINT', 'BIGINT')),
d AS (SELECT json_extract_string(m, '$.pid') AS pid, json_extract_string(m, '$.txn_id') AS t FROM v)
SELECT pid, count(*) AS mensagens, count(DISTINCT t) AS unicas,
       count(*) - count(DISTINCT t) AS duplicadas,
       round(100.0 * (count(*) - count(DISTINCT t)) / count(*), 1) AS taxa_duplicacao
FROM d GROUP BY pid
"""

# Reference SQL (DuckDB) for the topic: valid messages (d), their first arrivals (u) and those
# enriched (n).
TOPIC_SQL = """
WITH v AS (
  SELECT kpartition, koffset, make_timestamp(epoch_us(broker_time)) AS broker_time, msg_value AS m
  FROM txn_messages
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.val') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(msg_value, '$.txn_id'), 'NULL') <> 'NULL'
    AND coalesce(json_type(msg_value, '$.usr'), 'NULL') <> 'NULL'
    AND json_type(msg_value, '$.ts') IN ('UBIGINT', 'BIGINT')),
d AS (
  SELECT kpartition, koffset, broker_time, m ->> '$.txn_id' AS txn_id, m ->> '$.usr' AS usr,
         m ->> '$.cat' AS cat, CAST(m ->> '$.val' AS DOUBLE) AS val,
         make_timestamp(CAST(m ->> '$.ts' AS BIGINT) * 1000) AS event_time,
         m ->> '$.src' AS src, m ->> '$.pid' AS pid, TRY_CAST(m ->> '$.seq' AS BIGINT) AS seq
  FROM v),
u AS (
  SELECT * FROM d QUALIFY 1 = row_number() OVER (
    PARTITION BY txn_id ORDER BY broker_time NULLS FIRST, kpartition, koffset)),
n AS (
  SELECT txn_id AS transaction_id, 'usr_' || usr AS user_id,
         coalesce(cat, 'desconhecida') AS categoria, val AS valor,
         coalesce(src, 'desconhecido') AS canal,
         CASE WHEN cat = 'joias' THEN 'MUITO_ALTO' WHEN cat IN ('eletronicos', 'viagens') THEN 'ALTO'
              WHEN cat IN ('roupas', 'alimentos') THEN 'BAIXO' ELSE 'MEDIO' END AS nivel_risco,
         val > 5000 AS suspeita_fraude,
         CASE WHEN val < 50 THEN 'MICRO' WHEN val < 500 THEN 'PEQUENO' WHEN val < 5000 THEN 'MEDIO'
              ELSE 'GRANDE' END AS faixa_valor,
         event_time, broker_time AS process_time,
         epoch_us(broker_time) // 1000 - epoch_us(event_time) // 1000 AS latencia_ms
  FROM u)
"""

ENRICH_SQL = TOPIC_SQL + "SELECT * FROM n"

IDEMPOTENCY_KEYS_SQL = TOPIC_SQL + """
SELECT kpartition, koffset, txn_id, pid, seq,
       pid || '-' || CASE WHEN seq < 1000000 THEN lpad(seq::VARCHAR, 6, '0') ELSE seq::VARCHAR END AS chave
FROM d
"""

FRAUD_ALERTS_SQL = TOPIC_SQL + """
SELECT 'FRAUDE_POTENCIAL' AS alert_type, transaction_id, user_id, valor, nivel_risco, categoria, event_time
FROM n WHERE suspeita_fraude
"""

ALERT_SUMMARY_SQL = TOPIC_SQL + """
SELECT nivel_risco, count(*) AS alertas,
       round(sum(CAST(valor AS DECIMAL(28,6))), 2)::DOUBLE AS valor_em_risco
FROM n WHERE suspeita_fraude GROUP BY nivel_risco
"""
