"""Personal-credit applications: profiling, request contract, encodings, features,
stratified splits and the default-risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.hashing import md5_mod
from vesta.functions.text import join_labels
from vesta.operators.encoding import category_stats, fit_numeric_prep, one_hot
from vesta.operators import sampling
from vesta.operators.stats import column_profile, exact_quantiles, long_format
from vesta.sources.tables import read_table

LABEL = "default_90d"
ID = "id_cliente"
NUMERIC_FEATURES = ["renda_mensal", "tempo_emprego_anos", "autonomo", "score_credito",
                    "valor_solicitado", "prazo_meses", "juros_mensal_pct", "qtde_cartoes",
                    "qtde_contratos_abertos", "utilizacao_credito", "inadimplencias_anteriores",
                    "dias_atraso_max_12m", "reclamacoes_6m", "possui_avalista"]
# Documented values of the three category columns.
CATEGORIES = {
    "canal_aquisicao": ["app", "site", "loja", "parceiro"],
    "regiao": ["Sudeste", "Sul", "Nordeste", "Norte", "Centro-Oeste"],
    "tipo_produto": ["emprestimo_pessoal", "cartao", "bnpl"],
}
POST_OUTCOME = ["parcelas_pagas_ate_3m", "atraso_primeira_parcela_dias", "status_apos_90d"]
AUDIT = ["idade"]

# Scoring request bounds: (field, low, low inclusive, high, high inclusive, optional)
REQUEST_BOUNDS = [
    ("idade", 18, True, 100, True, False),
    ("renda_mensal", 0, True, None, True, True),
    ("tempo_emprego_anos", 0, True, 80, True, True),
    ("score_credito", 300, True, 900, True, False),
    ("valor_solicitado", 0, False, None, True, False),
    ("juros_mensal_pct", 0, True, 30, True, False),
    ("utilizacao_credito", 0, True, 1, True, False),
    ("autonomo", 0, True, 1, True, False),
    ("prazo_meses", 0, False, 120, True, False),
    ("qtde_cartoes", 0, True, 100, True, False),
    ("qtde_contratos_abertos", 0, True, 100, True, False),
    ("inadimplencias_anteriores", 0, True, None, True, False),
    ("reclamacoes_6m", 0, True, None, True, False),
    ("dias_atraso_max_12m", 0, True, 365, True, False),
    ("possui_avalista", 0, True, 1, True, False),
]
BINARY_FIELDS = {"autonomo", "possui_avalista"}
# Order in which failing request fields are reported.
CONTRACT_ORDER = ["idade", "renda_mensal", "tempo_emprego_anos", "score_credito",
                  "valor_solicitado", "juros_mensal_pct", "utilizacao_credito", "autonomo",
                  "possui_avalista", "prazo_meses", "qtde_cartoes", "qtde_contratos_abertos",
                  "inadimplencias_anteriores", "reclamacoes_6m", "dias_atraso_max_12m",
                  "canal_aquisicao", "regiao", "tipo_produto"]
REQUEST_FIELDS = ["idade"] + NUMERIC_FEATURES + list(CATEGORIES)


def data_summary(df: DataFrame) -> DataFrame:
    cols = df.columns
    n = F.count("*")
    missing = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return df.agg(
        n.alias("rows"), F.lit(len(cols)).cast("int").alias("columns"),
        (n - F.count_distinct(F.struct(*cols))).alias("duplicate_rows"),
        (n - F.count_distinct(F.struct(ID))).alias("duplicate_ids"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        (F.count_if(F.col(LABEL) == 1) / n).alias("positive_rate"),
        F.sum(missing).cast("bigint").alias("missing_values"),
        F.count_if(F.col("renda_mensal").isNull()).alias("missing_renda"),
        F.count_if(F.col("tempo_emprego_anos").isNull()).alias("missing_tempo_emprego"))


def outlier_report(df: DataFrame, columns=tuple(NUMERIC_FEATURES), k: float = 1.5) -> DataFrame:
    """Per column: quartiles, k x IQR fences, count and percent of values outside.

    The columns are unpivoted once; quartiles come from the distributed exact
    quantile operator; the per-column fences (one row per column) are joined back.
    Nothing is removed.
    """
    long = long_format(df, list(columns)).filter(F.col("value").isNotNull())
    q = exact_quantiles(long, "value", [0.25, 0.75], ["column"])
    fences = (q.groupBy("column")
               .agg(F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
                    F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
               .withColumn("lower_bound", F.col("q1") - k * (F.col("q3") - F.col("q1")))
               .withColumn("upper_bound", F.col("q3") + k * (F.col("q3") - F.col("q1"))))
    j = long.join(F.broadcast(fences), "column")
    outside = (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))
    counts = j.groupBy("column").agg(F.count_if(outside).alias("outlier_count"),
                                     F.count("*").alias("_n"))
    return fences.join(counts, "column").select(
        "column", "q1", "q3", "lower_bound", "upper_bound", "outlier_count",
        (F.col("outlier_count") * 100.0 / F.col("_n")).alias("outlier_pct"))


def _field_ok(field, low, low_inc, high, high_inc, optional):
    c = F.col(field)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((c >= low) if low_inc else (c > low))
    if high is not None:
        ok = ok & ((c <= high) if high_inc else (c < high))
    if field in BINARY_FIELDS:
        ok = ok & c.isin(0, 1)
    return F.when(c.isNull(), F.lit(optional)).otherwise(F.coalesce(ok, F.lit(False)))


def record_contract(df: DataFrame) -> DataFrame:
    """Validate each application against the scoring request contract."""
    checks = [(~_field_ok(*b), b[0]) for b in REQUEST_BOUNDS]
    checks += [(~F.coalesce(F.col(c).isin(*vals), F.lit(False)), c)
               for c, vals in CATEGORIES.items()]
    order = {f: i for i, f in enumerate(CONTRACT_ORDER)}
    checks.sort(key=lambda x: order[x[1]])
    violations = join_labels(checks)
    return df.select(ID, violations.isNull().alias("valid"), violations.alias("violations"))


def unknown_fields(json_col: str, allowed=tuple(REQUEST_FIELDS)):
    """Keys of a JSON request that are not request fields (e.g. post-outcome columns)."""
    return F.array_except(F.json_object_keys(F.col(json_col)),
                          F.array(*[F.lit(a) for a in allowed]))


def category_encodings(df: DataFrame) -> DataFrame:
    return category_stats(df, list(CATEGORIES), LABEL)


def one_hot_matrix(df: DataFrame, drop_first: bool = False) -> DataFrame:
    cols = []
    for c, vals in CATEGORIES.items():
        cols += one_hot(df, c, vals, drop_first)
    return df.select(ID, *cols)


def hash_encoding(df: DataFrame, column: str = "regiao", n: int = 4) -> DataFrame:
    h = md5_mod(column, n)
    return df.select(ID, *[F.coalesce((h == k).cast("int"), F.lit(0)).alias(f"col_{k}")
                           for k in range(n)])


def embedding_table(df: DataFrame, columns=tuple(CATEGORIES), dim: int = 2,
                    seed: int = 7) -> DataFrame:
    """Lookup table (column, category) -> dense vector, built from the categories
    that occur; each coordinate is a seeded hash scaled to [-1, 1)."""
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    cats = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, category)") \
             .filter(F.col("category").isNotNull()).distinct()
    coords = [(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "column", "category"), F.lit(20000))
               / F.lit(10000.0) - 1.0) for i in range(dim)]
    return cats.select("column", "category", F.array(*coords).alias("vector"))


def embedding_lookup(df: DataFrame, table: DataFrame, columns=tuple(CATEGORIES)) -> DataFrame:
    out = df.select(ID, *columns)
    for c in columns:
        t = table.filter(F.col("column") == c).select(F.col("category").alias(c),
                                                       F.col("vector").alias(f"{c}_vec"))
        out = out.join(t, c, "left")
    return out.select(ID, *[f"{c}_vec" for c in columns])


def feature_matrix(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Model input vector: imputed, standardised numerics and missing flags, then
    the one-hot indicators; statistics come from ``fit_on`` (default: ``df``)."""
    prep = fit_numeric_prep(fit_on if fit_on is not None else df, NUMERIC_FEATURES)
    onehots = []
    for c, vals in CATEGORIES.items():
        onehots += [x.cast("double") for x in one_hot(df, c, vals)]
    return df.select(ID, F.array(*prep.feature_columns(), *onehots).alias("features"))


def stratified_split(df: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Per label value, round-half-up(test_fraction x class rows) rows go to test."""
    return sampling.stratified_split(df.select(ID, LABEL), ID, LABEL, test_fraction, seed)


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 43) -> DataFrame:
    """Shuffled, class-balanced fold ids 0..k-1."""
    return sampling.stratified_folds(df.select(ID, LABEL), ID, LABEL, k, seed)


def _credit(spark, base_dir):
    return read_table(spark, base_dir, "credit_applications")


def run_credit_data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_summary(_credit(spark, base_dir))


def run_credit_outlier_report(spark, base_dir):
    return outlier_report(_credit(spark, base_dir))


def run_column_profile(spark, base_dir):
    return column_profile(_credit(spark, base_dir))


def run_credit_record_contract(spark, base_dir):
    return record_contract(_credit(spark, base_dir))


def run_credit_category_encodings(spark, base_dir):
    return category_encodings(_credit(spark, base_dir))


def run_credit_one_hot(spark, base_dir):
    return one_hot_matrix(_credit(spark, base_dir))


def run_credit_dummy_encoding(spark, base_dir):
    return one_hot_matrix(_credit(spark, base_dir), drop_first=True)


def run_credit_hash_encoding(spark, base_dir):
    return hash_encoding(_credit(spark, base_dir))


def run_credit_embedding_lookup(spark, base_dir):
    df = _credit(spark, base_dir)
    return embedding_lookup(df, embedding_table(df))


def run_credit_feature_matrix(spark, base_dir):
    return feature_matrix(_credit(spark, base_dir))


def run_credit_stratified_split(spark, base_dir):
    return stratified_split(_credit(spark, base_dir))


def run_credit_stratified_folds(spark, base_dir):
    return stratified_folds(_credit(spark, base_dir))


# ---------------------------------------------------------------- scored applications

AGE_BANDS = [(17, 29, "18-29"), (29, 39, "30-39"), (39, 49, "40-49"), (49, 59, "50-59"),
             (59, 120, "60+")]


def age_band(col: str = "idade"):
    c = F.col(col)
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def segment_fairness(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """Per region and per age band: records, default rate, mean score and ROC-AUC.

    Both groupings are stacked into one (segment_type, segment) key so a single
    grouped evaluation serves them.
    """
    from vesta.operators.evaluation import ranking_metrics

    long = scored.select(label, score, F.explode(F.array(
        F.struct(F.lit("regiao").alias("segment_type"), F.col("regiao").alias("segment")),
        F.struct(F.lit("faixa_idade").alias("segment_type"), age_band().alias("segment"))))
        .alias("g")).select(label, score, "g.segment_type", "g.segment")
    keys = ["segment_type", "segment"]
    base = long.groupBy(*keys).agg(F.count("*").alias("records"),
                                   F.avg(F.col(label).cast("double")).alias("default_rate"),
                                   F.avg(score).alias("mean_predicted"))
    auc = ranking_metrics(long, label, score, keys).select(*keys, "roc_auc")
    return _null_safe_join(base, auc, keys)


def _null_safe_join(a: DataFrame, b: DataFrame, keys) -> DataFrame:
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    return a.join(b, cond, "left").select(*[a[k] for k in keys],
                                          *[a[c] for c in a.columns if c not in keys],
                                          *[b[c] for c in b.columns if c not in keys])


MODEL_VERSION = "credit-default-1"
TARGET_VERSION = "default_90d"


def stamped_decisions(scored: DataFrame, prob_col: str, threshold: float = 0.06,
                      model_version: str = MODEL_VERSION) -> DataFrame:
    """Decisions with the model and target versions, as written to the decision sink."""
    return decisions(scored, prob_col, threshold).select(
        "*", F.lit(model_version).alias("model_version"),
        F.lit(TARGET_VERSION).alias("target_version"))


def reject_unknown_fields(requests: DataFrame, json_col: str = "request") -> DataFrame:
    """Scoring requests that carry fields outside the request contract."""
    return requests.filter(F.size(unknown_fields(json_col)) > 0)


def decisions(scored: DataFrame, prob_col: str, threshold: float = 0.06) -> DataFrame:
    """Risk band and action per application from its default probability."""
    p = F.col(prob_col)
    t = F.lit(float(threshold))
    band = (F.when(p < t / 2, "baixo").when(p < t, "moderado").when(p < 0.5, "alto")
             .otherwise("critico"))
    pred = F.when(p >= t, 1).otherwise(0).cast("int")
    return scored.select(
        ID, F.round(p, 6).alias("default_probability"), t.alias("threshold"),
        band.alias("risk_band"), pred.alias("predicted_default"),
        F.when(pred == 1, "revisao_manual_obrigatoria").otherwise("seguir_politica_de_credito")
         .alias("recommended_action"))


# Reference SQL (DuckDB) for the fitted category table.
CATEGORY_ENCODINGS_SQL = """
WITH l AS (
  SELECT 'canal_aquisicao' AS "column", canal_aquisicao AS category, default_90d AS t
    FROM credit_applications
  UNION ALL SELECT 'regiao', regiao, default_90d FROM credit_applications
  UNION ALL SELECT 'tipo_produto', tipo_produto, default_90d FROM credit_applications),
g AS (SELECT "column", category, count(*) AS contagem, avg(t) AS media_alvo
      FROM l WHERE category IS NOT NULL GROUP BY ALL)
SELECT "column", category,
       (dense_rank() OVER (PARTITION BY "column" ORDER BY category COLLATE C) - 1)::INT AS label,
       contagem, contagem / sum(contagem) OVER (PARTITION BY "column") AS frequencia, media_alvo
FROM g
"""

DATA_SUMMARY_SQL = """
SELECT count(*) AS rows, 23 AS columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_applications))
         AS duplicate_rows,
       count(*) - count(DISTINCT id_cliente) AS duplicate_ids,
       count(*) FILTER (WHERE default_90d = 1) AS positives,
       count(*) FILTER (WHERE default_90d = 1) / count(*) AS positive_rate,
       (SELECT sum(n) FROM (SELECT count(*) - count(COLUMNS(*)) AS n FROM credit_applications)
          UNPIVOT (n FOR c IN (COLUMNS(*))))::BIGINT AS missing_values,
       count(*) - count(renda_mensal) AS missing_renda,
       count(*) - count(tempo_emprego_anos) AS missing_tempo_emprego
FROM credit_applications
"""
