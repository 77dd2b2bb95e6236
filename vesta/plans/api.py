"""REST ingestion: fetched JSON pages -> bronze records -> silver entities -> gold.

Each fetched page body is a JSON array. Bronze keeps one row per array element
with the element as JSON text; silver parses the element with a declared schema,
keeps the latest fetch of each id and standardises fields; gold joins users to
their post and task metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vesta.functions.hashing import row_hash
from vesta.functions.money import money_avg, pct
from vesta.functions.numbers import lenient_double
from vesta.functions.text import keep_phone_chars, one_line, title_case, trim_spaces, word_count
from vesta.operators.dedup import latest_per_key
from vesta.operators.quality import WARNING, Check, Rule, evaluate_gate, quality_scores, run_checks
from vesta.sources.files import overwrite_one_partition
from vesta.sources.tables import cut_lineage, read_table

PARENT_FIELD = {"posts": "userId", "todos": "userId", "comments": "postId"}

_S = T.StringType()
USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S),
    T.StructField("username", _S), T.StructField("email", _S), T.StructField("phone", _S),
    T.StructField("website", _S),
    T.StructField("address", T.StructType([
        T.StructField("street", _S), T.StructField("suite", _S), T.StructField("city", _S),
        T.StructField("zipcode", _S),
        T.StructField("geo", T.StructType([T.StructField("lat", _S),
                                           T.StructField("lng", _S)]))])),
    T.StructField("company", T.StructType([T.StructField("name", _S),
                                           T.StructField("catchPhrase", _S),
                                           T.StructField("bs", _S)])),
])
POST_SCHEMA = "userId bigint, id bigint, title string, body string"
TODO_SCHEMA = "userId bigint, id bigint, title string, completed boolean"


def bronze_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's JSON array, the element kept as JSON text.

    A body that is not a JSON array yields no rows.
    """
    elems = pages.select("entity", "page", "fetched_at",
                         F.posexplode(F.from_json("body", T.ArrayType(T.StringType())))
                          .alias("position", "record"))
    parent = F.coalesce(*[F.when(F.col("entity") == e, F.get_json_object("record", f"$.{k}"))
                          for e, k in PARENT_FIELD.items()])
    return elems.select(
        "entity", "page", "fetched_at", F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").try_cast("bigint").alias("id"),
        parent.try_cast("bigint").alias("parent_id"), "record")


def land_bronze(pages: DataFrame, out_dir: str, source: str = "api") -> None:
    """Write bronze per entity and load date with ingestion time, source and hash."""
    b = bronze_records(pages).select(
        "*", F.to_date("fetched_at").cast("string").alias("load_date"),
        F.current_timestamp().alias("_ingested_at"), F.lit(source).alias("_source"),
        row_hash("entity", "record").alias("_record_hash"))
    (b.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
      .partitionBy("entity", "load_date").parquet(out_dir))


def _latest(records: DataFrame, entity: str) -> DataFrame:
    rows = records.filter(F.col("entity") == entity)
    return latest_per_key(rows, ["id"], ["fetched_at", "page", "position"], keep=["record"])


def silver_users(records: DataFrame) -> DataFrame:
    u = _latest(records, "users").select(F.from_json("record", USER_SCHEMA).alias("u"))
    return u.select(
        F.col("u.id").alias("user_id"),
        title_case(trim_spaces("u.name")).alias("name"),
        F.lower(trim_spaces("u.username")).alias("username"),
        F.lower(trim_spaces("u.email")).alias("email"),
        keep_phone_chars("u.phone").alias("phone"),
        F.col("u.website").alias("website"),
        F.col("u.address.street").alias("addr_street"),
        F.col("u.address.suite").alias("addr_suite"),
        F.col("u.address.city").alias("addr_city"),
        F.col("u.address.zipcode").alias("addr_zipcode"),
        lenient_double("u.address.geo.lat").alias("geo_lat"),
        lenient_double("u.address.geo.lng").alias("geo_lng"),
        F.col("u.company.name").alias("company_name"),
        F.col("u.company.catchPhrase").alias("company_catchphrase"),
        F.col("u.company.bs").alias("company_bs"))


def silver_posts(records: DataFrame) -> DataFrame:
    p = _latest(records, "posts").select(F.from_json("record", POST_SCHEMA).alias("p"))
    cleaned = p.select(F.col("p.id").alias("post_id"), F.col("p.userId").alias("user_id"),
                       title_case(trim_spaces("p.title")).alias("title"),
                       one_line("p.body").alias("body"))
    return cleaned.select("*", word_count("title").alias("title_word_count"),
                          word_count("body").alias("body_word_count"),
                          F.length("body").cast("int").alias("body_length"))


def silver_tasks(records: DataFrame) -> DataFrame:
    t = _latest(records, "todos").select(F.from_json("record", TODO_SCHEMA).alias("t"))
    return t.select(F.col("t.id").alias("todo_id"), F.col("t.userId").alias("user_id"),
                    title_case(trim_spaces("t.title")).alias("title"),
                    F.col("t.completed").alias("completed"),
                    F.when(F.col("t.completed") == F.lit(True), "COMPLETED")
                     .otherwise("PENDING").alias("status"))


def post_metrics(posts: DataFrame) -> DataFrame:
    return posts.groupBy("user_id").agg(
        F.count("*").alias("total_posts"),
        money_avg("title_word_count").alias("avg_title_words"),
        money_avg("body_length").alias("avg_body_length"),
        F.sum("body_length").cast("bigint").alias("total_body_length"))


def task_metrics(tasks: DataFrame) -> DataFrame:
    g = tasks.groupBy("user_id").agg(
        F.count("*").alias("total_tasks"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_tasks"),
        F.count_if(F.col("status") == "PENDING").alias("pending_tasks"))
    return g.withColumn("completion_rate_pct", pct("completed_tasks", "total_tasks", 1))


def user_engagement(users: DataFrame, pm: DataFrame, tm: DataFrame) -> DataFrame:
    j = users.join(pm, "user_id", "left").join(tm, "user_id", "left")
    rate, posts = F.col("completion_rate_pct"), F.col("total_posts")
    level = (F.when(F.coalesce((rate >= 70) & (posts >= 10), F.lit(False)), "HIGH")
              .when(F.coalesce(rate >= 40, F.lit(False)) | F.coalesce(posts >= 5, F.lit(False)),
                    "MEDIUM")
              .otherwise("LOW"))
    return j.select("user_id", "name", "email", "username", "addr_city", "addr_zipcode",
                    "company_name", "geo_lat", "geo_lng", "total_posts", "avg_title_words",
                    "avg_body_length", "total_body_length", "total_tasks", "completed_tasks",
                    "pending_tasks", "completion_rate_pct", level.alias("engagement_level"))


def city_engagement(profile: DataFrame) -> DataFrame:
    return profile.groupBy("addr_city").agg(
        F.count("*").alias("total_users"),
        F.sum("total_posts").cast("bigint").alias("total_posts"),
        money_avg("completion_rate_pct").alias("avg_completion_pct"),
        F.count_if(F.col("engagement_level") == "HIGH").alias("high_engagement_users"),
        F.count_if(F.col("engagement_level") == "LOW").alias("low_engagement_users"))


def engagement_kpis(profile: DataFrame) -> DataFrame:
    return profile.agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("total_posts").cast("bigint").alias("total_posts"),
        money_avg("completion_rate_pct", 1).alias("avg_completion_pct"),
        F.count_if(F.col("engagement_level") == "HIGH").alias("high_engagement_count"))


class ApiLake:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.records = bronze_records(read_table(spark, base_dir, "api_pages"))

    def users(self):
        return silver_users(self.records)

    def posts(self):
        return silver_posts(self.records)

    def tasks(self):
        return silver_tasks(self.records)

    def profile(self):
        return user_engagement(self.users(), post_metrics(self.posts()),
                               task_metrics(self.tasks()))


def quality_suites(users: DataFrame, posts: DataFrame, profile: DataFrame):
    """The layer check suites: (entity, layer, table, checks)."""
    return [
        ("users", "SILVER", users, [
            Check("row_count", minimum=5),
            *[Check("not_null", c) for c in ["user_id", "name", "email", "username"]],
            Check("unique", "user_id"), Check("unique", "email"),
            Check("regex", "email", severity=WARNING),
            Check("range", "geo_lat", severity=WARNING, low=-90, high=90)]),
        ("posts", "SILVER", posts, [
            Check("row_count", minimum=50),
            *[Check("not_null", c) for c in ["post_id", "user_id", "title"]],
            Check("unique", "post_id"),
            Check("reference", "user_id", parent=users, parent_key="user_id"),
            Check("range", "title_word_count", severity=WARNING, low=1, high=50)]),
        ("user_profile", "GOLD", profile, [
            *[Check("not_null", c) for c in ["user_id", "name", "email", "total_posts",
                                             "total_tasks"]],
            Check("unique", "user_id"),
            Check("range", "completion_rate_pct", severity=WARNING, low=0, high=100)]),
    ]


def api_quality_checks(api: ApiLake) -> DataFrame:
    """All suites over silver tables that are built once."""
    users, posts = cut_lineage(api.users()), cut_lineage(api.posts())
    profile = cut_lineage(user_engagement(users, post_metrics(posts), task_metrics(api.tasks())))
    out = None
    for entity, layer, df, checks in quality_suites(users, posts, profile):
        r = run_checks(df, checks).select(F.lit(entity).alias("entity"),
                                          F.lit(layer).alias("layer"), "*")
        out = r if out is None else out.unionByName(r)
    return out


PROMOTION_RULES = {
    "users": [Rule("min_count"), Rule("not_null", "id"), Rule("not_null", "email"),
              Rule("unique", "id"), Rule("regex", "email", critical=False),
              Rule("range", "geo_lat", critical=False, low=-90, high=90),
              Rule("range", "geo_lng", critical=False, low=-180, high=180)],
    "posts": [Rule("min_count"), Rule("not_null", "post_id"), Rule("not_null", "user_id"),
              Rule("unique", "post_id"),
              Rule("range", "body_length", critical=False, low=1, high=10000)],
    "todos": [Rule("min_count"), Rule("not_null", "todo_id"), Rule("not_null", "user_id"),
              Rule("unique", "todo_id"), Rule("not_null", "status", critical=False)],
}
SILVER_OF = {"users": silver_users, "posts": silver_posts, "todos": silver_tasks}


def daily_promotion(records: DataFrame, run_date: str = "2026-02-03",
                    out_dir: str | None = None) -> DataFrame:
    """Promote one load date from bronze to silver behind a rule gate.

    Per entity, the day's records are transformed and deduplicated within the
    day, the rules run in one aggregate, and the silver partition is written only
    when no critical rule fails.
    """
    spark = records.sparkSession
    day = records.filter(F.to_date("fetched_at") == F.lit(run_date).cast("date"))
    results = []
    for entity, rules in PROMOTION_RULES.items():
        silver = SILVER_OF[entity](day)
        if entity == "users":
            silver = silver.withColumn("id", F.col("user_id"))  # rules name the record id
        ok, failed = evaluate_gate(silver, rules)
        rows = silver.count()
        if ok and out_dir:
            overwrite_one_partition(silver, f"{out_dir}/{entity}", "load_date", run_date)
        results.append((entity, rows, "PASS" if ok else "FAIL",
                        ", ".join(failed) if failed else None))
    return spark.createDataFrame(results, "entity string, linhas bigint, gate string, falhas string")


def run_api_bronze_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze_records(read_table(spark, base_dir, "api_pages")).drop("record")


def run_silver_users(spark, base_dir):
    return ApiLake(spark, base_dir).users()


def run_silver_posts(spark, base_dir):
    return ApiLake(spark, base_dir).posts()


def run_silver_tasks(spark, base_dir):
    return ApiLake(spark, base_dir).tasks()


def run_post_metrics(spark, base_dir):
    return post_metrics(ApiLake(spark, base_dir).posts())


def run_task_metrics(spark, base_dir):
    return task_metrics(ApiLake(spark, base_dir).tasks())


def run_user_engagement(spark, base_dir):
    return ApiLake(spark, base_dir).profile()


def run_city_engagement(spark, base_dir):
    return city_engagement(ApiLake(spark, base_dir).profile())


def run_engagement_kpis(spark, base_dir):
    return engagement_kpis(ApiLake(spark, base_dir).profile())


def run_api_quality_checks(spark, base_dir):
    return api_quality_checks(ApiLake(spark, base_dir))


def run_api_quality_scores(spark, base_dir):
    return quality_scores(api_quality_checks(ApiLake(spark, base_dir)))
