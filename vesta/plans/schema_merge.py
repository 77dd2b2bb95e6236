"""Landing of JSON records whose fields nobody declared.

Fields and types are found from all records, month by month. A field only ever widens: from
whole numbers to numbers, and from anything to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.functions.numbers import utc_month
from vesta.sources.releases import ReleasedTables
from vesta.sources.tables import job_dir, read_table


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows of headed CSV files without a declared schema, as JSON objects in ``body``."""
    rows = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return rows.select(F.to_json(F.struct("*")).alias("body"))


def parse_records(deliveries: DataFrame) -> DataFrame:
    """``deliveries(body, ...)`` with ``fields``, a map of values by name; null if no JSON object."""
    return deliveries.withColumn("fields", F.try_variant_get(F.try_parse_json("body"), "$", "map<string, variant>"))


def merged_fields(records: DataFrame) -> DataFrame:
    """Per month and field seen so far: records that have it, its type, and whether it is new.

    ``records`` has ``mes`` and ``fields``. Types are judged from counts per month and field,
    which are few; the months pass through the driver.
    """
    months = sorted(r.mes for r in records.select("mes").distinct().collect() if r.mes is not None)
    kind = F.schema_of_variant("value")
    seen = records.select("mes", F.explode("fields").alias("campo", "value")).groupBy("campo", "mes").agg(
        F.count("*").alias("presentes"), F.count_if(kind == "VOID").alias("void"),
        F.count_if(kind == "BIGINT").alias("whole"), F.count_if(kind == "BOOLEAN").alias("boolean"),
        F.count_if(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)")).alias("broken"))
    found = seen.groupBy("campo").agg(F.min("mes").alias("first"), F.collect_list(F.struct(
        "mes", "presentes", "void", "whole", "boolean", "broken")).alias("counts"))
    every = F.array(*map(F.lit, months)).cast("array<string>")
    rows = found.withColumn("mes", F.explode(F.filter(every, lambda m: m >= F.col("first"))))

    def total(name: str, so_far: bool = True):
        kept = F.filter("counts", lambda c: (c.mes <= F.col("mes")) if so_far else (c.mes == F.col("mes")))
        return F.aggregate(kept, F.lit(0).cast("bigint"), lambda sum_, c: sum_ + c[name])

    values = total("presentes") - total("void")
    kinds = (F.when(values == 0, "void").when(total("whole") == values, "bigint")
             .when(total("whole") + total("broken") == values, "double")
             .when(total("boolean") == values, "boolean").otherwise("string"))
    return rows.select("mes", "campo", total("presentes", so_far=False).alias("presentes"), kinds.alias("tipo"),
                       (F.col("mes") == F.col("first")).alias("novo"))


def typed_records(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """``records`` with a column per field instead of ``fields``; ``texto`` keeps what is no object.

    A value that isn't of its field's type can only meet a text column, which takes it as text.
    Names that differ from an earlier column in case only get a number.
    """
    kept = [c for c in records.columns if c not in ("fields", "body")]
    taken, columns = {c.lower() for c in [*kept, "texto"]}, []
    for field, kind in sorted(types.items()):
        name, number = field, 2
        while name.lower() in taken:
            name, number = f"{field}_{number}", number + 1
        taken.add(name.lower())
        value = F.try_variant_get(F.try_element_at("fields", F.lit(field)), "$", "string" if kind == "void" else kind)
        columns.append(value.alias(name))
    text = F.when(F.col("fields").isNull(), F.col("body"))
    return records.select(*kept, text.alias("texto"), *columns)


def land_records(store: ReleasedTables, deliveries: DataFrame) -> DataFrame:
    """Store all records with the merged schema, and return the schema's growth per month."""
    records = parse_records(deliveries)
    growth = store.publish(campos=merged_fields(records))["campos"]
    newest = growth.groupBy("campo").agg(F.max_by("tipo", "mes").alias("tipo")).collect()
    store.publish(registros=typed_records(records, {r.campo: r.tipo for r in newest}))
    return growth


def run_schema_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "credit_requests")
    return land_records(ReleasedTables(spark, job_dir(spark, "schema_merge", fresh=True)),
                        requests.withColumn("mes", utc_month(requests, "received_at")))
