"""Scans, catalog tables and SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headed UTF-8 CSV with a declared schema; a malformed field becomes NULL and
    the row is kept."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
                 .option("mode", "PERMISSIVE").csv(path))


class MissingTable(LookupError):
    pass


def read_required(spark: SparkSession, names: list[str]) -> dict[str, DataFrame]:
    """Catalog tables by name; fail naming the first one that does not exist."""
    for n in names:
        if not spark.catalog.tableExists(n):
            raise MissingTable(f"required table '{n}' does not exist")
    return {n: spark.table(n) for n in names}


def managed_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite a catalog table, schema included, and read it back by name."""
    df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
    return df.sparkSession.table(name)


def replace_table_as(spark: SparkSession, name: str, query: str, fmt: str = "parquet") -> DataFrame:
    """Materialise a SQL query as a table, replacing any previous one."""
    return managed_table(spark.sql(query), name, fmt)


def layer_catalog(spark: SparkSession, layers: list[str]) -> DataFrame:
    """Create the layer namespaces if missing and report rows per table in each."""
    rows = []
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for t in spark.catalog.listTables(layer):
            if t.isTemporary:
                continue
            rows.append((layer, t.name, spark.table(f"{layer}.{t.name}").count()))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def drop_layers(spark: SparkSession, layers: list[str]) -> None:
    """Drop layer namespaces; one that still holds a table is refused."""
    for layer in layers:
        spark.sql(f"DROP DATABASE IF EXISTS {layer} RESTRICT")


def sql_over_view(spark: SparkSession, sql: str, **dfs: DataFrame) -> DataFrame:
    """Run SQL against DataFrames registered as temporary views under the given names."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Store a table in ``buckets`` by ``key``: joins and groupings by it need no shuffle."""
    df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def layer_counts(named: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of labelled row counts, to reconcile layers."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(k).alias("table_name"), "row_count")
             for k, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
