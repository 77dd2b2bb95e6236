"""Nested data: flattening structs, serialising nested columns, audit stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_structs(df: DataFrame, sep: str = "_", renames: dict[str, str] | None = None) -> DataFrame:
    """Recursively flatten struct columns into lower-case ``parent_child`` names in one
    select; ``renames`` maps flattened names to new ones where present."""
    renames = renames or {}
    cols = []

    def walk(dtype, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            name = sep.join(path).lower()
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(renames.get(name, name)))

    walk(df.schema, [])
    return df.select(*cols)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialise struct, array and map columns as JSON text; scalars stay as they are."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(*[F.to_json(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


AUDIT_COLUMNS = ["_load_time", "_load_date", "_source", "_entity", "_job", "_environment",
                 "_version"]


def audit_columns(df: DataFrame, source: str, entity: str, job: str, environment: str,
                  version: str = "1", load_time=None) -> DataFrame:
    """Stamp load time and date, source, entity, job, environment and version."""
    ts = F.lit(load_time).cast("timestamp") if load_time is not None else F.current_timestamp()
    return df.withColumns({"_load_time": ts, "_load_date": F.to_date(ts),
                           "_source": F.lit(source), "_entity": F.lit(entity),
                           "_job": F.lit(job), "_environment": F.lit(environment),
                           "_version": F.lit(version)})


def strip_audit(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column missing on one side becomes NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
