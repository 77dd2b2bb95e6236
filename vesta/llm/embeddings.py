"""Near-duplicate vectors by random-hyperplane hashing.

Each table hashes a vector to the signs of its products with random directions. Vectors
with the same label and signs share a bucket and are compared there exactly, block
against block; a pair that several tables bring together counts in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.common import components, labels_of_links, stored

#: Vectors of one bucket that a task compares with as many others at once.
BLOCK = 1000


def choose_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per table and tables: buckets hold few strangers, pairs at ``cosine`` meet."""
    signs = max(8, math.ceil(math.log2(max(2, rows))))
    same = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _codes(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """One integer per vector and table."""
    planes = np.random.default_rng(5).standard_normal((vectors.shape[1], signs * tables))
    bits = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in column])


def _compare(rows: pd.DataFrame, cosine: float, signs: int, tables: int) -> pd.DataFrame:
    out = [pd.DataFrame({"vec_id": [], "links": [], "least": []}, dtype="int64")]
    for (table, *_), own in rows.groupby(["table", "label", "code", "one", "other"], sort=False):
        own = own.sort_values(["chunk", "vec_id"])
        one, other = own["one"].iloc[0], own["other"].iloc[0]
        x = _matrix(own["embedding"])
        x /= np.abs(x).max(axis=1, keepdims=True)
        length = np.sqrt(np.einsum("ij,ij->i", x, x))
        linked = (x @ x.T) / np.outer(length, length) >= cosine
        first = (own["chunk"] == one).to_numpy()
        if one != other:
            linked &= first[:, None] != first
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        code = _codes(x, signs, tables)[:, :table]
        for low in range(0, len(a), 100_000):
            part = slice(low, low + 100_000)
            met = (code[a[part]] == code[b[part]]).any(axis=1)
            linked[a[part][met], b[part][met]] = False
        ids = own["vec_id"].to_numpy()
        found = linked.any(axis=1)
        out.append(pd.DataFrame({"vec_id": ids, "links": linked @ own["copies"].to_numpy(),
                                 "least": ids[labels_of_links(linked)]})[found])
    return pd.concat(out)


def link_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Links and connected components of ``vectors(vec_id, embedding, label)``.

    Two vectors link when their labels are equal and not null, their lengths agree, and
    their cosine in double precision is at least ``cosine``; a pair at exactly that value
    is met with probability ``recall``, a closer one more surely. Null or empty vectors,
    zero vectors and those with null or non-finite parts link with nothing.

    Returns one row per distinct ``vec_id``: ``n_links``, ``component_id`` (smallest id
    that links reach) and ``kept``. Equal vectors are compared once, as one member with
    that many copies. Rows without an id are left out; other columns are ignored.
    """
    vectors = (vectors.where("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
               .select(F.col("vec_id").cast("long"), "label",
                       F.col("embedding").cast("array<double>").alias("embedding")))
    sound = (F.col("label").isNotNull() & F.exists("embedding", lambda v: v != 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                        & (F.abs(v) < float("inf"))))
    members = stored(vectors.where(F.coalesce(sound, F.lit(False))).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    signs, tables = choose_tables(members.count(), cosine, recall)

    def hash_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for _, own in rows.groupby(rows["embedding"].map(len)):
                x = _matrix(own["embedding"])
                code = _codes(x / np.abs(x).max(axis=1, keepdims=True), signs, tables)
                yield pd.DataFrame({
                    "vec_id": np.repeat(own["vec_id"].to_numpy(), tables),
                    "label": np.repeat(own["bucket_label"].to_numpy(), tables),
                    "table": np.tile(np.arange(tables), len(own)), "code": code.ravel()})

    bucket_label = F.xxhash64("label", F.size("embedding")).alias("bucket_label")
    codes = stored(members.select("vec_id", "embedding", bucket_label).mapInPandas(
        hash_all, "vec_id long, label long, table int, code long"))
    key = ["table", "label", "code"]
    shared = codes.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (codes.join(shared, key).withColumn("chunks", chunks)
              .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("vec_id", *key, "chunk", F.least("chunk", "with").alias("one"),
                      F.greatest("chunk", "with").alias("other"), "chunks"))
    placed = placed.withColumn("pack", F.when(
        F.col("chunks") == 1, F.pmod(F.xxhash64(*key), F.lit(max(1, members.count() // BLOCK) * 4)))
        .otherwise(F.xxhash64(*key, "one", "other"))).drop("chunks")
    found = stored(placed.join(members.select("vec_id", "embedding", "copies"), "vec_id")
                   .groupBy("pack").applyInPandas(lambda rows: _compare(rows, cosine, signs, tables),
                                                  "vec_id long, links long, least long"))

    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (members.withColumnRenamed("vec_id", "class_id")
               .join(links.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
               .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left"))
    component = F.coalesce("component", "class_id", "vec_id")
    return (vectors.join(classes, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
                    .alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
