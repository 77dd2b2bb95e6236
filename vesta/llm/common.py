"""Steps that several text operators share."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.sources.tables import checkpoint_root, read_table

__all__ = ["bounded_sample", "components", "fold", "labels_of_links", "read_table", "stored"]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared checkpoint folder and reread it.

    Cuts the lineage, survives lost executors, and gives the planner the table's true
    size, so a join against it is broadcast only when it is small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(df: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of every label, the same ones on every run.

    Labels are few (languages, classes); their counts pass through the driver.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[0]), per_class / row["count"]).otherwise(share)
    return df.where(place < share).limit(2 * per_class * max(1, len(counts)))


def labels_of_links(linked: np.ndarray) -> np.ndarray:
    """Smallest row index reachable from each row of a symmetric boolean matrix."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``: the smallest id it reaches.

    Randomised contraction: in each round every node moves to the node of its closed
    neighbourhood that a seeded hash ranks first, and edges are redrawn between those.
    Each round removes a constant share of the nodes, also on long chains. Hot nodes are
    pre-aggregated by ``min_by`` and split by adaptive skew joins.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct())
    moves, seed = [], 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = F.struct(F.xxhash64("b", F.lit(seed)), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", F.lit(seed)), F.col("a").alias("to"))
        move = stored(both.groupBy("a").agg(F.min(rank).alias("best"))
                      .select(F.col("a").alias("id"), F.least("best", own)["to"].alias("to")))
        moves.append(move)
        ends = (edges.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b")
                .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        edges, seed = stored(ends.distinct()), seed + 1
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    root = moves[0]
    for move in moves[1:]:
        root = (root.join(move.toDF("to", "next"), "to", "left")
                .select("id", F.coalesce("next", "to").alias("to")))
    root = stored(root)
    least = root.groupBy("to").agg(F.min("id").alias("component"))
    return root.join(least, "to").select("id", "component")
