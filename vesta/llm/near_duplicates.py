"""Similarity join of documents on their word n-grams.

Texts with the same set of n-grams form a class, and one member stands for it. MinHash
signatures of the members are cut into bands, as many as the target recall needs, and
members that share a band hash meet. Members that meet directly or through others form a
neighbourhood; each member's full n-gram set is sent there once and all pairs inside are
counted exactly, block against block, so no pair ever becomes a row of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm import flat_text as ft
from vesta.llm.common import components, labels_of_links, stored

#: Members of one neighbourhood that a task compares with as many others at once.
BLOCK = 2000


def choose_bands(similarity: float, recall: float, hashes: int = 256) -> tuple[int, int]:
    """Bands and rows: the longest rows that reach ``recall`` at ``similarity``."""
    best = (hashes, 1)
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def _grams(block: ft.Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram and its row; a shorter text is one n-gram of all its words."""
    words = ft.find_words(block)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.concatenate([ft.hash_words(block, words), np.zeros(n - 1, np.uint64)])
    count = np.diff(words.first)
    starts = ft.run_starts(words, n)
    grams, rows = ft.hash_runs(code, n)[starts], ft.document_of(words)[starts]
    short = np.flatnonzero((count > 0) & (count < n))
    whole = np.array([ft.hash_runs(np.r_[code[words.first[r]:words.first[r + 1]]], int(count[r]))[0]
                      for r in short], np.uint64)
    order = np.argsort(np.r_[rows, short], kind="stable")
    return np.r_[grams, whole][order], np.r_[rows, short][order]


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, gram_set, bands)`` of every text; the last two are null without words.

    Two sums over the distinct n-grams name their set. A band is the hash of ``rows``
    minima of the n-grams under random orders.
    """
    factors = np.random.default_rng(11).integers(0, 2**63, (bands, rows), dtype=np.uint64) \
        * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in ft.blocks(batch.column("text"), 1 << 19):
                grams, row = _grams(block, n)
                order = np.lexsort((grams, row))
                grams, row = grams[order], row[order]
                fresh = np.ones(len(grams), bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
                grams, row = grams[fresh], row[fresh]
                size = len(block.bounds) - 1
                firsts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
                keys = np.zeros((size, bands), np.uint64)
                names = [None] * size
                if len(row):
                    scratch = np.empty_like(grams)
                    for band in range(bands):
                        key = np.full(len(firsts), band, np.uint64)
                        for factor in factors[band]:
                            np.multiply(grams, factor, out=scratch)
                            key = ft.mix(key + np.minimum.reduceat(scratch, firsts))
                        keys[row[firsts], band] = key
                    sums = [np.add.reduceat(x, firsts) for x in (grams, ft.mix(grams + np.uint64(1)))]
                    for at, a, b in zip(row[firsts], *sums):
                        names[at] = a.tobytes() + b.tobytes()
                cuts = pa.array(np.arange(size + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first, size), pa.array(names, pa.binary()),
                     pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64).ravel()))],
                    ["doc_id", "gram_set", "bands"])

    return docs.mapInArrow(sign, "doc_id bigint, gram_set binary, bands array<bigint>")


def _overlaps(sets: list[np.ndarray], split: int, step: int = 4096) -> np.ndarray:
    """Common n-grams of each of the first ``split`` sets with each set.

    N-grams that only one set holds cannot add to an overlap and are dropped first.
    """
    code, count = np.unique(np.concatenate(sets), return_counts=True)
    code = code[count > 1]
    common = np.zeros((split, len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    place = np.searchsorted(code, flat)
    held = place < len(code)
    held[held] = code[place[held]] == flat[held]
    owner, place = owner[held], place[held]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, len(code), step):
        a, b = np.searchsorted(place, (low, low + step))
        grid = np.zeros((len(sets), min(step, len(code) - low)), np.float32)
        grid[owner[a:b], place[a:b] - low] = 1
        common += grid[:split] @ grid.T
    return common


def _count_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the members in one block pair of each neighbourhood in ``rows``."""
    out = []
    for _, own in rows.groupby(["area", "one", "other"], sort=False):
        own = own.sort_values(["chunk", "doc_id"])
        one, other = own["one"].iloc[0], own["other"].iloc[0]
        ids, copies = own["doc_id"].to_numpy(), own["copies"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in own["grams"]]
        size = np.array([len(s) for s in sets])
        split = int((own["chunk"] == one).sum())
        common = _overlaps(sets, split)
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[:split] = common >= similarity * (size[:split, None] + size - common) - 1e-6
        if one != other:
            linked[:split, :split] = False
        linked |= linked.T
        np.fill_diagonal(linked, False)
        found = linked.any(axis=1)
        out.append(pd.DataFrame({"doc_id": ids, "links": linked @ copies,
                                 "least": ids[labels_of_links(linked)]})[found])
    return pd.concat(out)


def join_similar(docs: DataFrame, similarity: float = 0.8, n: int = 5,
                 recall: float = 0.999) -> DataFrame:
    """Links between documents whose n-gram sets have a Jaccard similarity of ``similarity``.

    Returns one row per distinct ``doc_id``: ``class_id`` (smallest id with the same set of
    n-grams), ``n_links`` (other documents that are similar enough, copies included) and
    ``group_id`` (smallest id that links reach). Words are compared unchanged. A text of
    fewer than ``n`` words is one n-gram; a null text, or one without words, links with
    nothing. Rows without an id are left out, and other columns are ignored.
    """
    docs = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text"))
    signed = stored(_signatures(docs, n, *choose_bands(similarity, recall)))
    named = signed.select("doc_id", "gram_set").dropDuplicates(["doc_id"])
    classes = stored(named.where("gram_set IS NOT NULL").groupBy("gram_set")
                     .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")))
    members = classes.select(F.col("class_id").alias("doc_id"), "copies")

    bands = stored(signed.join(members, "doc_id").select("doc_id", F.explode("bands").alias("band")))
    met = (bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z"))
           .where("a < z").select("band", "a"))
    edges = bands.join(met, "band").select("a", F.col("doc_id").alias("b"))
    areas = stored(components(edges).withColumnRenamed("component", "area"))

    sizes = areas.groupBy("area").agg(F.count("*").alias("size"))
    spread = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    placed = (areas.join(sizes, "area").withColumn("chunks", spread)
              .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
              .withColumn("with", other)
              .select(F.col("id").alias("doc_id"), "area", "chunk", F.least("chunk", "with").alias("one"),
                      F.greatest("chunk", "with").alias("other"), "chunks"))
    packs = max(1, math.ceil(areas.count() / BLOCK))
    placed = stored(placed.withColumn("pack", F.when(
        F.col("chunks") == 1, F.pmod(F.xxhash64("area"), F.lit(packs))).otherwise(
        F.xxhash64("area", "one", "other"))).drop("chunks"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for block in ft.blocks(batch.column("text")):
                grams, row = _grams(block, n)
                cuts = np.searchsorted(row, np.arange(1, len(block.bounds) - 1))
                sets += [np.unique(x).tobytes() for x in np.split(grams, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copies"), pa.array(sets, pa.binary())],
                ["doc_id", "copies", "grams"])

    near = stored(members.join(areas.select(F.col("id").alias("doc_id")), "doc_id"))
    sets = docs.join(near, "doc_id").select("doc_id", "copies", "text").mapInArrow(
        gather, "doc_id bigint, copies bigint, grams binary")
    found = stored(sets.join(placed, "doc_id").groupBy("pack").applyInPandas(
        lambda rows: _count_links(rows, similarity), "doc_id bigint, links bigint, least bigint"))

    groups = components(found.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "class_id", "left")
               .join(groups.select(F.col("id").alias("class_id"), "component"), "class_id", "left"))
    return (named.join(classes, "gram_set", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "class_id", "doc_id").alias("group_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8, n: int = 5) -> DataFrame:
    """``docs`` less all but the smallest ``doc_id`` of every group of similar documents.

    All columns stay. Rows without an id stay; rows that share one id stay together.
    """
    gone = join_similar(docs, similarity, n).where("group_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
