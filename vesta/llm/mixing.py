"""Mixing sources to target weights with Sainte-Laguë apportionment.

A corpus is cut into shards by document id. Inside a shard, a source's documents stand in
seeded random order and form one line of words, cut into blocks of equal size. Blocks are
seats: the highest quotients ``target / (2 * seats + 1)`` win them, first among sources,
then among a source's shards. Each shard takes the first blocks of its line, as many as
its quota, going round again where the quota exceeds the line. The mixed corpus has whole
documents only: the one at which a quota ends is rounded to a whole copy or none, and the
error is handed on to the next shard.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm.common import stored

WORD_GAP = r"[\x20\x09-\x0D]+"


def highest_quotients(claims: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë seats for each claim; equal quotients go to the earlier claim.

    Starts from the claims' shares rounded down less one, then deals the few seats left
    one by one, so the work does not grow with the number of seats.
    """
    total = math.fsum(claims)
    if total <= 0 or seats <= 0:
        return [0] * len(claims)
    won = [max(0, math.floor(seats * c / total) - 1) for c in claims]
    queue = [(-c / (2 * w + 1), i) for i, (c, w) in enumerate(zip(claims, won)) if c > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-claims[i] / (2 * won[i] + 1), i))
    return won


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   most_repeats: float = 2.0) -> list[float]:
    """Share ``total`` by weight; none above ``most_repeats`` times its size.

    What a source cannot take is shared among the others by weight, again and again.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], total
    while open_:
        weight = math.fsum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most_repeats * sizes[i]
        left -= math.fsum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 7, block_words: int = 64,
                carried: Sequence[str] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` repeat over the sources in code point order, a null source last; ``share``
    is the mix's size as a part of all words. Returns ``doc_id``, ``source``, ``size``
    (words of the text, 0 for null), ``source_size``, ``target`` and ``taken`` (repeats
    counted, at most ``most_repeats`` x size), one row per input row, after the columns named
    in ``carried``. Reruns agree.

    The totals per source and shard pass through the driver. The number of shards grows
    with the square root of the corpus (14,000 at 2 x 10^13 words), so both that table and
    the rows of one source in one shard stay small.
    """
    text = F.trim(F.regexp_replace("text", WORD_GAP, " "))
    size = F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).otherwise(
        F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1)
    sized = stored(docs.select(*carried, "doc_id", "source", size.cast("long").alias("size")))
    totals = {r["source"]: r["size"] for r in
              sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))],
                             share * sum(sizes), most_repeats)
    seats = highest_quotients(targets, round(sum(targets) / block_words))

    shards = max(1, math.ceil(math.sqrt(sum(sizes) / 100_000)))
    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    held = {}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect():
        held.setdefault(r["source"], []).append((r["shard"], r["size"]))
    plan = []
    for source, total, target, won in zip(sources, sizes, targets, seats):
        own = sorted(held[source])
        for (shard, words), quota in zip(own, highest_quotients([w for _, w in own], won)):
            plan.append((source, shard, words, total, target,
                         min(quota * block_words, math.floor(most_repeats * words))))
    spark = docs.sparkSession
    quotas = spark.createDataFrame(plan, "source string, shard long, held long, "
                                         "source_size long, target double, quota long")

    line = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    q = quotas.alias("q")
    rows = placed.alias("p").join(q, F.expr("p.source <=> q.source AND p.shard = q.shard"))
    whole = F.expr("CASE WHEN held > 0 THEN quota DIV held ELSE 0 END")
    rest = F.expr("CASE WHEN held > 0 THEN quota % held ELSE 0 END")
    return (rows.select(*carried, "p.doc_id", "p.source", "p.size", "source_size", "target",
                        (F.col("end") - F.col("p.size")).alias("start"),
                        whole.alias("whole"), rest.alias("rest"))
            .withColumn("part", F.greatest(F.lit(0), F.least(
                F.col("size"), F.col("rest") - F.col("start"))))
            .select(*carried, "doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.col("part")).alias("taken")))


def whole_copies(parts: Iterable[tuple[int, int, int]]) -> list[int]:
    """Ids of the documents to take whole, of ``(id, size, part)`` with a part wanted of each.

    What rounding adds or leaves out is handed on to the next, so the sum of sizes taken stays
    within half a document of the sum of parts.
    """
    taken, missing = [], 0
    for row, size, part in parts:
        missing += part
        if 2 * missing >= size:
            taken.append(row)
            missing -= size
    return taken


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mix takes it.

    Adds ``copy`` (1, 2, ...), or replaces it. Texts are never cut: where the mix takes a part of
    a document, it is left out or whole, so that its source stays within half a document of
    its target. Rows count on their own, also those without an id or with the id of another.
    Documents of which nothing is taken are left out.

    A quota ends in one document per source and shard, so those are few; they pass through
    the driver.
    """
    plain = [c for c in docs.columns if c.lower() != "copy"]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*plain).alias("doc")))
    taken = stored(mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), carried=["row"],
                               **options).where("taken > 0"))
    split = taken.where("taken % size > 0").selectExpr("source", "row", "size", "taken % size AS part").collect()
    split.sort(key=lambda r: (r["source"] or "", r["source"] is None, r["row"]))
    added = [row for _, own in groupby(split, key=lambda r: r["source"])
             for row in whole_copies((r["row"], r["size"], r["part"]) for r in own)]
    one = docs.sparkSession.createDataFrame([(row, 1) for row in added], "row long, one int")
    copies = (taken.join(one, "row", "left")
              .select("row", (F.expr("taken DIV size") + F.coalesce("one", F.lit(0))).cast("int").alias("copies"))
              .where("copies > 0"))
    return (rows.join(copies, "row").withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
            .select("doc.*", "copy"))
