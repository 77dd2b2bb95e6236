"""Scoring texts with a context-tree-weighted byte model.

A text is its words, A-Z lower-cased, with one space between them and one end mark. Every
byte is coded as eight binary choices. For each choice the model keeps Krichevsky-Trofimov
counts under the last 0, 1, ... ``depth`` bytes, and mixes the estimates by how well each depth
explained the training corpus (context-tree weighting). Contexts met fewer than ``LEAST``
times are one branch of the context above them, so every byte counts, and a larger corpus
gives a larger tree.

The tree is a stored table with a row for each ``TOP``-byte context, which holds all that is
below it. Rows are weighed on their own; only the levels above them, whose size the alphabet
bounds, are weighed in one place.

Beside it stands a word model with add-one smoothing, as the yardstick.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.llm import flat_text as ft
from vesta.llm.common import stored

TOP = 3
LEAST = 8
END = 10


class Level(NamedTuple):
    """One binary choice under all known contexts of one depth.

    ``rows`` are the keys under those contexts and ``place`` is the node of each. ``own`` and
    ``rest`` estimate that the bit is 1, from all a node saw and from what no known deeper
    context holds. ``log_p`` is the weighted log probability of all it saw.
    """

    rows: np.ndarray
    place: np.ndarray
    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_p: np.ndarray
    weight: np.ndarray
    own: np.ndarray
    rest: np.ndarray


class Mix(NamedTuple):
    """Per binary choice and key: the estimate mixed so far, the weight left for deeper
    contexts, and the probability of a 1 if there are none."""

    mixed: np.ndarray
    left: np.ndarray
    chance: np.ndarray


def _keys(block: ft.Block, words: ft.Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte below the ``depth`` bytes before it, as one number; document bounds."""
    data = ft.lower_ascii(block.data)
    count, length = np.diff(words.first), words.ends - words.starts
    row = ft.document_of(words)
    before = np.r_[0, np.cumsum(length)]
    coded = np.diff(before[words.first]) + np.maximum(count, 1)
    bounds = np.r_[0, np.cumsum(coded)]
    offset = bounds[:-1] + depth * np.arange(1, len(bounds))
    at = offset[row] + before[:-1] - before[words.first[row]] + np.arange(len(row)) - words.first[row]
    stream = np.full(bounds[-1] + depth * len(coded), END, np.uint8)
    stream[np.repeat(at - before[:-1], length) + np.arange(before[-1])] = data[~ft.SPACE[data]]
    inner = np.r_[row[1:] == row[:-1], False] if len(row) else np.zeros(0, bool)
    stream[(at + length)[inner]] = 32
    key = np.zeros(len(stream) - depth, np.int64)
    for place in range(depth + 1):
        key = (key << 8) | stream[place:len(stream) - depth + place]
    used = np.ones(len(stream), bool)
    for skipped in range(1, depth + 1):
        used[offset - skipped] = False
    return key[used[depth:]], bounds


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for arguments of at least one half."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4)
    y = x + 5
    return ((y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
            - np.log(shift))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of what each node saw, and its estimate that the next bit is 1."""
    block = (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
             - np.log(np.pi))
    return block, (ones + 0.5) / (zeros + ones + 1)


def _weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of a node, and the weight of its own estimate."""
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def _levels(key: np.ndarray, n: np.ndarray, depths: range, below: tuple | None = None) -> Iterator[list[Level]]:
    """For each of the eight choices its levels, deepest first.

    ``below`` has the nodes under the last of ``depths``: node, zeros, ones and ``log_p``. Without
    it, that is the tree's last level.
    """
    known = {}
    for depth in depths:
        _, place = np.unique((key >> 8) % 256**depth, return_inverse=True)
        known[depth] = np.flatnonzero((np.bincount(place, n)[place] >= LEAST) | (depth == 0))
    for bit in range(8):
        levels, inner = [], below
        for depth in reversed(depths):
            rows = known[depth]
            gram, size = key[rows] % 256**(depth + 1), n[rows]
            node, place = np.unique((gram >> 8 << 8) | (1 << bit) | ((gram & 255) >> (8 - bit)),
                                    return_inverse=True)
            one = (gram >> (7 - bit)) & 1
            zeros, ones = (np.bincount(place, size * x, len(node)) for x in (1 - one, one))
            held = [np.zeros(len(node))] * 3
            if inner is not None and len(node):
                above = inner[0] % 256**(depth + 1)
                at = np.minimum(np.searchsorted(node, above), len(node) - 1)
                of = node[at] == above
                held = [np.bincount(at[of], x[of], len(node)) for x in inner[1:]]
            log_p, own = _estimate(zeros, ones)
            other, rest = _estimate(zeros - held[0], ones - held[1])
            weight = np.ones(len(node))
            if below is not None or depth < depths[-1]:
                log_p, weight = _weigh(log_p, other + held[2])
            levels.append(Level(rows, place, node, zeros, ones, log_p, weight, own, rest))
            inner = (node, zeros, ones, log_p)
        yield levels


def _descend(levels: list[Level], mixed: np.ndarray, left: np.ndarray, chance: np.ndarray) -> None:
    """Mix the estimates of one choice from the shallowest level down, in place."""
    for level in reversed(levels):
        rows, place = level.rows, level.place
        mixed[rows] += left[rows] * (level.weight * level.own)[place]
        left[rows] *= (1 - level.weight)[place]
        chance[rows] = mixed[rows] + left[rows] * level.rest[place]


def _subtrees(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole rows of the tree, about ``most`` at a time."""
    for batch in batches:
        found = batch.column("found")
        ends = np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(most, ends[-1] if len(ends) else 0, most)) + 1,
                               len(ends)])
        for low, high in zip(cuts[:-1], cuts[1:]):
            key, n = found.slice(low, high - low).flatten().flatten()
            yield key.to_numpy(), n.to_numpy()


def byte_scores(seen: DataFrame, depth: int) -> DataFrame:
    """``(key, n, value)``: log10 probability of each coded byte under its deepest known context.

    ``seen(key, n)`` has every byte in its context once, with its count in training, 0 for
    those to be scored only.
    """
    suffix = F.shiftright("key", 8) % F.lit(256**TOP)
    tree = stored(seen.groupBy(suffix.alias("context")).agg(F.collect_list(F.struct("key", "n")).alias("found")))

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _subtrees(batches):
            for levels in _levels(key, n, range(TOP, depth + 1)):
                top = levels[-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (top.node % 256**TOP, top.zeros, top.ones, top.log_p)],
                    ["node", "zeros", "ones", "log_p"])

    below = (tree.select("found").mapInArrow(climb, "node long, zeros double, ones double, log_p double")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "log_p")]).toPandas())
    grams = (seen.groupBy((F.col("key") % F.lit(256**TOP)).alias("gram")).agg(F.sum("n").alias("n"))
             .toPandas().sort_values("gram"))
    gram = grams["gram"].to_numpy(np.int64)
    top = Mix(np.zeros((8, len(gram))), np.ones((8, len(gram))), np.full((8, len(gram)), 0.5))
    inner = tuple(below[c].to_numpy() for c in ("node", "zeros", "ones", "log_p"))
    for bit, levels in enumerate(_levels(gram, grams["n"].to_numpy(np.int64), range(TOP), inner)):
        _descend(levels, *(x[bit] for x in top))
    shared = seen.sparkSession.sparkContext.broadcast((gram, top))

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, top = shared.value
        for key, n in _subtrees(batches):
            at, value = np.searchsorted(gram, key % 256**TOP), np.zeros(len(key))
            for bit, levels in enumerate(_levels(key, n, range(TOP, depth + 1))):
                mixed, left, chance = (x[bit][at] for x in top)
                _descend(levels, mixed, left, chance)
                value += np.log10(np.where((key >> (7 - bit)) & 1, chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(value)], ["key", "n", "value"])

    return stored(tree.select("found").mapInArrow(descend, "key long, n long, value double"))


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _gather(docs: DataFrame, depth: int | None = None) -> DataFrame:
    """``(key, n)``: how often each byte below ``depth`` others, or each word, occurs in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def flush() -> pa.RecordBatch:
            key, n = _counted(keys, counts)
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for block in ft.blocks(batch.column("text"), 2 << 20):
                low = block._replace(data=ft.lower_ascii(block.data))
                found = ft.find_words(low)
                key = ft.hash_words(low, found) if depth is None else _keys(low, found, depth)[0]
                key, n = np.unique(key, return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > 6_000_000:
                    yield flush()
                    keys, counts, held = [], [], 0
        if keys:
            yield flush()

    return docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class Table(NamedTuple):
    """Values by key. ``slot`` leads from a key's hash to its place, for all but a few keys."""

    key: np.ndarray
    value: np.ndarray
    slot: np.ndarray

    @staticmethod
    def _slots(key: np.ndarray, size: int) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())

    @classmethod
    def of(cls, rows: DataFrame) -> Table:
        """From ``rows(key, value)``, each key once."""
        found = rows.select("key", "value").toPandas().sort_values("key")
        key = found["key"].to_numpy(np.int64)
        slot = np.zeros(2 << (2 * len(key)).bit_length(), np.int32)
        slot[cls._slots(key, len(slot))] = np.arange(len(key))
        return cls(key, found["value"].to_numpy(np.float64), slot)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, 0 where it has none, and whether it has one."""
        if not len(self.key):
            return np.zeros(len(key)), np.zeros(len(key), bool)
        place = self.slot[self._slots(key, len(self.slot))]
        hit = self.key[place] == key
        open_ = np.flatnonzero(~hit)
        place[open_] = np.minimum(np.searchsorted(self.key, key[open_]), len(self.key) - 1)
        hit[open_] = self.key[place[open_]] == key[open_]
        return np.where(hit, self.value[place], 0.0), hit


def _sum_rare(scored: DataFrame, keys: str, values: DataFrame) -> DataFrame:
    """``(row, <keys>_sum, <keys>_met)``: total and number of the values of a row's ``keys``."""
    return (scored.select("row", F.explode(keys).alias("key")).join(values.select("key", "value"), "key")
            .groupBy("row").agg(F.sum("value").alias(f"{keys}_sum"), F.count("*").alias(f"{keys}_met")))


def score_texts(docs: DataFrame, training: Column, depth: int = 5, common_share: float = 1e-6,
                common_bytes: float = 1e-7) -> DataFrame:
    """Log10 probability of every text under the byte model and under the word model.

    Learns from the rows where ``training`` holds. Returns one row per input row:
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of those, seen in training),
    ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte`` of the coded text. A
    null text counts as empty: one end. Other columns are ignored. ``depth`` (3 to 6) is the
    number of bytes before each that the byte model looks at; a deeper one needs more text.

    Words that make up at least ``common_share`` of the training tokens, at most
    1 / ``common_share`` of them, are looked up in a broadcast table, and so are bytes in
    their context from ``common_bytes`` of the training bytes. Rarer ones are joined.
    """
    if not TOP <= depth <= 6:
        raise ValueError(f"depth is {depth}, not {TOP} to 6")
    spark = docs.sparkSession
    learns = F.coalesce(training, F.lit(False))
    learned = docs.where(learns)
    ends = learned.count()
    seen = stored(_gather(learned, depth).unionAll(
        _gather(docs.where(~learns), depth).select("key", F.lit(0).cast("long").alias("n")))
        .groupBy("key").agg(F.sum("n").alias("n")))
    coded = seen.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    chances = byte_scores(seen, depth)
    words = stored(_gather(learned).withColumn("value", F.log10(F.col("n") + 1)))
    kinds, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    tokens, vocabulary = total + ends, kinds + (ends > 0)
    shared = spark.sparkContext.broadcast((Table.of(chances.where(F.col("n") > common_bytes * coded)),
                                           Table.of(words.where(F.col("n") > common_share * tokens))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, known = shared.value
        for batch in batches:
            for block in ft.blocks(batch.column("text")):
                low = block._replace(data=ft.lower_ascii(block.data))
                found = ft.find_words(low)
                key, bounds = _keys(low, found, depth)
                bits, met = chances.find(key)
                word = ft.hash_words(low, found).view(np.int64) if len(found.starts) else np.zeros(0, np.int64)
                value, hit = known.find(word)
                row = ft.document_of(found)
                n = len(bounds) - 1

                def rare(key: np.ndarray, hit: np.ndarray, first: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(
                        pa.array(np.r_[0, np.cumsum(~hit)][first].astype(np.int32)), pa.array(key[~hit]))

                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, n), pa.array(np.diff(found.first)),
                    pa.array(np.diff(bounds)), pa.array(np.diff(np.r_[0.0, np.cumsum(bits)][bounds])),
                    pa.array(np.bincount(row, value, n)), pa.array(np.bincount(row[hit], minlength=n)),
                    rare(word, hit, found.first), rare(key, met, bounds)],
                    ["doc_id", "words", "bytes", "score", "value", "known", "rare", "deep"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, words long, bytes long, score double, value double, known long, "
               "rare array<long>, deep array<long>").withColumn("row", F.monotonically_increasing_id()))
    none = F.lit(0)
    base = (F.col("value") + F.coalesce("rare_sum", none) + float(np.log10(ends + 1))
            - (F.col("words") + 1) * float(np.log10(tokens + vocabulary + 1)))
    return (scored.join(_sum_rare(scored, "rare", words), "row", "left")
            .join(_sum_rare(scored, "deep", chances), "row", "left")
            .withColumn("score", F.col("score") + F.coalesce("deep_sum", none)).select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_met", none) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte")))
