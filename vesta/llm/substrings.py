"""Removal of passages that an earlier document already holds.

Every run of ``length`` words is a suffix of its document cut at that depth. It has a prefix
of 18 bits, which stand for its first word and then its second, and a 64-bit code of the
whole run. A first pass counts suffixes per prefix; the second deals them into groups of about
``group_size``, each a range of prefixes or, where a prefix is frequent, of the codes below it.
In a group, suffixes of one code are a node at depth ``length``: a repeat. The node's smallest
document keeps it.

Copies inside one block of documents are settled before the shuffle, so a passage that
sits in a third of all documents reaches its group once per block and not once per
document. Two different runs get equal codes with a chance of about 2^-64, whatever words
they begin with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesta.llm import flat_text as ft
from vesta.llm.common import stored

PREFIX_BITS = 18
_SLICES = 64
_PART = "part int, ids binary, at binary, codes binary"


def _suffixes(block: ft.Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix, code, row and word position of each run of ``length`` words in the block."""
    words = ft.find_words(block)
    starts = ft.run_starts(words, length)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts, starts
    word = ft.hash_words(block, words)
    second = word[starts + min(1, length - 1)]
    prefix = (word[starts] >> np.uint64(54)) << np.uint64(8) | second >> np.uint64(56)
    row = ft.document_of(words)[starts]
    return prefix.astype(np.int64), ft.hash_runs(word, length)[starts], row, starts - words.first[row]


def _prefix_counts(docs: DataFrame, length: int) -> np.ndarray:
    """Suffixes per prefix: a table of fixed size, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << PREFIX_BITS, np.int64)
        for batch in batches:
            for block in ft.blocks(batch.column("text")):
                total += np.bincount(_suffixes(block, length)[0], minlength=len(total))
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(_SLICES), pa.int32()),
            "counts": [part.tobytes() for part in total.reshape(_SLICES, -1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [total.tobytes()]})

    kind = "slice int, counts binary"
    parts = (docs.select("text").mapInArrow(count, kind)
             .groupBy("slice").applyInPandas(add, kind).collect())
    total = np.zeros((_SLICES, (1 << PREFIX_BITS) // _SLICES), np.int64)
    for part in parts:
        total[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    return total.ravel()


def _split_by(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The distinct keys, and for each the bytes of its part of every column."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    return keys[order[firsts]], [
        [x.tobytes() for x in np.split(c[order], firsts[1:])] if len(keys) else [] for c in columns]


def repeated_runs(docs: DataFrame, length: int = 13, group_size: int = 2_000_000) -> DataFrame:
    """``(doc_id, at)``: starts of word runs that also start in a smaller ``doc_id``.

    ``docs`` has ``doc_id bigint``, ``text`` and ``shift int``, which is added to its positions.
    ``at`` holds int32 word positions; only documents with such runs have a row. Rows without an
    id are passed over.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", "shift")
    counts = _prefix_counts(docs, length)
    before = np.cumsum(counts) - counts
    homes = int(counts.sum() // group_size) + 1
    shared = docs.sparkSession.sparkContext.broadcast((before / group_size, counts / group_size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, share = shared.value
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            shifts = batch.column("shift").to_numpy(zero_copy_only=False)
            for block in ft.blocks(batch.column("text"), 3 << 20):
                prefix, code, row, at = _suffixes(block, length)
                if not len(code):
                    continue
                ids = doc_ids[block.first + row]
                at = at + shifts[block.first + row]
                order = np.argsort(code, kind="stable")
                ranked, owner = code[order], ids[order]
                firsts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
                least = np.repeat(np.minimum.reduceat(owner, firsts),
                                  np.diff(np.r_[firsts, len(ranked)]))
                copied = np.zeros(len(code), bool)
                copied[order] = owner > least
                depth = code.astype(np.float64) / 2.0**64
                part = (start[prefix] + share[prefix] * depth).astype(np.int32)
                part[copied] = -1 - ids[copied] % homes
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order])) + 1
                rows = [(int(part[x[0]]), ids[x].astype(np.int64).tobytes(),
                         at[x].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
                         b"" if part[x[0]] < 0 else code[x].tobytes())
                        for x in np.split(order, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    ["part", "ids", "at", "codes"])

    def nodes(rows: pd.DataFrame) -> pd.DataFrame:
        """Repeats of one subtree, dealt by document to as many homes as there are groups."""
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        at = np.concatenate([np.frombuffer(x, np.uint8).reshape(4, -1).T.ravel().view("<u4")
                             for x in rows["at"]])
        if rows["part"].iloc[0] >= 0:
            leaves = np.frombuffer(b"".join(rows["codes"]), np.uint64)
            order = np.argsort(leaves).astype(np.int32)
            leaves = leaves[order]
            same = leaves[1:] == leaves[:-1]
            del leaves
            # Only suffixes that share their code with a neighbour belong to a repeat.
            shared = np.r_[same, False] | np.r_[False, same]
            first = ~np.r_[False, same][shared]
            order = order[shared]
            owner, node = ids[order], np.flatnonzero(first)
            if len(node):
                owner = owner > np.repeat(np.minimum.reduceat(owner, node), np.diff(np.r_[node, len(owner)]))
            later = order[owner.astype(bool)]
            ids, at = ids[later], at[later]
        home, parts = _split_by(ft.mix(ids.view(np.uint64)).view(np.int64) % homes, ids, at)
        return pd.DataFrame({"home": home, "ids": parts[0], "at": parts[1]})

    def collect(rows: pd.DataFrame) -> pd.DataFrame:
        ids, (at,) = _split_by(np.frombuffer(b"".join(rows["ids"]), np.int64),
                               np.frombuffer(b"".join(rows["at"]), np.int32))
        return pd.DataFrame({"doc_id": ids, "at": at})

    return (docs.mapInArrow(deal, _PART).groupBy("part")
            .applyInPandas(nodes, "home bigint, ids binary, at binary").groupBy("home")
            .applyInPandas(collect, "doc_id bigint, at binary"))


def shift_repeated_ids(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``shift``: 0, or where rows share an id, the characters before.

    Positions of words stay apart when each row's shift is added to them. Rows of one id meet in
    one task.
    """
    several = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    before = Window.partitionBy("doc_id").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
    length = F.coalesce(F.length("text"), F.lit(0))
    shifted = stored(docs.join(several, "doc_id", "left_semi").withColumn(
        "shift", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("int")))
    return docs.join(several, "doc_id", "left_anti").withColumn("shift", F.lit(0)).unionByName(shifted)


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Each document without the words of runs that a smaller ``doc_id`` already holds.

    Returns ``doc_id``, ``text`` (kept words joined by one space), ``n_words`` and
    ``n_removed``, one row per input row. Runs are judged on the input. A null text has no
    words; a text of fewer than ``length`` words keeps them all, as does a row without an
    id. Rows with the same id never remove each other's words. Other columns are ignored.
    """
    docs = shift_repeated_ids(docs.select(F.col("doc_id").cast("long"), "text"))
    runs = repeated_runs(docs, length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole texts cross the network once; compressed, they take a third less room."""
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("shift"),
                 pa.array([squeeze(t.as_buffer()) for t in texts], pa.binary())], ["doc_id", "shift", "text"])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for rows in frames:
            out = []
            for text, shift, found in zip(rows["text"], rows["shift"], rows["at"]):
                words = expand(text).split()
                total = len(words)
                if found is not None:
                    cover = np.zeros(total + 1, np.int32)
                    at = np.frombuffer(found, np.int32) - shift
                    at = at[(at >= 0) & (at < total)]
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:total] == 0)]
                out.append((b" ".join(words).decode(), total, total - len(words)))
            kept = pd.DataFrame(out, columns=["text", "n_words", "n_removed"])
            kept.insert(0, "doc_id", rows["doc_id"].array)
            yield kept

    return docs.mapInArrow(pack, "doc_id bigint, shift int, text binary").join(runs, "doc_id", "left").mapInPandas(
        cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")
