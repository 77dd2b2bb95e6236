"""Compression of vectors to short codes, exact in integers.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in that part's codebook. Parts and entries are zero-padded to a power of two and
pass an integer Walsh-Hadamard transform, which multiplies every squared distance by the
padded width. Squared differences are added from the lowest sequency on, where most of a
part's energy lies, and an entry is dropped as soon as its sum exceeds the full distance of
a likely one. Nothing is rounded, so the nearest entry is the true one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Totals leave a task as digits of this many bits, so that sums over tasks cannot overflow.
DIGIT = 32
LARGEST = 2**63 - 1


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """Transform of the last axis (a power of two wide), coefficients by sequency."""

    def butterflies(y: np.ndarray) -> np.ndarray:
        width = y.shape[-1]
        step = 1
        while step < width:
            pairs = y.reshape(*y.shape[:-1], width // (2 * step), 2, step)
            y = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]],
                         axis=-2).reshape(y.shape)
            step *= 2
        return y

    rows = butterflies(np.eye(x.shape[-1], dtype=np.int64))
    sequency = np.count_nonzero(np.diff(rows, axis=1), axis=1)
    return butterflies(x)[..., np.argsort(sequency)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part; ties to the lower index.

    Both arguments are integer rows of one width.
    """
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    pad = [(0, 0), (0, width - parts.shape[1])]
    x, c = walsh_hadamard(np.pad(parts, pad)), walsh_hadamard(np.pad(entries, pad))
    partial = (x[:, :1] - c[None, :, 0]) ** 2
    likely = c[partial.argmin(axis=1)]
    bound = ((x - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= bound[:, None])
    reached = partial[row, entry]
    for k in range(1, width):
        reached = reached + (x[row, k] - c[entry, k]) ** 2
        left = reached <= bound[row]
        row, entry, reached = row[left], entry[left], reached[left]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(reached, starts) if len(starts) else reached
    hits = np.flatnonzero(reached == least[row])
    first = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
    return entry[first], reached[first] // width


@dataclass(frozen=True)
class Codebooks:
    """``entries[part][index]`` is a row of ``width`` integers; ``scale`` made them from floats."""

    entries: np.ndarray
    width: int
    scale: int

    def integers(self, vectors: pd.Series) -> np.ndarray:
        """``floor(scale * x)`` cut into parts: rows x parts x width."""
        parts = len(self.entries)
        flat = np.zeros((len(vectors), parts * self.width))
        for row, v in zip(flat, vectors):
            row[:len(v)] = v
        return whole_numbers(flat, self.scale, self.width).reshape(len(flat), parts, self.width)


def whole_numbers(x: np.ndarray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)``, in 64 bits where all later squares fit, else as unbounded integers."""
    if not x.size or np.abs(x).max() < 2**29 / (max(1, width) * scale):
        return np.floor(scale * x).astype(np.int64)
    exact = [(n * scale) // d for n, d in (float(v).as_integer_ratio() for v in x.ravel())]
    return np.array(exact, object).reshape(x.shape)


def _sound(vector: str) -> Column:
    """A vector without null, NaN or infinite components."""
    v = F.col(vector).cast("array<double>")
    return F.coalesce(F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))),
                      F.lit(False))


def _totals(books: Codebooks) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task: component sums of the parts nearest to each entry, and last their count."""

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((*books.entries.shape[:2], books.width + 1), object)
        for rows in frames:
            parts = books.integers(rows["embedding"])
            for p, entries in enumerate(books.entries):
                index, _ = nearest(parts[:, p], entries)
                order = np.argsort(index, kind="stable")
                used, starts, count = np.unique(index[order], return_index=True, return_counts=True)
                if books.width:
                    sums[p, used, :-1] += np.add.reduceat(parts[order, p], starts, axis=0)
                sums[p, used, -1] += count
        part, entry, position = np.nonzero(sums)
        left, digit = sums[part, entry, position], 0
        while len(left):
            more = np.abs(left) >= 2**DIGIT
            value = np.where(more, left & (2**DIGIT - 1), left)
            yield pd.DataFrame({"part": part, "entry": entry, "position": position, "digit": digit,
                                "total": value.astype(np.int64)})
            part, entry, position = part[more], entry[more], position[more]
            left, digit = left[more] >> DIGIT, digit + 1

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                  scale: int = 256) -> Codebooks:
    """Codebooks for ``vectors(vec_id, embedding)``.

    They start from the vectors with the ``entries`` smallest ids. Each round assigns all
    parts and replaces every used entry by the floor of its parts' mean. Rows without an id
    count in the means but start no entry; equal ids are told apart by their vectors. Vectors
    that are null or hold null or non-finite components are left out. Where lengths differ,
    or do not divide into ``parts``, zeros follow the shorter vectors.

    Only the codebooks pass through the driver: ``entries`` times a vector's length.
    """
    kept = vectors.where(_sound("embedding")).select("vec_id", F.col("embedding").cast("array<double>"))
    longest = kept.agg(F.max(F.size("embedding"))).head()[0] or 0
    width = math.ceil(longest / parts)
    first = (kept.where("vec_id IS NOT NULL").orderBy("vec_id", "embedding").limit(entries)
             .toPandas()["embedding"])
    books = Codebooks(np.zeros((parts, len(first), width), np.int64), width, scale)
    books = Codebooks(books.integers(first).swapaxes(0, 1), width, scale)
    for _ in range(rounds if len(first) else 0):
        found = (kept.select("embedding").mapInPandas(
                    _totals(books), "part int, entry int, position int, digit int, total long")
                 .groupBy("part", "entry", "position", "digit").agg(F.sum("total")).collect())
        sums = np.zeros((parts, len(first), width + 1), object)
        for part, entry, position, digit, total in found:
            sums[part, entry, position] += total << (DIGIT * digit)
        count = sums[..., -1:]
        means = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books.entries)
        small = not means.size or np.abs(means).max() < 2**29 / max(1, width)
        books = Codebooks(means.astype(np.int64) if small else means, width, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry's index for each part) and ``error``.

    ``error`` is the squared distance to the entries, summed over the parts, and stops at the
    largest long. One row per row with a sound vector; the others are left out, as are all
    rows when the codebooks are empty. Other columns are ignored.
    """

    @F.pandas_udf("code array<int>, error long")
    def encode(batch: pd.Series) -> pd.DataFrame:
        parts = books.integers(batch)
        found = [nearest(parts[:, p], entries) for p, entries in enumerate(books.entries)]
        error = sum(distance for _, distance in found)
        return pd.DataFrame({"code": list(np.stack([index for index, _ in found], axis=1)),
                             "error": np.minimum(error, LARGEST).astype(np.int64)})

    kept = vectors.where(_sound("embedding") & F.lit(books.entries.shape[1] > 0))
    return (kept.select("vec_id", "label", encode(F.col("embedding").cast("array<double>")).alias("found"))
            .select("vec_id", "label", "found.code", "found.error"))
