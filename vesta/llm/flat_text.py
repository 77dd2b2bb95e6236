"""Batches of texts as flat byte arrays.

Word and n-gram work on a whole batch runs in numpy on one buffer of UTF-8 bytes, with
no Python object per word. A null text counts as empty. Words are runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return, and never
cross from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C17
_POWERS: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Rows ``first .. first + len(bounds) - 1`` of a batch as one byte buffer."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range of every word, and the index of each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a text is never cut."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(flat)
    if not n:
        return
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, n)
        yield Block(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def find_words(block: Block) -> Words:
    data, bounds = block.data, block.bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(bounds), np.int64))
    inside = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    after_gap = edge[:n].copy()
    after_gap[1:] |= ~inside[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & after_gap)
    ends = np.flatnonzero(inside & before_gap) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(block: Block, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal in every process."""
    n = len(block.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[block.data] * _powers(_BASE, n), out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), n + 1)
    h = (sums[words.ends] - sums[words.starts]) * back[words.starts]
    return mix(h + (words.ends - words.starts).astype(np.uint64))


def hash_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, by its first word."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for place in range(length):
        h += codes[place:place + n] * _PLACE[place]
    return mix(h)


def run_starts(words: Words, length: int) -> np.ndarray:
    """Indices of the words at which a run of ``length`` words of one document starts."""
    n = len(words.starts)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    return np.flatnonzero(left >= length)


def document_of(words: Words) -> np.ndarray:
    """Row within the block for every word."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
