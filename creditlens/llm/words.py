"""Words of whole texts as NumPy arrays, cut and hashed straight from Arrow's UTF-8 bytes.

Texts are handled in portions of a quarter of a megabyte, so memory does not grow with a batch. Hashes
have 64 bits and do not depend on where a word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 256 << 10
HASHED_BYTES = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def byte_kinds(separators: bytes) -> np.ndarray:
    """Kind of each byte: 0 for a separator, 1 for a part of a word."""
    kinds = np.ones(256, np.uint8)
    kinds[list(separators)] = 0
    return kinds


#: Words end at ASCII white space.
SPACED = byte_kinds(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    counts: np.ndarray  # words of each text
    starts: np.ndarray  # byte positions
    ends: np.ndarray
    hashes: np.ndarray

    def texts(self) -> np.ndarray:
        """Row number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def portions(texts: pa.Array, most: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts that have at most `most` bytes together, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in a row, and where each begins; a null has none."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = SPACED) -> Words:
    """Runs of bytes of one kind other than 0; no word goes past the end of its text."""
    kind = kinds[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1]) if len(data) else None
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(counts, starts, ends, span_hashes(data, starts, ends))


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_powers = {"size": 0}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["size"] < size:
        size = max(size, HASHED_BYTES + 4096)
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            table = np.full(size, factor)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
        _powers["size"] = size
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans in ascending order that do not overlap, by differences of a running sum."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, base + HASHED_BYTES)))
        size = ends[last - 1] - base
        up, down = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[base : base + size]] * down[:size], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[end] - sums[begin]) * up[begin]
        first = last
    return mixed(hashes)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `length` words that lies in one text."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    texts = words.texts()
    total = words.hashes[:count]
    for step in range(1, length):
        total = total * _FACTOR + words.hashes[step : step + count]
    first = np.flatnonzero(texts[:count] == texts[length - 1 :])
    return first, mixed(total[first])


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or word) over each text."""
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return totals[offsets[1:]] - totals[offsets[:-1]]


def lists(items: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """An Arrow array of lists: the first counts[0] items, then the next counts[1], and so on."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(items) if isinstance(items, np.ndarray) else items)
