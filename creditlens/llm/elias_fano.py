"""Elias-Fano coding of ascending numbers, and an n-gram trie whose levels are coded with it.

All parts are flat arrays that can be views of one buffer, so a level can be sent, stored or
memory-mapped as it is.
"""

from __future__ import annotations

import numpy as np

#: Counts that a code of one byte stands for: exact while small, then in steps of about 8 %.
COUNT_LEVELS = np.unique(np.round(1.08 ** np.arange(290)).astype(np.int64))[:255]


class EliasFano:
    """Ascending whole numbers below 2**64: low bytes as they are, the rest as a bit vector in which
    the n-th one stands at position (high part + n)."""

    def __init__(self, low: np.ndarray, bits: np.ndarray) -> None:
        self.low, self.bits = low, bits  # bytes of shape (numbers, low bytes); packed bits
        words = np.zeros(-(-len(bits) // 8) * 8, np.uint8)
        words[: len(bits)] = bits
        self._words = words.reshape(-1, 8)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words).sum(1, dtype=np.int64))))

    @classmethod
    def encode(cls, values: np.ndarray, low_bytes: int | None = None) -> EliasFano:
        values = values.astype(np.uint64)
        if low_bytes is None:
            gap = int(values[-1]) // len(values) if len(values) else 0
            low_bytes = min(7, gap.bit_length() // 8)
        low = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :low_bytes]
        high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + len(high) if len(high) else 0, np.uint8)
        bits[high + np.arange(len(high))] = 1
        return cls(np.ascontiguousarray(low), np.packbits(bits))

    def __len__(self) -> int:
        return len(self.low)

    def _joined(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        full = np.zeros((len(low), 8), np.uint8)
        full[:, : low.shape[1]] = low
        return full.view(np.uint64).ravel() + (high.astype(np.uint64) << np.uint64(8 * low.shape[1]))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.bits))
        return self._joined(self.low, ones - np.arange(len(ones)))

    def at(self, numbers: np.ndarray) -> np.ndarray:
        """The values at given places, by selecting ones in the bit vector."""
        word = np.searchsorted(self._before, numbers, "right") - 1
        seen = np.cumsum(np.unpackbits(self._words[word], axis=1), axis=1, dtype=np.uint8)
        inside = np.argmax(seen == (numbers - self._before[word] + 1)[:, None], axis=1)
        return self._joined(self.low[numbers], word * 64 + inside - numbers)


class Trie:
    """Contexts, and for each its successors in ascending order with a coded count.

    A key has the context in its upper bits and the successor in the lower `successor_bits`.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, successor_bits: int) -> None:
        self.bits = np.uint64(successor_bits)
        self.mask = np.uint64((1 << successor_bits) - 1)
        contexts, first = np.unique(keys >> self.bits, return_index=True)
        self.contexts = contexts
        self.pointers = EliasFano.encode(np.append(first, len(keys)))
        self.successors = (keys & self.mask).astype(np.uint32)
        self.codes = (np.searchsorted(COUNT_LEVELS, np.minimum(counts, COUNT_LEVELS[-1]), "right")).astype(np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Codes of ascending keys, 0 for those the trie does not have.

        Each key's successor is searched only between its context's pointers.
        """
        found = np.zeros(len(keys), np.uint8)
        if not len(self.contexts) or not len(keys):
            return found
        wanted, context_of = np.unique(keys >> self.bits, return_inverse=True)
        place = np.minimum(np.searchsorted(self.contexts, wanted), len(self.contexts) - 1)
        known = self.contexts[place] == wanted
        low = np.where(known, self.pointers.at(place).astype(np.int64), 0)[context_of]
        end = np.where(known, self.pointers.at(place + 1).astype(np.int64), 0)[context_of]
        high, successor = end.copy(), (keys & self.mask).astype(np.uint32)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below = self.successors[middle] < successor[open_]
            low[open_] = np.where(below, middle + 1, low[open_])
            high[open_] = np.where(below, high[open_], middle)
        inside = np.flatnonzero(low < end)
        same = inside[self.successors[low[inside]] == successor[inside]]
        found[same] = self.codes[low[same]]
        return found


def decoded(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for; 0 for code 0."""
    return np.concatenate(([0], COUNT_LEVELS))[codes]
