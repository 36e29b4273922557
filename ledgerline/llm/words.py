"""Word hashes of whole texts, computed with numpy on Arrow's own buffers.

A word's hash depends on its bytes only, so equal words hash alike in every
task, process and run. Hashing a batch costs a few array passes over its
bytes instead of a Python object per word. Memory stays bounded: a batch is
hashed in slices of about ``SLICE_BYTES``, and a longer text is cut between two
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one map)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


class Alphabet:
    """Which bytes belong to words, and which bytes count as equal."""

    def __init__(self, word_bytes: np.ndarray):
        self.is_word = word_bytes
        # Each byte stands for a 64-bit value; A-Z share the values of a-z.
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        values[65:91] = values[97:123]
        self.values = np.where(word_bytes, values, np.uint64(0))


def _without(*separators: range) -> np.ndarray:
    keep = np.ones(256, bool)
    for r in separators:
        keep[r.start:r.stop] = False
    return keep


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet(_without(range(0x20, 0x21), range(0x09, 0x0E)))
#: Words are runs of ASCII letters, digits and every character beyond ASCII.
_letters = _without(range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))
LETTERS = Alphabet(_letters)


@dataclass
class Words:
    """The word hashes of several texts, one after another."""

    hashes: np.ndarray
    offsets: np.ndarray  # text i has hashes[offsets[i]:offsets[i + 1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i]:self.offsets[i + 1]]


class WordHasher:
    """Hashes the words of Arrow string columns; make one per task."""

    def __init__(self, alphabet: Alphabet):
        self.alphabet = alphabet
        self._reach(SLICE_BYTES + 1)

    def _reach(self, n: int) -> None:
        self.power = _powers(_MULTIPLIER, n)
        self.inverse = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)

    def _slice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of the words in these bytes."""
        if len(data) >= len(self.power):
            self._reach(2 * len(data))
        inside = np.zeros(len(data) + 2, bool)
        np.take(self.alphabet.is_word, data, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.alphabet.values[data] * self.power[:len(data)], out=total[1:])
        return starts, mix((total[ends] - total[starts]) * self.inverse[starts])

    def _cut(self, data: np.ndarray, start: int, end: int) -> int:
        """Where to end a piece that starts at ``start``, without splitting a word."""
        stop = start + SLICE_BYTES
        while stop < end:
            gaps = np.flatnonzero(~self.alphabet.is_word[data[start:stop]])
            if len(gaps):
                return start + int(gaps[-1]) + 1
            stop += stop - start  # one word fills it all: take more
        return end

    def __call__(self, column: pa.Array) -> Words:
        """Word hashes per text; a null text has no words."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        hashes, starts, first = [], [], 0
        while first < len(column):
            # As many whole texts as fit in a slice, or one long text in pieces.
            last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES // 2, "right")) - 1
            last = min(max(last, first + 1), len(column))
            at, end = int(bounds[first]), int(bounds[last])
            if last - first > 1:
                for s, h in self._texts(data, bounds[first:last + 1]):
                    starts.append(s)
                    hashes.append(h)
            else:
                while at < end:
                    stop = self._cut(data, at, end)
                    s, h = self._slice(data[at:stop])
                    starts.append(s + at)
                    hashes.append(h)
                    at = stop
            first = last
        where = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        values = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        return Words(values, np.searchsorted(where, bounds, "left"))

    def _texts(self, data: np.ndarray, bounds: np.ndarray):
        """Several texts at once, each followed by a separator so words never join."""
        n = len(bounds) - 1
        size = int(bounds[-1] - bounds[0])
        padded = np.full(size + n, 0x20, np.uint8)
        shift = np.repeat(np.arange(n), np.diff(bounds))
        padded[np.arange(size) + shift] = data[bounds[0]:bounds[-1]]
        s, h = self._slice(padded)
        text = np.searchsorted(bounds[:-1] - bounds[0] + np.arange(n), s, "right") - 1
        yield s - text + bounds[0], h


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, in order; fewer words: none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out = mix(out * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:n + k])
    return out


@lru_cache
def hasher(alphabet_name: str) -> WordHasher:
    """The process's own hasher for ``"spaced"`` or ``"letters"`` words."""
    return WordHasher({"spaced": SPACED, "letters": LETTERS}[alphabet_name])


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
