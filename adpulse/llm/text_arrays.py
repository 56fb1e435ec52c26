"""Many whole texts as flat NumPy arrays: word boundaries and hashes without a
Python loop over words.

Arrow stores a column of strings as one run of UTF-8 bytes. All word
definitions used here are delimited by ASCII characters, so word boundaries can
be found on the bytes; every function works on whole texts, a few megabytes of
them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # arrays made from a slice take about a hundred times its size
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(pattern: str) -> np.ndarray:
    """Which of the 256 byte values are in `pattern`, e.g. "09AZaz" for three ranges."""
    chosen = np.zeros(256, dtype=bool)
    for low, high in zip(pattern[::2], pattern[1::2], strict=True):
        chosen[ord(low):ord(high) + 1] = True
    return chosen


# Runs of anything but ASCII white space, and runs of letters and digits
# (every character outside ASCII counts as a letter).
SPACED_WORD = ~byte_class("  \t\r")
LETTER_WORD = byte_class("09AZaz\x80\xff")
_AS_IS = mix(np.arange(256, dtype=np.uint64))
_LOWER = _AS_IS.copy()
_LOWER[ord("A"):ord("Z") + 1] = _AS_IS[ord("a"):ord("z") + 1]


class Texts(NamedTuple):
    """Consecutive whole texts: their bytes and where each one begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text are set in `mask`."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


class Words(NamedTuple):
    """Words of some texts: hash, number of the text, first byte and end byte;
    `stems` has further hashes, of the words' first bytes alone."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: list[np.ndarray]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column into runs of whole texts of about `limit` bytes (a longer
    text comes alone). Null texts count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse; kept up to a slice's size."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= 2 * SLICE_BYTES:
        _powers = tuple(made)
    return tuple(made)


def find_words(texts: Texts, kind: np.ndarray, lower: bool = False, stems: tuple[int, ...] = ()) -> Words:
    """All words (runs of bytes in `kind`) with 64-bit hashes of their bytes,
    never 0. `lower` hashes A-Z as a-z; `stems` names lengths in bytes."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, [none.astype(np.uint64)] * len(stems))
    inside = kind[texts.data]
    cuts = np.unique(texts.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _base_powers(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum((_LOWER if lower else _AS_IS)[texts.data] * power[:n], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * inverse[starts])
    hashes[hashes == 0] = 1
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    heads = [mix((total[np.minimum(stops, starts + n)] - total[starts]) * inverse[starts]) for n in stems]
    return Words(hashes, owner, starts, stops, heads)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words inside one text, and the
    number of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[k:n + k]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mix(total[first]), first


def covered(n: int, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which of n words lie in a run of `length` words from one of `starts`."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0
