"""Words of many texts as numpy arrays: boundaries and 64-bit hashes without a Python object per word.

Texts arrive as Arrow columns, whose UTF-8 bytes are read in place. A word is a run of bytes of one
class; every byte of a multi-byte character is 0x80 or above, so a class that holds all of those or
none of them never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are taken in slices of about this many bytes, to bound working memory

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32

_VALUES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_class(without: bytes = b"", only: bytes | None = None) -> np.ndarray:
    """A table over the 256 bytes that is true for the bytes of words."""
    table = np.zeros(256, bool) if only is not None else np.ones(256, bool)
    table[list(only if only is not None else without)] = only is not None
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts: ``hashes``, byte ``starts`` and ``ends`` within ``data``, and per text
    the index of its first word (``first``, one entry more than texts)."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offset: int  # index of the slice's first text in the column
    text_starts: np.ndarray  # byte offset of each text within data

    def __len__(self) -> int:
        return len(self.first) - 1


def _utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def words(column: pa.Array, is_word: np.ndarray, fold: bool = True) -> Iterator[Words]:
    """Slices of the column's words in order; null texts have none. ``fold`` lower-cases A-Z."""
    if not len(column):
        return
    data, at = _utf8(column)
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, "right")) - 1)
        part = data[at[low]:at[high]]
        yield _slice(FOLD[part] if fold else part, at[low:high + 1] - at[low], is_word, low)
        low = high


def _slice(data: np.ndarray, at: np.ndarray, is_word: np.ndarray, offset: int) -> Words:
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[:-1][at[:-1] < at[1:]]  # first bytes of texts that are not empty
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        place = np.arange(len(data)) - np.maximum.accumulate(np.where(begins, np.arange(len(data)), 0))
        longest = int((ends - starts).max())
        powers = np.cumprod(np.full(longest, _STEP), dtype=np.uint64)
        values = np.where(inside, _VALUES[data] * powers[np.minimum(place, longest - 1)], np.uint64(0))
        hashes = mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at), offset, at)
