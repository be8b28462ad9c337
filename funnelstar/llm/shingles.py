"""Distinct word shingles of texts, and signatures that sufficiently similar sets of them share.

The signatures follow PartEnum: the domain of the 64-bit shingle hashes is cut into n ranges, and a set
is seen as n tokens, one for each range with the hash of what the set holds in it. Two sets with at most
d differing elements agree on at least n - d tokens. With all tokens in one global order (fuller ranges
first, as those are rarer), the first d + 1 tokens of both sets then have one in common, so only those
are signatures. Sizes are cut into bands that double, each with its own n; a set near the upper end of
its band signs for the next band too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from funnelstar.llm.word_arrays import SPACES, byte_class, mix, words

IS_WORD = byte_class(without=SPACES)
LEAST_SLOTS = 2048  # of a sketch
U = np.uint64
_TAG = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], U)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Per text its distinct shingle hashes, ascending. A text of fewer words has one shingle of all."""
    tags = np.resize(_TAG, width) + np.arange(width, dtype=U) * U(2)
    for part in words(column, IS_WORD):
        h, first = part.hashes, part.first
        runs = np.zeros(max(0, len(h) - width + 1), U)
        for i in range(width):
            runs += mix(h[i:i + len(runs)] + tags[i]) * tags[i]
        runs = mix(runs)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if high - low >= width:
                own = np.sort(runs[low:high - width + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif high > low:
                short = mix(h[low:high] + tags[:high - low]) * tags[:high - low]
                yield mix(np.array([short.sum(dtype=U) + U(high - low)]))
            else:
                yield h[:0]


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    total = np.array([len(hashes)], U) * _TAG[1] + mix(hashes ^ _TAG[0]).sum(dtype=U)
    return int(mix(total).view(np.int64)[0])


def most_different(size: int, other: int, percent: int) -> int:
    """How many elements lie in one of two sets only, at most, when their Jaccard similarity is enough."""
    return (size + other) * (100 - percent) // (100 + percent)


@cache
def _ranges(band: int, percent: int) -> np.ndarray:
    top = (2 << band) - 1
    n = most_different(top, top, percent) + 2
    return np.array([(i << 64) // n for i in range(1, n)], U)


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set (ascending hashes): similar but unequal sets share at least one."""
    size = len(hashes)
    largest = size * 100 // percent
    if not size or not most_different(size, largest, percent):
        return hashes[:0]  # nothing but an equal set is similar enough
    own = size.bit_length() - 1
    total = np.concatenate([np.zeros(1, U), np.cumsum(mix(hashes + _TAG[2]), dtype=U)])
    out = []
    for band in (own, own + 1) if largest >= 2 << own else (own,):
        edges = np.concatenate([[0], np.searchsorted(hashes, _ranges(band, percent)), [size]])
        held = np.diff(edges)
        token = mix(total[edges[1:]] - total[edges[:-1]] + np.arange(band << 32, (band << 32) + len(held), dtype=U) * _TAG[3])
        n = most_different(size, min(largest, (2 << band) - 1), percent) + 1
        order = np.lexsort((token, -held))[:n]
        out.append(token[order])
    return np.concatenate(out)


def parity_sketch(hashes: np.ndarray) -> bytes:
    """A bit per hash slot, set if an odd number of elements fall in it; at least two bits per element.

    Two sketches differ in no more bits than their sets differ in elements, so a pair whose sketches
    differ in more bits than allowed is surely not similar enough. ``LEAST_SLOTS`` keeps elements of
    short texts from falling together, so that few other pairs pass.
    """
    slots = max(LEAST_SLOTS, 4 << max(0, len(hashes).bit_length() - 1))
    counts = np.bincount((hashes & U(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the length of the shortest."""
    width = min(map(len, sketches))
    rows = np.empty((len(sketches), width // 8), U)
    for i, sketch in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, U).reshape(-1, width // 8), axis=0)
    return rows
