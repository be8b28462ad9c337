"""Rows of one key at a time from a stream of Arrow batches that is sorted by the key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The stream cut where one of the integer columns ``keys`` changes; no key may be null.

    Only the current run is held, so a caller bounds memory by bounding how many rows share a key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield _joined(held)
            held = []
        edges = [0, *changes.tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            if low:
                yield _joined(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
