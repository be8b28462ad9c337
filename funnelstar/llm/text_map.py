"""Add columns computed from a text column, a batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS = 1000  # texts that are worked on, and held as Python objects, at once


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, ``ROWS`` at a time at most."""
    return (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS))


def map_texts(
    docs: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]], carry: list[str], column: str = "text"
) -> DataFrame:
    """Columns ``carry`` of ``docs`` and those of ``fields``, which ``compute`` makes from the texts.

    A carried column that has the name of a new one is replaced. Texts may be null.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in carry if c not in new.names]
    names = kept if column in kept else [*kept, column]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = compute(batch.column(names.index(column)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=[*kept, *new.names])

    rows = docs.select(*names)
    return rows.mapInArrow(read, StructType(rows.schema.fields[: len(kept)] + new.fields))
