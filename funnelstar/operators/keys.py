"""Dense surrogate keys over a total order, and the next row in that order.

``row_number()`` over an unpartitioned window pulls a whole table into one task. Instead the
rows are range-partitioned on the order (plus a row hash, so a key shared by many rows still
spreads over several partitions), sorted within each partition, numbered, and written once as
a table in the shared work folder, so the sampled ranges and positions are never recomputed
differently after a lost executor.
Each row's key is its partition's offset (a running sum over one count per partition, a table
bounded by the partition count and therefore safe to broadcast) plus its position inside the
partition. The same small table brings the last row of a partition the first row of the next one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StructField, StructType

from ..session import materialize

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _sort_col(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def _add_following(rows: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Values of ``columns`` in the row after, as it stands in the partition; null in the last row."""

    def shifted(batch: pa.RecordBatch, after: pa.RecordBatch | None) -> pa.RecordBatch:
        held = [batch.column(c) for c in columns]
        first = [after.column(c)[:1] if after else pa.nulls(1, own.type) for c, own in zip(columns, held)]
        made = [pa.concat_arrays([own[1:], new]) for own, new in zip(held, first)]
        return pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    def add(batches):
        held = None
        for batch in filter(lambda b: b.num_rows, batches):
            if held:
                yield shifted(held, batch)
            held = batch
        if held:
            yield shifted(held, None)

    new = [StructField(prefix + c, rows.schema[c].dataType) for c in columns]
    schema = StructType([*rows.schema.fields, *new])
    return rows.mapInArrow(add, schema)


def dense_keys(df: DataFrame, order: list[str | Column], key: str, start: int = 1,
               partitions: int | None = None, key_type: str = "int",
               tiebreak: list[str | Column] | None = None, following: list[str] | None = None,
               prefix: str = "next_") -> DataFrame:
    """Add ``key`` = start, start+1, ... following ``order``; rows tied in ``order`` take consecutive keys.

    Ties are broken by ``tiebreak`` (if given) and then by a hash of the whole row. Each column of
    ``following`` is added once more under ``prefix``, with its value in the row that has the next key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    sort = [_sort_col(c) for c in [*order, *(tiebreak or [])]] + [F.col("_tie").asc()]
    ranged = (
        df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in cols]))
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tie")
    )
    following = following or []
    ranged = materialize(_add_following(ranged, following, prefix) if following else ranged, "keyed")
    pid = F.shiftright(F.col("_rid"), _POS_BITS)
    ranges = ranged.groupBy(pid.alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.min_by(c, "_rid").alias(f"_first_{c}") for c in following])
    in_order = Window.orderBy("_pid")
    offsets = ranges.select(
        "_pid", "_n", (F.sum("_n").over(in_order) - F.col("_n")).alias("_off"),
        *[F.lead(f"_first_{c}").over(in_order).alias(f"_after_{c}") for c in following],
    )
    joined = ranged.join(F.broadcast(offsets), pid == offsets["_pid"], "inner")
    position = F.col("_rid").bitwiseAND(F.lit(_POS_MASK))
    last = position == F.col("_n") - 1
    return joined.select(
        (F.col("_off") + position + F.lit(start)).cast(key_type).alias(key), *cols,
        *[F.when(last, F.col(f"_after_{c}")).otherwise(F.col(prefix + c)).alias(prefix + c) for c in following],
    )


def running_sums(seq_df: DataFrame, group: str, seq: str, values: dict[str, Column], block: int = 100_000) -> DataFrame:
    """Inclusive running sums of ``values`` within ``group`` in ``seq`` order.

    ``seq`` is a dense key over (group, order) as made by ``dense_keys``. Rows are cut into
    blocks of ``block`` consecutive keys: block totals (a partial aggregation) give each
    (group, block) a carry-in through a window over block totals only, and the running sum
    inside a block is a window over at most ``block`` rows. A group holding a large share of
    all rows is therefore spread over many blocks instead of one window partition.
    """
    blk = F.floor((F.col(seq) - 1) / F.lit(block))
    with_blk = seq_df.withColumn("_blk", blk.cast("long"))
    for name, expr in values.items():
        with_blk = with_blk.withColumn(f"_v_{name}", expr.cast("long"))
    totals = with_blk.groupBy(group, "_blk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    carry_w = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        group, "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(carry_w), F.lit(0)).alias(f"_c_{n}") for n in values]
    )
    local_w = Window.partitionBy(group, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_blk.join(carries, [group, "_blk"], "inner")
    for n in values:
        joined = joined.withColumn(n, F.col(f"_c_{n}") + F.sum(f"_v_{n}").over(local_w))
    return joined.drop("_blk", *[f"_v_{n}" for n in values], *[f"_c_{n}" for n in values])
