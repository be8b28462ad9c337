"""Joins that split hot keys.

When one key holds a large share of the rows on one side (a load-test lead with a tenth of all
events, one lead acted on again and again), a shuffle join sends all of that key's rows to
one task. ``salted_join`` finds such keys with a pre-aggregated count, spreads their rows
over several salts by a hash of the row, and replicates only those keys' rows on the other
side once per salt. Keys below the threshold keep salt 0, so the join is unchanged for them.
A key is hot above a number of rows that grows with the table, so there are never more than
``MAX_HOT_KEYS`` of them and their table can always be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key above which the key is split.
HOT_ROWS = 1_000_000
# A key with less than this share of all rows is not hot, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys of ``big`` with more than ``hot_rows`` rows and the number of salts each needs."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(
        key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")
    )


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` split over several tasks.

    ``how`` is ``inner`` or ``left`` (``big`` on the left). Rows of a hot key go to salt
    ``hash(row) mod salts``, so the result does not depend on execution order.
    """
    hot = F.broadcast(hot_keys(big, key, max(hot_rows, big.count() // MAX_HOT_KEYS)))
    cols = big.columns
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_salts")).cast("int")),
    ).drop("_salts")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
