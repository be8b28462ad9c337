"""What jobs do to rows on their way into a table: fresh ids, insert if absent, merge by key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fresh_ids(df: DataFrame, stamp: dt.datetime | None = None) -> DataFrame:
    """Add a random uuid per row, and a refresh time when ``stamp`` is given."""
    out = df.withColumn("id", F.expr("uuid()"))
    if stamp is not None:
        out = out.withColumn("refreshedAt", F.lit(stamp))
    return out


def insert_if_absent(existing: DataFrame, candidates: DataFrame, key: str, pick: str = "id") -> DataFrame:
    """Rows of ``candidates`` to append: one per natural key (smallest ``pick``), key not in ``existing``.

    The key is compared exactly (case and spaces matter). Reduction is a partial aggregation,
    so a key repeated many times never gathers in one task.
    """
    cols = candidates.columns
    reduced = (
        candidates.groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), F.col(pick)).alias("_row"))
        .select(key, "_row.*")
        .select(*cols)
    )
    return reduced.join(existing.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def append_absent(table_path: str, candidates: DataFrame, key: str, pick: str = "id") -> DataFrame:
    """Append to the table at ``table_path`` the candidate rows whose key it lacks; return the table.

    Only new files are added: rows already in the table are never rewritten.
    """
    spark = candidates.sparkSession
    existing = spark.read.parquet(table_path)
    insert_if_absent(existing, candidates.select(*existing.columns), key, pick).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def latest_by_key(rows: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (partial aggregation, no per-key sort)."""
    cols = rows.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row"))
        .select("_row.*")
    )


def merge_latest(existing: DataFrame, updates: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """Upsert ``updates`` into ``existing`` keeping, per key, the greatest version by ``order``.

    Idempotent and order-free: merging the same rows again, or in another order, gives the
    same table.
    """
    return latest_by_key(existing.unionByName(updates), key, order)
