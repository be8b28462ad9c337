"""Typed reads of the operational and export tables.

Every table is read with a declared schema (no inference), so a column that drifts in type
fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw export header after sanitising, in export order.
EXPORT_COLUMNS = (
    "lead_id_legacy", "Customer_Name", "customer_email", "Phone", "project_type", "Estimated_Value",
    "Stage", "created", "last_updated", "Rep", "Source", "Showroom", "channel", "won_date",
    "lost_reason", "quote_amount", "quote_status", "consult_date", "notes", "referrer", "priority",
    "zip", "__imported_by", "row_hash",
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, TS, DEC = StringType(), TimestampType(), DecimalType(18, 2)

SCHEMAS: dict[str, StructType] = {
    "lead_export": _schema(*[(c, S) for c in EXPORT_COLUMNS]),
    "app_leads": _schema(
        ("id", S), ("customerName", S), ("customerEmail", S), ("customerPhone", S), ("projectType", S),
        ("estimatedValue", DEC), ("stage", S), ("createdAt", TS), ("updatedAt", TS), ("rep_id", S),
        ("leadSource_id", S),
    ),
    "stage_events": _schema(
        ("id", S), ("lead_id", S), ("stage", S), ("enteredAt", TS), ("note", S), ("mirroredAt", TS),
    ),
    "quotes": _schema(
        ("id", S), ("lead_id", S), ("amount", DEC), ("status", S), ("issuedAt", TS), ("respondedAt", TS),
    ),
    "board_actions": _schema(
        ("action_id", S), ("action", S), ("lead_id", S), ("customerName", S), ("projectType", S),
        ("estimatedValue", DEC), ("rep_id", S), ("leadSource_id", S), ("requestedAt", TS),
    ),
    "reps": _schema(
        ("id", S), ("name", S), ("email", S), ("showroom", S), ("active", BooleanType()), ("createdAt", TS),
    ),
    "lead_sources": _schema(("id", S), ("name", S), ("channel", S), ("createdAt", TS)),
    "conform_rules": _schema(
        ("rule_set", S), ("priority", IntegerType()), ("match_kind", S), ("pattern", S), ("canonical", S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).app_leads``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
