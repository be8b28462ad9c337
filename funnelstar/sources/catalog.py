"""Publishing written tables in the session catalog, and listing what is there.

Tables stay parquet folders; publishing registers each folder as an external table of a
database so SQL users can query it by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def publish(spark: SparkSession, database: str, tables: dict[str, str], location: str | None = None) -> None:
    """Register parquet folders as tables ``database.name``, replacing earlier registrations."""
    ensure_database(spark, database, location)
    for name, path in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database: name and type."""
    rows = [(t.name, t.tableType) for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "name string, tableType string")


def list_columns(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Columns of the named tables in ordinal order."""
    rows = [(n, i + 1, c.name, c.dataType) for n in names
            for i, c in enumerate(spark.catalog.listColumns(f"{database}.{n}"))]
    return spark.createDataFrame(rows, "table string, ordinal int, column string, dataType string")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a declared schema; a value that does not fit its type fails the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
