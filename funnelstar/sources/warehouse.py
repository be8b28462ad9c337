"""Stored tables that readers see change together.

A table is a list of parquet folders below the warehouse's own. New folders are written beside the
visible ones, and nobody reads them before a commit: one small file that names the folders of all tables.
So readers never see half a table, or one table new and another old, and a job that fails leaves
everything as it was. A table may be cut into parts, of which a job replaces only some.

Folders that no commit names any longer stay, since older readers may still use them; the owner of the
warehouse removes them. One job at a time may write.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Folders = dict[str, str]  # of a table's parts, by part; a table that is not cut has one called ""


@dataclass(frozen=True)
class Warehouse:
    """The tables below one root folder."""

    root: str

    def _commits(self) -> str:
        return f"{self.root.rstrip('/')}/commits"

    def tables(self, spark: SparkSession) -> tuple[int, dict[str, Folders]]:
        """Number of the newest commit (0 if there is none) and the folders of every table."""
        try:
            commits = spark.read.schema("name string, part string, folder string, commit int").json(self._commits())
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = commits.agg(F.max("commit")).first()[0] or 0
        found: dict[str, Folders] = {}
        for row in commits.where(F.col("commit") == newest).collect():
            found.setdefault(row["name"], {})[row["part"]] = row["folder"]
        return newest, found

    def draft(self, spark: SparkSession) -> Draft:
        """Start a change of the tables."""
        newest, tables = self.tables(spark)
        return Draft(spark, self, newest, tables)

    def has(self, spark: SparkSession, name: str) -> bool:
        return name in self.tables(spark)[1]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The visible version of a table; it stays readable when a later commit replaces it."""
        return self.draft(spark).read(name)


@dataclass
class Draft:
    """New versions of tables beside the visible ones, until ``publish``."""

    spark: SparkSession
    warehouse: Warehouse
    commit: int
    folders: dict[str, Folders]
    changed: set[str] = field(default_factory=set)

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table, or some of its parts, as it will stand after ``publish``."""
        own = self.folders[name]
        return self.spark.read.parquet(*[folder for part, folder in own.items() if parts is None or part in parts])

    def _write(self, name: str, rows: DataFrame, part: Column | None, in_order: bool = False) -> Folders:
        folder = f"{self.warehouse.root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
        self.changed.add(name)
        if part is None:
            rows.write.parquet(folder)
            return {"": folder}
        rows = rows.withColumn("part", part.cast("string"))
        if not in_order:  # rows of a part go to one task, or to several where it is large
            rows = rows.hint("rebalance", F.col("part"))
        rows.write.partitionBy("part").parquet(folder)
        found = self.spark.read.option("basePath", folder).schema("part string").parquet(folder).distinct().collect()
        return {row["part"]: f"{folder}/part={row['part']}" for row in found}

    def put(self, name: str, rows: DataFrame, part: Column | None = None, in_order: bool = False) -> DataFrame:
        """Write a table anew, cut by ``part`` if given, and return what was written.

        With ``in_order``, each task's rows already lie in few parts and are written where they are.
        """
        own = self._write(name, rows, part, in_order)
        if not own:  # nothing to cut
            own = self._write(name, rows, None)
        self.folders[name] = own
        return self.read(name)

    def put_parts(self, name: str, rows: DataFrame, part: Column) -> None:
        """Write only the parts that ``rows`` fall into; all others stay the same files."""
        self.folders[name] = self.folders[name] | self._write(name, rows, part)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table that is not cut, without writing the others again."""
        added = self._write(name, rows, None)[""]
        own = self.folders.get(name, {})
        self.folders[name] = own | {str(len(own)) if own else "": added}

    def publish(self) -> None:
        """Let readers see all new versions at once. Without any, nothing is written."""
        if not self.changed:
            return
        self.commit += 1
        rows = [(name, part, folder) for name, own in self.folders.items() for part, folder in own.items()]
        table = self.spark.createDataFrame(rows, "name string, part string, folder string")
        table.coalesce(1).write.mode("overwrite").json(f"{self.warehouse._commits()}/commit={self.commit}")
        self.changed = set()
