"""Landing the raw lead export as bronze.

The export arrives as CSV (or an already-columnar copy of it) where every cell is text.
Bronze keeps the values verbatim: every column is read as string, nothing is inferred,
trimmed or re-cased, and repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tables import EXPORT_COLUMNS


def safe_name(header: str) -> str:
    """Trim a header name and turn inner spaces into '_' ('Customer Name' -> 'Customer_Name')."""
    return header.strip().replace(" ", "_")


def sanitise_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[safe_name(c) for c in df.columns])


def all_string(df: DataFrame, columns=EXPORT_COLUMNS) -> DataFrame:
    """Project onto the export columns, all cast to string, in export order; missing ones as NULL."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_export_csv(spark: SparkSession, path: str, header_names=None) -> DataFrame:
    """Read export CSV files with every column as string.

    Quoted fields may hold commas, quotes and newlines. Short rows are padded with NULL and
    surplus fields dropped (permissive mode with a declared schema). ``header_names`` are the
    raw header names in file order; by default the sanitised export header is assumed.
    """
    names = list(header_names) if header_names is not None else list(EXPORT_COLUMNS)
    schema = StructType([StructField(safe_name(n), StringType(), True) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_export_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar copy of the export and bring it to the bronze shape."""
    return all_string(sanitise_headers(spark.read.parquet(path)))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Header names of CSV files as they stand there; only the first lines are read."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path).columns


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header line to a new folder; only fields that need quotes get them, spaces stay."""
    df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)


def write_lines(lines: DataFrame, path: str, line_end: str, extension: str) -> None:
    """Write a column of text as it is to a new folder, one file per partition, named with ``extension``."""
    lines.write.option("lineSep", line_end).option("maxRecordsPerFile", 0).option("compression", "none").text(path)
    context = lines.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), folder.suffix(f"/{name.removesuffix('.txt')}{extension}"))


def profile_columns(df: DataFrame, headers: list[str]) -> DataFrame:
    """One row per column: rows, cells that are filled (neither null nor empty), different values and the longest.

    One pass over the table counts the values of all columns together, so a value that fills most of a
    column is summed up before it is sent anywhere.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(df.columns, start=1)])
    values = df.select(F.inline(cells)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    found = values.groupBy("position").agg(
        F.sum("n").alias("totalRows"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
        F.count_if(filled).alias("distinctValues"), F.coalesce(F.max(F.length("value")), F.lit(0)).alias("longest"))
    names = df.sparkSession.createDataFrame(
        [(i, h, c) for i, (h, c) in enumerate(zip(headers, df.columns), start=1)], "position int, header string, columnName string")
    return names.join(found, "position", "left").fillna(0)
