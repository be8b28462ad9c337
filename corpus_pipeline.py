"""From raw documents to packed training sequences: five stages, each on what the one before kept.

All stages but the last keep the columns of the documents, further ones of any name included. Repeated rows
are documents of their own until near copies go; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.decontaminate import benchmark_overlap
from funnelstar.llm.jaccard_join import one_per_group
from funnelstar.llm.language import fit_languages, label_languages
from funnelstar.llm.line_runs import drop_repeated_lines
from funnelstar.llm.queries import packed
from funnelstar.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that no stage's own columns clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _together(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of the documents again, some of them changed."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in columns} | changed
    return found.select(*[own[c].alias(c) for c in columns])


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts too; give the others that lack a language the one they are in."""
    found = label_languages(_apart(docs), fit_languages(docs), carry=("doc_id", "text", "others")).where("lang_pred <> 'und'")
    return _together(found, docs.columns, lang=F.coalesce("others.lang", "lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them; drop documents that had nothing else.

    Null texts become empty.
    """
    kept = drop_repeated_lines(_apart(docs)).where(r"n_dropped = 0 or text rlike '\\S'")
    return _together(kept, docs.columns, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, and all without words."""
    return one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which passages of benchmark items are a twentieth or more."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = benchmark_overlap(_apart(docs), benchmark, carry=("doc_id", "text", "others"))
    return _together(found.where("not contaminated"), docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed(docs)


STAGES = [
    ("language", in_a_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what each keeps is stored before the next one starts."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
