"""The operators applied to whole tables of a folder, each with the digests that tell results apart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.decontaminate import benchmark_overlap
from funnelstar.llm.jaccard_join import similar_documents
from funnelstar.llm.language import fit_languages, label_languages
from funnelstar.llm.line_runs import drop_repeated_lines
from funnelstar.llm.merkle import folded, merkle_manifest, row_digest
from funnelstar.llm.packing import pack_pieces
from funnelstar.llm.page_text import extract_text
from funnelstar.llm.personal_data import CERTAIN as CERTAIN_PERSONAL
from funnelstar.llm.personal_data import find_personal_data
from funnelstar.llm.pivot_index import near_vectors
from funnelstar.llm.quality import fit_quality, score_quality
from funnelstar.llm.secrets import CERTAIN as CERTAIN_SECRETS
from funnelstar.llm.secrets import find_secrets
from funnelstar.llm.token_pieces import token_pieces
from funnelstar.llm.warc import mark_revisits, read_archives, write_archives
from funnelstar.llm.whitening import whiten
from funnelstar.session import fresh_folder, materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Documents that no language model learns from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = label_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that others repeat."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def default_tokenizer() -> str:
    """The byte-level tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of a document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer or default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(_table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of similar documents that every document belongs to."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives below the shared work folder and read back from them."""
    folder = fresh_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = materialize(write_archives(mark_revisits(_table(spark, tables_dir, "pages")), folder), "archive-list")
    records = read_archives(archives, folder, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector among those of its label."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def _listed(found: DataFrame, kinds: tuple[str, ...], judged: str) -> DataFrame:
    """Counts of the certain kinds, a digest of their spans, all spans as text, and what ``judged`` says of each."""
    names = ", ".join(f"'{kind}'" for kind in kinds)
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(found, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in kinds],
        F.sha2(F.expr(joined.format(f"filter(found, x -> x.kind in ({names}))")), 256).alias("base_sha256"),
        F.expr(joined.format("found")).alias("spans"), F.expr(f"transform(found, x -> {judged})").alias("judged"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return _listed(find_personal_data(_table(spark, tables_dir, "documents")), CERTAIN_PERSONAL, "x.score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; a document's source stands for its repository and owner."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    return _listed(found, tuple(CERTAIN_SECRETS), "struct(x.repositories, x.owners, x.live)")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in 64ths, whitened along the 32 first principal axes; embeddings with a gap are left out."""
    rows = _table(spark, tables_dir, "embeddings").where("forall(embedding, c -> c is not null and abs(c) < 1e12)")
    whole = rows.select("vec_id", F.expr("transform(embedding, c -> floor(64 * cast(c as double)) + 1000000)").alias("x"))
    return whiten(materialize(whole, "fixed-point"), "x", components=32)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of all documents, and whether each would still pass if a fifth of them had lost their capitals."""
    docs = _table(spark, tables_dir, "documents")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    now = F.when(changed, row_digest(*map(F.col, columns[:-1]), small))
    found = merkle_manifest(docs.withColumn("changed", now), columns, carry=("doc_id", "changed"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.expr("folded_root = root"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality(docs.where(~held), _table(spark, tables_dir, "labels").where("quality = 1"))
    found = score_quality(docs, model)
    return found.select("doc_id", held.alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"))
