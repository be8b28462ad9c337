"""Documents linked by the Jaccard similarity of their word shingles, found by PartEnum signatures.

Equal shingle sets are one node from the start, however many documents have them. Sets that share a
signature are candidates. First every set is compared with the smallest of each of its signatures,
which connects many copies, then with the nearest one outside its component by a sketch. At
last all pairs between the components that are left are compared, but for those that a sketch rules
out. No link is lost and no group of copies is spelled out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelstar.llm.arrow_runs import runs
from funnelstar.llm.components import connected_components
from funnelstar.llm.shingles import folded, most_different, parity_sketch, set_id, shingle_sets, signatures
from funnelstar.llm.text_map import slices
from funnelstar.session import in_few_files, materialize

BLOCK = 1024  # sets of one signature that are compared at once
FILE_SHINGLES = 8_000_000  # of the candidate sets in one file: 64 MB


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (distinct) and component_id, the smallest doc_id reachable
    by links between shingle sets with 100 * intersection >= ``percent`` * union.

    Texts without words (null ones too) have no shingles and link with nothing. Repeated rows stay.
    A null doc_id gets its component's smallest doc_id, or null if there is none. Other columns are
    ignored. Sets and shingles are compared by 64-bit hashes.
    """
    sets = materialize(_sets(docs, percent, width), "shingle-sets")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    shared = materialize(_shared_signatures(sets).repartition(cores), "shared-signatures")
    about = sets.where("signatures is not null").groupBy("set_id").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min(F.struct("doc_id", "text_key")).alias("row")
    )
    members = shared.select("set_id").union(shared.select("leader")).distinct()
    about = materialize(about.join(members, "set_id").repartition(cores), "candidate-sets")
    shingles = about.agg(F.sum("n")).first()[0] or 0
    full = materialize(in_few_files(_full_sets(docs, about, width), shingles, FILE_SHINGLES), "candidate-shingles")
    sketches = about.select("set_id", "n", "sketch")

    first = _possible(shared.select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct(), sketches, percent)
    roots = connected_components(_links(first, full, percent))
    for nearest in (True, False):
        rest = _pairs_between_components(shared, sketches, roots, percent, nearest)
        roots = connected_components(_links(rest, full, percent).union(roots))  # a root stands for the links found before

    labelled = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("root", "set_id")
    )
    least = labelled.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "group", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents of smallest doc_id of each group of similar ones, and all without words, as they are."""
    groups = similar_documents(docs.select("doc_id", "text"), percent)
    gone = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def _sets(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """A row per document; signatures only at a set's first document within a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            names, sizes, sketches, signed = [], [], [], []
            for hashes in shingle_sets(batch.column("text"), width):
                name = set_id(hashes)
                new = name not in seen and len(hashes) > 0
                seen.add(name)
                names.append(name)
                sizes.append(len(hashes))
                sketches.append(parity_sketch(hashes) if new else None)
                signed.append(signatures(hashes, percent).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(names, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(sketches, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "set_id", "n", "sketch", "signatures"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        read, "doc_id long, text_key long, set_id long, n int, sketch binary, signatures array<long>"
    )


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """(signature, set_id, leader) for signatures of several sets; leader is the smallest of them."""
    ordered = Window.partitionBy("signature").orderBy("set_id")
    return (
        sets.select("set_id", F.explode("signatures").alias("signature"))
        .select("signature", "set_id", F.lag("set_id").over(ordered).alias("last"),
                F.first("set_id").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("leader"))
        .where("set_id <> leader and set_id <> last")
        .drop("last")
    )


def _full_sets(docs: DataFrame, about: DataFrame, width: int) -> DataFrame:
    """(set_id, hashes) of the candidate sets, from one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            full = [hashes.view(np.int64) for hashes in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array(full, pa.list_(pa.int64()))], names=["set_id", "hashes"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    wanted = about.select("set_id", "row.doc_id", "row.text_key")
    found = rows.join(wanted, rows.id.eqNullSafe(wanted.doc_id) & (rows.key == wanted.text_key))
    return found.select("set_id", "text").mapInArrow(read, "set_id long, hashes array<long>").dropDuplicates(["set_id"])


def _both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of ``table`` for each end, named with the end's name."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(*[F.col(c).alias(end if c == "set_id" else f"{c}_{end}") for c in table.columns]), end)
    return pairs


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and sketches allow enough similarity."""

    @F.pandas_udf("boolean")
    def allowed(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for i, j, x, y in zip(n_a, n_b, a, b):
            x, y = folded([x, y])
            out.append(int(np.bitwise_count(x ^ y).sum()) <= most_different(i, j, percent))
        return pd.Series(out, dtype=bool)

    close = _both(pairs, sketches).where(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
    return close.where(allowed("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b")


def _links(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs that are similar enough by their full sets, which are too wide to send to Python by the thousands."""
    common = "size(array_intersect(hashes_a, hashes_b))"
    enough = F.expr(f"{100 + percent}L * {common} >= {percent}L * (size(hashes_a) + size(hashes_b))")
    return _both(pairs, full).where(enough).select("a", "b")


def _pairs_between_components(shared: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Possible pairs that share a signature but no component; with ``nearest``, of each set one at most
    for a signature and block.

    Signatures with the same sets count once, and those of two sets not at all, as these were compared
    before. The sets of a signature are dealt into blocks of about ``BLOCK``, and each two blocks meet
    on their own, so that a signature of very many sets is neither one task nor one group.
    """

    def compare(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        names, root, n, block, low, high = (
            rows.column(c).to_numpy() for c in ("set_id", "root", "n", "block", "low", "high")
        )
        words = folded(rows.column("sketch").to_pylist())
        low, high, n = low[0], high[0], n.astype(np.int64)
        for i in np.flatnonzero(block == low):
            others = np.flatnonzero((block == high) & (root != root[i]) & ((names > names[i]) | (low != high)))
            most = (n[others] + n[i]) * (100 - percent) // (100 + percent)
            near = np.abs(n[others] - n[i]) <= most
            others, most = others[near], most[near]
            differ = np.bitwise_count(words[others] ^ words[i]).sum(axis=1, dtype=np.int64)
            near = names[others[differ <= most]]
            if nearest and len(near):
                near = names[others[[np.argmin(differ - most)]]]
            yield np.stack([np.minimum(near, names[i]), np.maximum(near, names[i])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["signature", "low", "high"]):
            found = np.concatenate([*compare(rows)], axis=1)
            if found.size:
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    named = roots.withColumnRenamed("node", "set_id")
    everyone = shared.select("signature", "set_id").union(shared.select("signature", "leader").distinct())
    placed = everyone.join(named, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = placed.groupBy("signature").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("sets"),
    )
    mixed = mixed.where("least < most and size > 2").groupBy("size", "sets").agg(F.min("signature").alias("signature"))
    return (
        placed.join(mixed, "signature")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "set_id", "root", "block")
        .join(sketches, "set_id")
        .repartition("signature", "low", "high")
        .sortWithinPartitions("signature", "low", "high")
        .mapInArrow(read, "a long, b long")
        .distinct()
    )
