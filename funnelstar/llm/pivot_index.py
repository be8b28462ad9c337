"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points. Vectors that share at least two of these meet
in the inverted list of that pair of points, where their cosine is computed. Vectors of a length too
rare to have enough reference points are all in one list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.llm.arrow_runs import runs
from funnelstar.llm.components import connected_components
from funnelstar.session import materialize

BLOCK = 2048  # vectors of one list that are compared at once
MOST_PIVOTS = 2048


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def near_vectors(table: DataFrame, least: float = 0.93, nearest: int = 8, pivots: int | None = None) -> DataFrame:
    """Per row of ``table`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Two vectors link if their labels are equal and not null and their cosine is at least ``least``.
    ``n_links`` counts the links found, ``component_id`` is the smallest vec_id reachable by them, and
    ``kept`` is true for that vector. Vectors that are null, empty or zero, or hold null or non-finite
    parts, link with nothing, nor do vectors of different lengths. Rows that repeat a vec_id are vectors of
    their own. Equal vectors are one node, however many rows have them.

    ``pivots`` reference vectors are sampled; by default as many as the square root of the number of
    vectors, 64 to 2048, so that inverted lists stay short.
    """
    usable = F.expr(
        "label is not null and embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) is true"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    rows = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("kind"),
        F.when(usable, F.col("embedding")).alias("embedding"),
    ).withColumn("node", F.when(F.col("kind").isNotNull(), F.xxhash64("kind", "embedding")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("embedding").alias("embedding")
    )
    nodes = materialize(nodes, "vectors")
    number = pivots or int(min(MOST_PIVOTS, max(64, nodes.count() ** 0.5)))
    found = materialize(_links(nodes, _pivots(nodes, number), least, nearest), "vector-links")
    roots = connected_components(found.where("root is not null"), "node", "root").withColumnRenamed("root", "top")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    about = nodes.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    about = about.select(
        "node", F.coalesce("top", "node").alias("top"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    placed = rows.select("vec_id", "node").join(about, "node", "left")
    least_id = placed.where("top is not null").groupBy("top").agg(F.min("vec_id").alias("component_id"))
    return placed.join(least_id, "top", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _pivots(nodes: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Reference vectors by vector length, sampled by a hash."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(number).select("embedding").toArrow()
    by_length: dict[int, list] = {}
    for vector in sample.column("embedding").to_pylist():
        by_length.setdefault(len(vector), []).append(vector)
    return {length: _units(np.array(vectors, np.float64)) for length, vectors in by_length.items()}


def _links(nodes: DataFrame, pivots: dict[int, np.ndarray], least: float, nearest: int) -> DataFrame:
    """(node, links, root): links counted in a list, and the smallest node reached within it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = np.diff(column.offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                points = pivots.get(int(length), ())
                if len(points) >= nearest:
                    close = _units(_rows(part.column("embedding"))) @ points.T
                    top = np.sort(np.argsort(-close, axis=1, kind="stable")[:, :nearest], axis=1)
                else:
                    top = np.empty((part.num_rows, 0))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(top.astype(np.int32)), pa.list_(pa.int32()))],
                    names=["node", "copies", "kind", "embedding", "points"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["kind", "one", "two", "low", "high"]):
            block = group.column("block").to_numpy()
            low, high, one, two = (group.column(c)[0].as_py() for c in ("low", "high", "one", "two"))
            here, there = np.flatnonzero(block == low), np.flatnonzero(block == high)
            units = _units(_rows(group.column("embedding")))
            i, j = np.nonzero(units[here] @ units[there].T >= least - 1e-9)
            i, j = here[i], there[j]
            keep = i < j if low == high else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            keep = np.einsum("ij,ij->i", units[i], units[j]) >= least
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
            points = np.array(group.column("points").to_pylist())
            first = _first_list(points[i], points[j], one, two)
            links = np.bincount(i[first], copies[j[first]], len(nodes)) + np.bincount(j[first], copies[i[first]], len(nodes))
            root, before = nodes.copy(), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, i, before[j])
                np.minimum.at(root, j, before[i])
            linked = np.unique(np.concatenate([i, j]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])],
                names=["node", "links", "root"],
            )

    described = nodes.mapInArrow(
        describe, "node long, copies long, kind long, " + f"embedding {nodes.schema['embedding'].dataType.simpleString()}, points array<int>"
    )
    pairs = F.array(*[
        F.struct(F.get("points", F.lit(a)).alias("one"), F.get("points", F.lit(b)).alias("two"))
        for a, b in combinations(range(nearest), 2)
    ])
    single = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("two")))
    listed = materialize(described, "described-vectors")
    lists = listed.select("node", "kind", F.inline(F.when(F.size("points") > 0, pairs).otherwise(single)))
    sizes = lists.groupBy("kind", "one", "two").agg(F.count("*").alias("size")).where("size > 1")
    dealt = (
        lists.join(sizes, ["kind", "one", "two"])
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("node", "kind", "one", "two", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    keys = ["kind", "one", "two", "low", "high"]
    together = dealt.join(listed.select("node", "copies", "embedding", "points"), "node")
    return together.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, links long, root long")


def _first_list(a: np.ndarray, b: np.ndarray, one: int, two: int) -> np.ndarray:
    """Whether a pair meets here first: its two smallest shared points are those of this list."""
    if one == two:
        return np.ones(len(a), bool)
    shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(np.int32).max)
    shared.sort(axis=1)
    return (shared[:, 0] == one) & (shared[:, 1] == two)
