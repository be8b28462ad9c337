"""Merkle manifest of a table: a digest of every row, group and the whole, and a proof for every row.

Nodes are labelled by tree, level and place. A node's digest is a message to its parent. Messages wait
in stored tables that Spark shuffles and sorts by the parent's label, which makes them one external
priority queue: a task takes all messages for the lowest labels, digests them and sends the results on.
A sweep the other way brings each node what its own proof lacks, from the root down to the rows.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelstar.session import materialize

FAN = 16  # nodes that share a parent
LEVELS = 2  # levels that a task climbs before it hands its messages on
BLOCK = FAN**LEVELS  # nodes that a task takes together, whatever the size of their tree
PROOF = "array<struct<before string, after string>>"
NODES = "tree string, place long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else byte count, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def _height(nodes: int, first: bool) -> int:
    """Levels above the nodes of a block. Only a tree's first block can hold the whole tree, which ends at one node."""
    height = 0
    while height < LEVELS and not (first and nodes == 1):
        nodes, height = -(-nodes // FAN), height + 1
    return height


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """Digests of a block's nodes, level by level: the queue hands each node its children's messages."""
    levels = [digests, *([] for _ in range(height))]
    queue = [(1, i // FAN, i, digest) for i, digest in enumerate(digests)]
    while queue[0][0] <= height:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        levels[level].append(sha256("".join(children).encode()).hexdigest())
        heappush(queue, (level + 1, place // FAN, place, levels[level][-1]))
    return levels


def _ascend(nodes: DataFrame) -> DataFrame:
    """The top node of every block, with its place among its tree's blocks."""

    def sweep(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        place, digests = rows["place"][0].as_py() // BLOCK, rows["digest"].to_pylist()
        top = _levels(digests, _height(len(digests), place == 0))[-1]
        return pa.table({"tree": rows["tree"][:1], "place": pa.array([place], pa.int64()), "digest": top})

    return nodes.select("tree", "place", "digest", _block()).groupBy("tree", "block").applyInArrow(sweep, NODES)


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Give every node its proof. ``above`` has tops and proof of each block's top node, by tree and place."""
    kinds = {f.name: f.dataType.simpleString() for f in [*nodes.schema, *above.schema]}

    def sweep(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        digests = rows["digest"].to_pylist()
        levels = _levels(digests, _height(len(digests), rows["place"][0].as_py() < BLOCK))
        proofs = [[(step["before"], step["after"]) for step in top["proof"][0].as_py()]]
        for level in reversed(levels[:-1]):
            runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
            proofs = [
                [("".join(run[:i]), "".join(run[i + 1:])), *rest] for run, rest in zip(runs, proofs) for i in range(len(run))
            ]
        before, after = ([step[side] for proof in proofs for step in proof] for side in (0, 1))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
        tops = top["tops"].take(pa.array(np.zeros(len(digests), np.int64)))
        return rows.drop_columns(["block"]).append_column("tops", tops).append_column("proof", pa.ListArray.from_arrays(ends, steps))

    blocks = nodes.withColumn("block", _block()).groupBy("tree", "block")
    tops = above.select("tree", F.col("place").alias("block"), "tops", "proof").groupBy("tree", "block")
    schema = ", ".join(f"{name} {kinds[name]}" for name in (*nodes.columns, "tops", "proof"))
    return blocks.cogroup(tops).applyInArrow(sweep, schema)


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in each tree by ``order``, and store the result.

    Ranges of all nodes are numbered apart, so a tree with most of them is spread over many tasks. A tree
    that goes on from one range to the next is numbered on; the table of these has a row for each range at most.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    dealt = dealt.drop(*{*order} - {"digest"}).select("*", F.spark_partition_id().alias("part"), F.lit(0).cast("long").alias("nth"))

    def number(batches):
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column("tree").dictionary_encode()
            codes = trees.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            nth = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
            if trees[0].as_py() == last:
                nth[: starts[1] if len(starts) > 1 else None] += seen
            last, seen = trees[-1].as_py(), int(nth[-1]) + 1
            yield batch.set_column(batch.num_columns - 1, "nth", pa.array(nth, pa.int64()))

    stored = materialize(dealt.mapInArrow(number, dealt.schema), "nodes")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("part", "tree").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    goes_on = F.broadcast(sizes.where("before > 0").select("part", "tree", "before"))
    placed = stored.join(goes_on, ["part", "tree"], "left").withColumn("place", F.col("nth") + F.coalesce("before", F.lit(0)))
    return placed.drop("part", "nth", "before")


def _sweeps(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, and the top nodes of their blocks, of these blocks' blocks and so on up to one node for each tree."""
    last, rounds = nodes.agg(F.max("place")).first()[0] or 0, [nodes]
    while last or len(rounds) == 1:
        rounds.append(materialize(_ascend(rounds[-1]), "nodes"))
        last //= BLOCK
    return rounds


def merkle_manifest(
    rows: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "source",
    key: str = "doc_id", carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Columns ``carry`` of every row, its ``leaf`` digest, the ``subroot`` of its group, the ``root`` and its ``proof``.

    A leaf digests ``columns``. The leaves of a group ascend by ``key`` (null first, ties by digest). While
    there are several nodes, each 16 consecutive ones, or what is left of them, become the digest of their joined
    digests. The subroots, ordered by group (null first, else by bytes), become the root in the same way. A
    proof has, for each level from the leaf to the root, the joined digests of the run before and after the
    node. Repeated rows are leaves of their own; an empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), row_digest(*map(F.col, columns)).alias("digest"), F.col(key).alias("key"), F.struct(*carry).alias("row")
    )
    in_groups = _sweeps(_placed(materialize(leaves, "leaves"), ["key", "digest"]))
    subroots = in_groups[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("key"), F.struct("tree").alias("row"))
    in_all = _sweeps(_placed(subroots, ["key"]))
    top = in_all[-1].select("tree", "place", F.struct(F.col("digest").alias("root")).alias("tops"), F.expr(f"cast(array() as {PROOF})").alias("proof"))
    groups = reduce(lambda above, nodes: _descend(nodes, above), reversed(in_all[:-1]), top)
    above = groups.select(
        "row.tree", F.lit(0).cast("long").alias("place"), F.struct("tops.root", F.col("digest").alias("subroot")).alias("tops"), "proof"
    )
    found = reduce(lambda above, nodes: _descend(nodes, above), reversed(in_groups[:-1]), above)
    return found.select("row.*", F.col("digest").alias("leaf"), "tops.subroot", "tops.root", "proof")
