"""Connected components of an edge table by alternating star contractions.

Each step replaces edges by others to smaller nodes. Every step is a partial aggregation and joins,
so a node with very many edges is never gathered in one place. The edge table is written after each
step under the shared work folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.session import in_few_files, materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for each node that has an edge to another; root is its component's smallest node.

    Edges with a null end and loops connect nothing. Repeated edges count once.
    """
    now = materialize(in_few_files(_canonical(edges.select(F.col(a).alias("u"), F.col(b).alias("v")))), "edges")
    before = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return now.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                now.select("u", "u").distinct()
            )
        before = size
        now = materialize(in_few_files(_small_star(_large_star(now)), size[0]), "edges")


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges from the smaller node u to the larger node v, each once."""
    return (
        edges.where("u <> v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or the node itself)."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _canonical(edges.join(least, "u").select(F.col("m").alias("u"), "v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours on the smallest of them."""
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    joined = edges.join(least, "v")
    return _canonical(joined.select(F.col("m").alias("u"), "v").union(joined.select("m", "u")))
