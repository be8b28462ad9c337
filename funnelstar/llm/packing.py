"""Pack pieces of documents into training sequences on many islands."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.llm.best_fit import evolve
from funnelstar.session import materialize

BLOCK = 20_000  # pieces that are packed together


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, islands: int = 2, epochs: int = 2, generations: int = 6, block: int = BLOCK
) -> DataFrame:
    """All columns of ``pieces`` with sequence_id and offset, the place in the sequence.

    ``length`` is at least 1 and at most ``capacity``. Pieces that fill a sequence get one of their
    own. The others are dealt by a hash into blocks of about ``block``, and every block is packed on
    each of its islands. After an epoch the best packing of an island joins the next island's
    population; the best of all at the end counts. A block leaves at most one sequence part empty that
    a packing of everything could have filled. An empty table gives an empty one.
    """
    pieces = materialize(pieces.withColumn("piece row", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-short.count() // block))
    start = short.select(
        F.pmod(F.xxhash64("piece row"), F.lit(blocks)).cast("int").alias("block"), "piece row",
        F.col("length").cast("int").alias("length"), F.lit(None).cast("long").alias("bin"), F.lit(-1).alias("origin"),
    )
    state = start.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
    for epoch in range(epochs):
        state = materialize(_epoch(state, capacity, generations, epoch), "packings")
        if epoch < epochs - 1:
            guests = state.withColumn("island", (F.col("island") + 1) % islands)
            state = state.unionByName(guests)
    best = state.groupBy("block", "island").agg(F.max("bin").alias("bins"))
    best = best.groupBy("block").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    packed = state.join(best, ["block", "island"]).select(
        "piece row", (F.col("block") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"), F.col("place").alias("offset")
    )
    joined = pieces.drop("sequence_id", "offset").join(packed, "piece row", "left")
    return joined.withColumns({
        "sequence_id": F.coalesce("sequence_id", -1 - F.col("piece row")), "offset": F.coalesce("offset", F.lit(0)).cast("long"),
    }).drop("piece row")


def _epoch(state: DataFrame, capacity: int, generations: int, epoch: int) -> DataFrame:
    """Let each island evolve from the packings that its rows carry; ``origin`` tells them apart."""

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "piece row"])
        packings = [own for _, own in rows.groupby("origin", sort=True)]
        first = packings[0].reset_index(drop=True)
        seeds = [own["bin"].to_numpy(np.int64) for own in packings if own["bin"].notna().all()]
        seed = (int(key[0]) * 64 + int(key[1])) * 64 + epoch
        lengths = first["length"].to_numpy(np.int64)
        bins = evolve(lengths, capacity, seeds, generations, seed)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        heads = np.r_[True, np.diff(bins[order]) > 0]
        place = np.empty(len(bins), np.int64)
        place[order] = before - before[np.maximum.accumulate(np.where(heads, np.arange(len(bins)), 0))]
        return first.assign(bin=bins, place=place, origin=key[1], island=key[1])[
            ["block", "island", "piece row", "length", "bin", "place", "origin"]
        ]

    schema = "block int, island int, `piece row` long, length int, bin long, place long, origin int"
    return state.groupBy("block", "island").applyInPandas(island, schema)
