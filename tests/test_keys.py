"""Dense keys, next-row lookups and running sums against brute force, with a hot key."""

import random

import pytest
from pyspark.sql import functions as F

from funnelstar.operators.keys import dense_keys, running_sums


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(30):02d}"  # one group holds a third of the rows
        rows.append((g, rnd.randrange(50), i))
    return rows


def test_dense_keys_follow_the_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, i int")
    got = {r.i: r.k for r in dense_keys(df, ["g", "t", "i"], "k", partitions=7).collect()}
    expected = {i: k for k, (_, _, i) in enumerate(sorted(rows), start=1)}
    assert got == expected


def test_dense_keys_give_tied_rows_consecutive_keys(spark):
    rows = [("a", 1), ("b", 2), ("a", 3), ("a", 4), ("c", 5)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = sorted((r.g, r.k) for r in dense_keys(df, ["g"], "k", partitions=3).collect())
    assert [k for g, k in got if g == "a"] == [1, 2, 3]
    assert dict((g, k) for g, k in got if g != "a") == {"b": 4, "c": 5}


@pytest.mark.parametrize("partitions, n", [(1, 120), (5, 120), (60, 20)])
def test_the_next_row_comes_from_the_next_range_too(spark, partitions, n):
    rows = [(g, None if t % 7 == 0 else t, i) for g, t, i in _rows(n)]
    df = spark.createDataFrame(rows, "g string, t int, i int")
    keyed = dense_keys(df, ["g", "i"], "k", partitions=partitions, following=["g", "t"])
    got = {r.i: (r.next_g, r.next_t) for r in keyed.collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[2]))
    assert got == {i: after[:2] for (_, _, i), after in zip(ordered, [*ordered[1:], (None, None)])}
    assert keyed.columns == ["k", "g", "t", "i", "next_g", "next_t"]


def test_running_sums_span_blocks(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "g string, t int, i int")
    seq = dense_keys(df, ["g", "t", "i"], "seq", key_type="long", partitions=4)
    out = running_sums(seq, "g", "seq", {"s": F.col("t")}, block=7)
    got = {r.i: r.s for r in out.collect()}
    totals = {}
    for g, t, i in sorted(rows):
        totals[g] = totals.get(g, 0) + t
        assert got[i] == totals[g]
