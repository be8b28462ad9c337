"""Salted joins give the plain join's rows, with a key holding a third of the rows."""

from funnelstar.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot" if i % 3 == 0 else f"k{i % 17}", i) for i in range(600)], "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), ("zz", "Z")], "k string, w string")
    assert hot_keys(big, "k", hot_rows=50).collect()[0].k == "hot"
    for how in ("inner", "left"):
        plain = sorted(big.join(small, "k", how).collect())
        salted = sorted(salted_join(big, small, "k", how, hot_rows=50).select("k", "v", "w").collect())
        assert salted == plain


def test_hot_key_rows_spread_over_salts(spark):
    big = spark.createDataFrame([("hot", i) for i in range(1000)], "k string, v int")
    small = spark.createDataFrame([("hot", "H")], "k string, w string")
    out = salted_join(big, small, "k", "inner", hot_rows=100)
    assert out.count() == 1000
    assert hot_keys(big, "k", hot_rows=100).first()._salts == 10
