"""Whitening against a dense eigensolver."""

import numpy as np
import pytest

from funnelstar.llm.whitening import leading_axes, whiten


@pytest.mark.parametrize("spectrum", [np.linspace(60, 50, 90), np.r_[1e6, 1e4, np.linspace(9, 1, 88)], np.r_[np.arange(7.0, 0, -1), np.zeros(83)]])
def test_axes_of_flat_steep_and_short_spectra(spectrum):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((90, 90)))[0]
    matrix, products = (turned * spectrum) @ turned.T, []
    values, axes = leading_axes(lambda x: products.append(x.shape[1]) or matrix @ x, 90, 6)
    assert np.allclose(values, spectrum[:6], rtol=1e-10)
    assert np.allclose(np.abs((axes * turned[:, :6]).sum(axis=0)), 1, atol=1e-12)
    assert max(products) < 20  # never the whole matrix


def rows():
    made = np.random.default_rng(5).integers(-40, 40, (300, 40)) * np.arange(1, 41) + 1_000_000
    return [(i, x.tolist(), 1) for i, x in enumerate(made)]


def test_whitened_vectors(spark):
    odd = [(900, None, 1), (901, [None] * 40, 1), (902, [1, 2], 1), (903, [], 1), (3, rows()[3][1], 1)]
    got = whiten(spark.createDataFrame(rows() + odd, "vec_id long, x array<long>, n long"), "x", components=5).collect()
    x = np.array([r[1] for r in rows() + odd[-1:]])
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :5]
    assert len(got) == 5 * n
    at = {r["vec_id"]: i for i, r in enumerate(got[::5])}
    found = np.array([r["whitened"] for r in got]).reshape(n, 5)[[at[i] for i in [*range(300), 3]]]
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose([r["explained"] for r in got[:5]], variances[::-1][:5] / variances.sum())
    sums = x.sum(axis=0)
    assert all(r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], sums)) for r in got)
    assert got[0]["n"] == n and got[0]["identity_error"] < 1e-9


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]):
        assert whiten(spark.createDataFrame(vectors, "vec_id long, x array<long>"), "x").count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    got = whiten(spark.createDataFrame([(1, [0, 0]), (2, [1 << 40, 1])], "vec_id long, x array<long>"), "x").collect()
    assert {r["deviation"] for r in got} == {None} and {r["component"] for r in got} == {1}
