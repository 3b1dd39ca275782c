"""Whitening against plain sums of products and NumPy's covariance."""

import numpy as np
import pytest

from scorekit.llm.whitening import common_ones, fit_whitening, weigh

SCHEMA = "vec_id long, embedding array<double>, whitened string, n long"


@pytest.mark.parametrize("top", [1, 37, 2**40])
def test_weighted_common_ones_are_the_sums_of_products(top):
    x = np.random.default_rng(top).integers(0, top + 1, size=(131, 5))
    exact = x.astype(object).T @ x.astype(object)
    assert (weigh(common_ones(x, int(x.max()).bit_length())) == exact).all()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    draw = np.random.default_rng(5)
    v = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6))
    v = np.concatenate([v, v[:7]])  # repeated rows count each
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 6), (-4, [None] + [1.0] * 5), (-5, [float("inf")] * 6), (-6, [1.0, 2.0])]
    rows = [(int(i), x.tolist()) for i, x in enumerate(v)] + odd
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(3)
    fitted = fit_whitening(table, components=4)
    got = {r.vec_id: r for r in fitted.apply(table).collect()}
    assert set(got) == set(range(len(v)))

    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    off = len(x) * x - x.sum(axis=0)
    assert [int(got[i].deviation) for i in range(len(v))] == (off.astype(object) ** 2).sum(axis=1).tolist()
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (off / len(x)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    whitened = np.array([got[i].whitened for i in range(len(v))])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(fitted.explained, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    assert fitted.identity_error(table) < 1e-9


def test_components_without_variance_and_large_values(spark):
    rows = [(1, [1.0, 2.0**45, 5.0], "", 0), (2, [2.0, -(2.0**45), 5.0], "", 0), (None, [2.0, 0.0, 5.0], "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_whitening(table)
    assert fitted.explained[0] == pytest.approx(1) and fitted.explained[1:] == [0.0, 0.0]
    got = {r.vec_id: r for r in fitted.apply(table).collect()}
    assert int(got[1].deviation) == (3 * 64 - 64 * 5) ** 2 + (3 * 2**51) ** 2
    assert [w[1:] for w in (got[1].whitened, got[2].whitened, got[None].whitened)] == [[0.0, 0.0]] * 3
    same = fit_whitening(table.limit(1))
    assert same.explained == [0.0] * 3 and same.identity_error(table.limit(1)) == 0.0


def test_no_vectors(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, "", 0)], SCHEMA)) is None
