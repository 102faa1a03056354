"""Whitening against a direct eigendecomposition of the whole covariance matrix."""

import math

import numpy as np
import pytest

from tickwatch.llm.whitening import Spectrum, WhiteningRules, secular_roots, whiten


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "kept")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(5)


def test_secular_roots_are_eigenvalues():
    pick = np.random.default_rng(1)
    for size in (1, 2, 9, 40):
        poles = np.sort(pick.normal(size=size)) * 10.0 ** pick.integers(-3, 3)
        part = pick.normal(size=size)
        roots, _ = secular_roots(poles, part ** 2)
        assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(part, part)), rtol=1e-10, atol=1e-12)


def test_spectrum_of_added_blocks():
    pick = np.random.default_rng(2)
    x = pick.normal(size=(700, 12)) @ pick.normal(size=(12, 12)) + 1e6
    x[:, 3] = x[:, 4]  # a direction without variance
    found = Spectrum(12)
    for block in np.array_split(x, 9):
        found.add_block(block)
    direct = np.linalg.eigvalsh(np.cov(x.T, bias=True) * len(x))
    assert np.allclose(found.values, direct, atol=1e-9 * direct[-1])
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-9)


@pytest.mark.parametrize("copies", [1, 400])
def test_whitened_equals_direct(spark, copies):
    pick = np.random.default_rng(3)
    vectors = list(pick.normal(size=(300, 8)) * np.arange(1, 9)) + [np.ones(8)] * copies
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] + [0] * 7, [], [1.0, 2.0]]
    found = {r.row.vec_id: r for r in whiten(table(spark, vectors + odd), rules=WhiteningRules(5)).collect()}
    assert set(found) == set(range(len(vectors)))
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = centred @ axes / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(n)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found[0].explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert found[0].identity_error < 1e-9 and found[0].n == n
    assert [found[i].deviation for i in range(n)] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_few_rows(spark):
    assert whiten(table(spark, [None])).count() == 0
    assert whiten(table(spark, [[1, 2, 3]])).first().whitened == [None] * 3
    two = whiten(table(spark, [[1, 2, 3], [1, 2, 5]])).collect()
    assert sorted(abs(r.whitened[0]) for r in two) == pytest.approx([1, 1]) and two[0].whitened[1:] == [None] * 2
