import numpy as np
import pytest
from pyspark.sql import functions as F

from pharmaspark.operators import svd


def _cells(spark, x):
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "i long, r array<double>").repartition(8)
    return rows.select("i", F.posexplode("r").alias("j", "value"))


def _check(found, x, count):
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    np.testing.assert_allclose(found.values[:count], s[:count], rtol=1e-9)
    dense = lambda blocks, n: np.array([r.v for r in svd.vectors(blocks, count).orderBy("position").collect()])[:n]
    scores, loadings = dense(found.scores, x.shape[1]), dense(found.loadings, x.shape[0])
    signs = np.sign((loadings * u[:, :count]).sum(axis=0))
    np.testing.assert_allclose(loadings * signs, u[:, :count], atol=1e-5)
    np.testing.assert_allclose(scores * signs, (s[:count, None] * vt[:count]).T, atol=1e-5 * s[0])


def test_ten_thousand_columns(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3)) * [9, 6, 4] @ rng.normal(size=(3, 10_000)) + rng.normal(size=(60, 10_000))
    _check(svd.decompose(_cells(spark, x), *x.shape, lambda values: 3), x, 3)


def test_rounds_until_settled(spark, monkeypatch):
    """Narrower than the matrix, so that one round is not enough."""
    monkeypatch.setattr(svd, "WIDTH", 8)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(90, 3)) * [9, 6, 4] @ rng.normal(size=(3, 70)) + rng.normal(size=(90, 70)) * 0.1
    _check(svd.decompose(_cells(spark, x), *x.shape, lambda values: 3), x, 3)


def test_wider_when_values_are_close_or_too_few(spark, monkeypatch):
    monkeypatch.setattr(svd, "WIDTH", 8)
    monkeypatch.setattr(svd, "ROUNDS", 2)
    x = np.random.default_rng(3).normal(size=(24, 30))
    _check(svd.decompose(_cells(spark, x), *x.shape, lambda values: 12 if len(values) > 12 else None), x, 12)


def test_zero_and_repeated_rows(spark):
    x = np.zeros((7, 5))
    assert np.all(svd.decompose(_cells(spark, x), 7, 5, lambda v: 1).values == 0)
    x[2:5] = [1, 2, 3, 4, 5]
    assert svd.decompose(_cells(spark, x), 7, 5, lambda v: 1).values == pytest.approx([np.sqrt(165), 0, 0, 0, 0], abs=1e-9)
