import numpy as np
import pytest

from pharmaspark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, row long, n int"


def _expected(vectors, components=4):
    x = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - total / n) @ axes[:, :components] / np.sqrt(values[:components])
    return n, ((n * x - total) ** 2).sum(axis=1), white, values / values.sum()


def test_equals_numpy_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 7)) * np.arange(7, 0, -1) * 0.1).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + vectors[5:25]
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 7), (-4, [float("inf")] + [0.0] * 6), (-5, [None] + [0.0] * 6), (-6, [1.0, 2.0])]
    rows = [(i, v, "x", 1, 2) for i, v in [*enumerate(vectors), *odd]]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, deviation, white, share = _expected(vectors)
    assert len(got) == 4 * len(vectors)
    table = np.full(white.shape, np.nan)
    for r in got:
        assert r.n == n and int(r.deviation) == deviation[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(share[r.component - 1], rel=1e-9)
        table[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((table * white).sum(axis=0))
    np.testing.assert_allclose(table * signs, white, atol=1e-9)


def test_repeated_ids_keep_their_own_values(spark):
    rows = [(1, [0.0, 1.0], None, None, None), (1, [1.0, 0.0], None, None, None), (None, [2.0, 5.0], None, None, None)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    _, deviation, _, _ = _expected([r[1] for r in rows])
    assert sorted((r.component, int(r.deviation)) for r in got) == sorted((c, int(d)) for c in (1, 2) for d in deviation)


def test_no_rows_without_variance(spark):
    same = [(i, [1.0, 2.0], None, None, None) for i in range(3)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).columns == [
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
