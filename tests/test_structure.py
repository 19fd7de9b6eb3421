import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pharmaspark.plans import structure as S


def _dense(spark, d):
    m = S.complete_matrix(spark, d).toPandas()
    wide = m.pivot(index="row_ord", columns="col_ord", values="tpm").sort_index().sort_index(axis=1)
    return m, wide


def test_gene_and_sample_pairs(spark, sf_dir):
    _, wide = _dense(spark, sf_dir)
    x = wide.to_numpy()
    r = np.corrcoef(x)
    for min_r in (0.1, 0.5):
        got = {(a.row_ord_a, a.row_ord_b): a.r for a in S.gene_correlation_pairs(spark, sf_dir, min_r).collect()}
        rows = wide.index.to_numpy()
        with np.errstate(invalid="ignore"):
            ii, jj = np.nonzero(np.triu(r > min_r, 1))
        want = {(rows[i], rows[j]): r[i, j] for i, j in zip(ii, jj)}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    rs = np.corrcoef(x.T)
    got = {(a.col_ord_a, a.col_ord_b) for a in S.sample_correlation_pairs(spark, sf_dir, 0.4).collect()}
    cols = wide.columns.to_numpy()
    ii, jj = np.nonzero(np.triu(rs > 0.4, 1))
    assert got == {(cols[i], cols[j]) for i, j in zip(ii, jj)}


def test_correlation_matrix(spark, sf_dir):
    _, wide = _dense(spark, sf_dir)
    rs = np.corrcoef(wide.to_numpy().T)
    cols = list(wide.columns)
    got = S.correlation_matrix(spark, sf_dir).collect()
    n = len(cols)
    assert len(got) == n * (n - 1) // 2
    for g in got:
        assert abs(g.r - rs[cols.index(g.ord_a), cols.index(g.ord_b)]) < 1e-9


def test_approx_pairs(spark, sf_dir):
    exact = {(a.row_ord_a, a.row_ord_b): a.r for a in S.gene_correlation_pairs(spark, sf_dir, 0.6).collect()}
    approx = {(a.row_ord_a, a.row_ord_b): a.r for a in S.approx_gene_correlation_pairs(spark, sf_dir, 0.6).collect()}
    for k, r in exact.items():
        if r > 0.61:
            assert k in approx
    for k, r in approx.items():
        assert k in exact and abs(r - exact[k]) < 0.01


def test_sample_pca(spark, sf_dir):
    _, wide = _dense(spark, sf_dir)
    x = wide.to_numpy().T  # samples x genes
    xc = x - x.mean(axis=0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    got = S.sample_pca(spark, sf_dir).toPandas().set_index("col_ord").loc[wide.columns]
    for k, c in enumerate(("pc1", "pc2")):
        v = vt[k]
        sign = 1.0 if v[np.argmax(np.abs(v))] > 0 else -1.0
        np.testing.assert_allclose(got[c].to_numpy(), sign * u[:, k] * s[k], rtol=1e-6, atol=1e-6 * s[0])
    np.testing.assert_allclose(got["pct"].iloc[0], 100 * (s[:2] ** 2).sum() / (s ** 2).sum(), rtol=1e-9)


def test_standardized_spectrum(spark, sf_dir):
    _, wide = _dense(spark, sf_dir)
    x = wide.to_numpy().T
    xc = x - x.mean(axis=0)
    sd = xc.std(axis=0)
    z = np.divide(xc, sd, out=np.zeros_like(xc), where=sd > 0)
    s = np.linalg.svd(z, compute_uv=False)
    ratio = s ** 2 / (s ** 2).sum()
    kept = int(np.nonzero(np.cumsum(ratio) > 0.95)[0][0]) + 1
    got = S.standardized_pca_spectrum(spark, sf_dir).orderBy("component").toPandas()
    assert len(got) == kept
    np.testing.assert_allclose(got["singular_value"], s[:kept], rtol=1e-7)
    np.testing.assert_allclose(got["ratio"], ratio[:kept], rtol=1e-7, atol=1e-12)
    assert (got["max_singular"] - s[0]).abs().max() < 1e-6 * s[0]
