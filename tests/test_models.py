import numpy as np
import pytest
from pharmaspark.plans import models as M
from pharmaspark.plans.training import fit_drug_pca


@pytest.fixture(scope="module")
def scores(spark, sf_dir):
    return fit_drug_pca(spark, sf_dir).scores.select("drug", "cell_line", "side", "label", "component", "z").cache()


@pytest.fixture(scope="module")
def frames(scores):
    return scores.toPandas()


def _lstsq_predictions(frames, alpha=0.0, target=lambda y: y, back=lambda t: t):
    out = {}
    for drug, g in frames.groupby("drug"):
        w = g.pivot_table(index=["side", "cell_line"], columns="component", values="z")
        lab = g.groupby(["side", "cell_line"])["label"].first()
        if "test" not in w.index.get_level_values(0):
            continue
        tr, te = w.loc["train"], w.loc["test"]
        y = target(lab.loc["train"].reindex(tr.index).to_numpy())
        x1 = np.column_stack([np.ones(len(tr)), tr.to_numpy()])
        pen = alpha * np.eye(x1.shape[1])
        pen[0, 0] = 0
        b = np.linalg.solve(x1.T @ x1 + pen, x1.T @ y)
        pred = back(np.column_stack([np.ones(len(te)), te.to_numpy()]) @ b)
        for cl, p in zip(te.index, pred):
            out[(drug, cl)] = p
    return out


def _got(df):
    return {(r.drug, r.cell_line): r.predicted for r in df.collect()}


def test_ols_and_ridge_match_lstsq(scores, frames):
    for kind, alpha in (("ols", 0.0), ("ridge", 1.0)):
        got = _got(M.linear_fit(scores, kind, alpha))
        want = _lstsq_predictions(frames, alpha)
        assert got.keys() == want.keys()
        for k in want:
            assert abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k]))


def test_elastic_net_optimality(scores, frames):
    # Coordinate-wise optimality of the closed form on orthonormal features.
    per_drug, per_comp = M.moments(scores)
    coefs = M.linear_coefficients(per_drug, per_comp, "elastic_net", 1.0, 1.0).toPandas()
    comps = per_comp.toPandas()
    merged = coefs.merge(comps, on=["drug", "component"])
    shrunk = np.sign(merged["c"]) * np.maximum(np.abs(merged["c"]) - 1.0, 0)
    np.testing.assert_allclose(merged["b"], shrunk, atol=1e-12)
