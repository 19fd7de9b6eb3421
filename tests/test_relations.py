import numpy as np
import pytest

from pharmaspark.plans import relations as R
from pharmaspark.plans import structure
from pharmaspark.plans.expression import sample_metadata
from tests.conftest import assert_same


@pytest.mark.parametrize("block", [512, 7])
def test_compound_similarity(spark, sf_dir, odd_dir, monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK_DRUGS", block)
    for tables in (sf_dir, odd_dir):
        assert_same(R.compound_similarity(spark, tables), R.COMPOUND_SIMILARITY_SQL, tables, ["drug_a", "drug_b"], rel=1e-7)


def test_correlations_over_common_entries():
    """Also where a row varies elsewhere but not over the common entries."""
    a = np.array([[0.1, 0.1, 0.1, 5.0, 7.0]])
    b = np.array([[1.0, 2.0, 4.0, 9.0, 0.0], [3.0, 0.0, 0.0, 4.0, 9.0]])
    n, r = R.common_correlations(a, np.ones((1, 5)), b, np.array([[1.0, 1, 1, 0, 0], [1, 0, 0, 1, 1]]))
    assert n.tolist() == [[3, 3]] and np.isnan(r[0, 0])
    assert r[0, 1] == pytest.approx(np.corrcoef([0.1, 5, 7], [3, 4, 9])[0, 1])


def test_tissue_sensitivity(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        assert_same(R.tissue_sensitivity(spark, tables), R.TISSUE_SENSITIVITY_SQL, tables, ["drug", "tissue"], rel=1e-7)


def test_tissue_map_keeps_every_sample(spark, sf_dir):
    got = structure.cell_line_tissue_map(spark, sf_dir).toPandas()
    assert got["pc1"].mean() == pytest.approx(0, abs=1e-6 * got["pc1"].abs().max())
    meta = {r.col_ord: (r.cell_line, r.tissue, r["sample"]) for r in sample_metadata(spark, sf_dir).collect()}
    assert got["col_ord"].is_unique and len(got) == structure.sample_pca(spark, sf_dir).count()
    assert all(meta[r.col_ord] == (r.cell_line, r.tissue, r.sample) for r in got.itertuples())
