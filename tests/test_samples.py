import numpy as np
import pytest

from pharmaspark.plans import markers, training
from tests.conftest import assert_same


@pytest.mark.parametrize("block", [1024, 64])
def test_response_marker_genes(spark, sf_dir, odd_dir, monkeypatch, block):
    monkeypatch.setattr(training, "GENE_BLOCK", block)
    for tables in (sf_dir, odd_dir):
        assert_same(markers.response_marker_genes(spark, tables), markers.RESPONSE_MARKER_GENES_SQL, tables, ["drug", "rank"], rel=1e-7)
