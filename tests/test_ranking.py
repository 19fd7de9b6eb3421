import numpy as np
import pytest

from pharmaspark.operators.ranking import exact_quantiles


def test_exact_quantiles_of_uneven_groups(spark):
    """One large group, one value that holds a third of it, single values, and groups without any."""
    rng = np.random.default_rng(3)
    large = np.r_[rng.normal(size=2000), np.full(1000, 0.25)]
    groups = {1: large, 2: np.array([5.0]), 3: np.array([1.0, 2.0]), 4: rng.integers(0, 3, 50).astype(float)}
    rows = [(g, float(x), -float(x)) for g, own in groups.items() for x in own] + [(5, None, None), (None, 1.0, 1.0), (2, None, 7.0)]
    got = exact_quantiles(spark.createDataFrame(rows, "g int, a double, b double"), "g", ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()
    assert len(got) == 4 * 2 * 5
    for r in got:
        own = groups[r.g] if r.column == "a" else np.r_[-groups[r.g], [7.0] if r.g == 2 else []]
        assert r.value == pytest.approx(np.quantile(own, r.probability), abs=1e-12)
