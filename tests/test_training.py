import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pharmaspark.plans import training as T
from tests.conftest import assert_same


def test_labels_split_genes(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(T.training_labels(spark, d), T.TRAINING_LABELS_SQL, d, ["drug", "cell_line"])
        assert_same(T.train_test_split(spark, d), T.TRAIN_TEST_SPLIT_SQL, d, ["drug", "cell_line"])
    assert_same(T.drug_training_genes(spark, sf_dir), T.DRUG_TRAINING_GENES_SQL, sf_dir, ["drug", "row_ord"],
                rel=1e-7)


def test_split_sizes(spark):
    labels = spark.createDataFrame([("d", f"L{i:02d}", 1.0, i) for i in range(11)],
                                   "drug string, cell_line string, label double, col_ord bigint")
    sides = [r.side for r in T.split_labels(labels).collect()]
    assert sides.count("test") == 3 and sides.count("train") == 8


def test_gene_selection_rule(spark):
    stats = spark.createDataFrame(
        [("d", i, f"G{i}", float(i), 1, float(i)) for i in range(1, 8)],
        "drug string, row_ord bigint, gene string, _sum double, _n bigint, variance double")
    assert T.select_genes(stats, 0.2).count() == 5
    assert T.select_genes(stats, 0.0).count() == 7
    assert T.select_genes(stats, 1.0).count() == 7
    ten = stats.unionByName(stats.where("row_ord <= 3").withColumn("row_ord", F.col("row_ord") + 7))
    assert T.select_genes(ten, 0.9).count() == 1


@pytest.fixture(scope="module")
def fit(spark, sf_dir):
    return T.fit_drug_pca(spark, sf_dir)


def test_drug_pca_against_numpy(spark, sf_dir, fit):
    lines = fit.lines.toPandas()
    genes = T.drug_training_genes(spark, sf_dir).toPandas()
    cells = T.tpm_cells(spark, sf_dir).select("row_ord", "col_ord", "value").toPandas()
    wide = cells.pivot(index="row_ord", columns="col_ord", values="value").fillna(0.0)
    fitted = fit.fit.toPandas()
    loads = fit.loadings.toPandas()
    scores = fit.scores.toPandas()
    for drug in sorted(fitted["drug"].unique())[:3]:
        dl = lines[lines.drug == drug].sort_values("idx")
        train = dl[dl.side == "train"]
        g = genes[genes.drug == drug].sort_values("row_ord")
        x = wide.loc[g["row_ord"], train["col_ord"]].to_numpy().T  # train lines x genes
        m = x.mean(axis=0)
        xc = x - m
        _, s, vt = np.linalg.svd(xc, full_matrices=False)
        var = s ** 2 / (len(train) - 1)
        ratio = s ** 2 / (s ** 2).sum()
        kept = int(np.nonzero(np.cumsum(ratio) > 0.9)[0][0]) + 1
        f = fitted[fitted.drug == drug].sort_values("component")
        assert len(f) == kept
        np.testing.assert_allclose(f["variance"], var[:kept], rtol=1e-7)
        v1 = vt[0] * np.sign(vt[0][np.argmax(np.abs(vt[0]))])
        l1 = loads[(loads.drug == drug) & (loads.component == 1)].set_index("row_ord").loc[g["row_ord"], "loading"]
        np.testing.assert_allclose(l1.to_numpy(), v1, atol=1e-8)
        allx = wide.loc[g["row_ord"], dl["col_ord"]].to_numpy().T
        raw1 = (allx - m) @ v1
        mu, sd = raw1[: len(train)].mean(), raw1[: len(train)].std()
        sc = scores[(scores.drug == drug) & (scores.component == 1)].set_index("cell_line").loc[dl["cell_line"], "z"]
        np.testing.assert_allclose(sc.to_numpy(), (raw1 - mu) / sd, atol=1e-7)


def test_train_scores_orthonormal(fit):
    z = fit.scores.where(F.col("side") == "train").toPandas()
    for drug, g in list(z.groupby("drug"))[:5]:
        w = g.pivot(index="cell_line", columns="component", values="z").to_numpy()
        np.testing.assert_allclose(w.mean(axis=0), 0, atol=1e-9)
        np.testing.assert_allclose(w.T @ w / len(w), np.eye(w.shape[1]), atol=1e-7)


def test_gene_rows_are_sent_once_for_hundreds_of_drugs(spark):
    lines = spark.range(300).selectExpr("concat('d', id) as drug", "explode(sequence(0, 2)) as idx").selectExpr(
        "drug", "idx", "cast(idx as bigint) as col_ord", "2 as n_train")
    assert T.drug_columns(lines).select("part").distinct().count() == 1


def test_components_of_drugs_that_keep_different_genes(spark):
    x = np.random.default_rng(3).gamma(2.0, 50.0, (12, 7))
    common = np.arange(12) < 8
    rows = spark.createDataFrame(
        [(g, f"G{g}", g % 3, list(range(7)), x[g].tolist(), bool(common[g])) for g in range(12)],
        "row_ord bigint, gene string, block int, cols array<int>, vals array<double>, common boolean")
    drugs = {"a": ([0, 1, 2, 3, 4], 4, []), "b": ([6, 5, 3, 1], 3, [0, 9]), "c": ([2, 4, 6, 0, 1, 5], 5, [1, 2, 10, 11])}
    columns = spark.createDataFrame([(d, c, n, 0) for d, (c, n, _) in drugs.items()], "drug string, cols array<int>, n_train int, part int")
    members = spark.createDataFrame(
        [(d, 0, b, c, n, [g for g in changed if g % 3 == b]) for d, (c, n, changed) in drugs.items() for b in range(3)],
        "drug string, part int, block int, cols array<int>, n_train int, changed array<bigint>")
    found = T.line_components(rows, members, columns, 0.999999).toPandas()
    for drug, (cols, n, changed) in drugs.items():
        kept = common.copy()
        kept[changed] ^= True
        own = x[kept][:, cols]
        own = own - own[:, :n].mean(axis=1, keepdims=True)
        _, s, vt = np.linalg.svd(own[:, :n].T, full_matrices=False)
        got = found[found.drug == drug].sort_values("component")
        np.testing.assert_allclose(got["eigenvalue"], s[: len(got)] ** 2, rtol=1e-9)
        assert len(got) == n - 1
        np.testing.assert_allclose(np.abs(np.vstack(got["raw"])), np.abs(vt[: n - 1] @ own), rtol=1e-6, atol=1e-6)


def test_signs_follow_the_largest_loading_and_lines_are_not_sent_to_every_team(spark):
    x = np.random.default_rng(5).gamma(2.0, 50.0, (12, 7))
    rows = spark.createDataFrame(
        [(g, f"G{g}", g % 3, list(range(7)), x[g].tolist(), g < 8) for g in range(12)],
        "row_ord bigint, gene string, block int, cols array<int>, vals array<double>, common boolean")
    drugs = {"a": ([0, 1, 2, 3, 4], 4, []), "b": ([6, 5, 3, 1], 3, [0, 9]), "c": ([2, 4, 6, 0, 1, 5], 5, [1, 2, 10, 11])}
    columns = spark.createDataFrame([(d, c, n, 0) for d, (c, n, _) in drugs.items()], "drug string, cols array<int>, n_train int, part int")
    members = spark.createDataFrame(
        [(d, 0, b, c, n, [g for g in changed if g % 3 == b]) for d, (c, n, changed) in drugs.items() for b in range(3)],
        "drug string, part int, block int, cols array<int>, n_train int, changed array<bigint>")
    for loud in (12, 1):
        eigen = T.line_components(rows, members, columns, 0.999999, loud).cache()
        assert "CartesianProduct" in eigen._jdf.queryExecution().toString()
        assert eigen.where("sign is null").isEmpty() == (loud == 12)
        found = T.with_signs(T.DrugComponents(None, rows, members, eigen, None), eigen).toPandas()
        for drug, (cols, n, changed) in drugs.items():
            kept = np.arange(12) < 8
            kept[changed] ^= True
            own, got = x[kept][:, cols[:n]], found[found.drug == drug].sort_values("component")
            mean = own.mean(axis=1)
            load = (own - mean[:, None]) @ np.vstack(got["weight"]).T * got["sign"].to_numpy()
            assert (load[np.abs(load).argmax(axis=0), range(n - 1)] > 0).all()
            np.testing.assert_allclose(got["offset"] * got["sign"], mean @ load, rtol=1e-8)


def test_genes_missing_from_a_tile_change_nothing():
    rows = pd.DataFrame({"row_ord": [3, 8], "common": [True, False], "cols": [np.arange(3)] * 2, "vals": [[1.0, 2.0, 6.0], [5.0, 1.0, 0.0]]})
    members = pd.DataFrame({"drug": ["d"], "cols": [np.arange(3)], "n_train": [2], "changed": [[4, 5, 6]]})
    (_, at, mean, x), = T._centred(rows, members)
    assert at.tolist() == [0] and mean.tolist() == [1.5] and x.tolist() == [[-0.5, 0.5, 4.5]]


def test_a_missing_value_in_one_block_makes_the_whole_score_missing(spark):
    rows = spark.createDataFrame(
        [(0, "A", 0, [0, 1], [1.0, 3.0], True), (1, "B", 1, [0, 1], [2.0, 8.0], False)],
        "row_ord bigint, gene string, block int, cols array<int>, vals array<double>, common boolean")
    members = spark.createDataFrame(
        [("d", 0, 0, [0, 1], 2, []), ("d", 0, 1, [0, 1], 2, [1])],
        "drug string, part int, block int, cols array<int>, n_train int, changed array<bigint>")
    weights = spark.createDataFrame([("d", 1, [0.0, 1.0])], "drug string, component int, weight array<double>")
    values = spark.createDataFrame(
        [("A", 1, 5, 2.0), ("B", 1, 5, None), ("A", 1, 6, 2.0), ("B", 1, 6, 1.0)], "gene string, upload_id bigint, col_ord bigint, x double")
    fit = T.DrugFit(None, None, None, None, rows, members, weights)
    found = {r.col_ord: r.score for r in T.sample_scores(fit, values).collect()}
    assert np.isnan(found[5]) and found[6] == 5.0


def test_scores_are_kept_as_one_row_for_each_line(fit):
    fitted = fit.fit.groupBy("drug").count()
    kept = fit.line_scores.join(fitted, "drug")
    assert kept.count() == fit.lines.join(fitted, "drug").count() == fit.line_scores.select("drug", "cell_line").distinct().count()
    assert kept.where(F.size("z") != F.col("count")).isEmpty()


def test_genes_are_chosen_as_by_rank_without_a_row_for_every_drug_and_gene(spark):
    x = np.random.default_rng(8).gamma(0.5, 50.0, (60, 9)).round(1)
    x[5:9] = x[4]  # equal variances
    x[10], x[11, :5], x[12], x[13, 2] = 0.0, 0.0, np.nan, np.nan
    x[14] = [3, -3, 0, 0, 0, 1, 2, -3, 0]  # the sum vanishes over the lines of one drug
    x[15, :5], x[15, 5:] = 7.0, 1e9  # alike over the lines of one drug, and far from the others
    drugs = {"a": [0, 1, 2, 3, 4], "b": [8, 6, 5, 3, 1, 0], "c": [2, 7]}
    rows = spark.createDataFrame(
        [(g, f"G{g % 7}", g % 3, list(range(9)), x[g].tolist(), g % 2 == 0) for g in range(60)],
        "row_ord bigint, gene string, block int, cols array<int>, vals array<double>, common boolean")
    columns = spark.createDataFrame([(d, c, 2, i % 2) for i, (d, c) in enumerate(drugs.items())], "drug string, cols array<int>, n_train int, part int")
    stats = T.gene_stats(rows, columns).cache()
    for drop in (0.2, 0.9, 0.0):
        kept = T.select_genes(stats, drop).toPandas().groupby("drug")["row_ord"].agg(set)
        sizes, changed = (found.toPandas() for found in T.changed_genes(rows, columns, drop))
        assert dict(zip(sizes["drug"], sizes["n_genes"])) == kept.map(len).to_dict()
        for drug in drugs:
            assert set(changed[changed.drug == drug]["row_ord"]) ^ set(range(0, 60, 2)) == kept[drug]
        assert not changed.duplicated().any()


def test_genes_that_vary_little_leave_no_doubt_about_signs(spark):
    """Together they hold more of a component than its largest loading, but none of them alone."""
    rng = np.random.default_rng(4)
    x = np.vstack([10 * rng.normal(size=(2, 6)), np.repeat(rng.normal(size=(4, 6)), 100, axis=0)])
    rows = spark.createDataFrame(
        [(g, f"G{g}", 0, list(range(6)), own.tolist(), True) for g, own in enumerate(x)],
        "row_ord bigint, gene string, block int, cols array<int>, vals array<double>, common boolean")
    columns = spark.createDataFrame([("d", list(range(6)), 5, 0)], "drug string, cols array<int>, n_train int, part int")
    members = columns.selectExpr("drug", "part", "0 as block", "cols", "n_train", "cast(array() as array<bigint>) as changed")
    first = T.line_components(rows, members, columns, 0.5, 3).where("component = 1").first()
    load = (x[:, :5] - x[:, :5].mean(axis=1, keepdims=True)) @ np.array(first["weight"])
    assert np.abs(load[:2]).max() ** 2 < (load[3:] ** 2).sum()
    assert first["sign"] == np.sign(load[np.abs(load).argmax()])
