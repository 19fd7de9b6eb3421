from pyspark.sql import functions as F

from pharmaspark.plans import expression as E
from pharmaspark.plans import matrix_files as M
from tests.conftest import assert_same


def test_ingest(spark, sf_dir):
    assert_same(M.ingest_rpkm_matrix(spark, sf_dir), M.INGEST_RPKM_MATRIX_SQL, sf_dir, ["file_id", "row_ord", "col_ord"])
    assert_same(E.ingest_tpm_matrix(spark, sf_dir), E.INGEST_TPM_MATRIX_SQL, sf_dir, ["row_ord", "col_ord"])
    assert_same(E.gene_variance(spark, sf_dir), E.GENE_VARIANCE_SQL, sf_dir, ["row_ord"], rel=1e-7)


def test_compact_round_trip(spark, sf_dir):
    import numpy as np

    got = E.compact_training_matrix(spark, sf_dir)
    assert dict(got.dtypes)["value"] == "float"
    pairs = got.join(E.tpm_cells(spark, sf_dir).select("row_ord", "col_ord", F.col("value").alias("v")),
                     ["row_ord", "col_ord"]).select("value", "v").collect()
    for r in pairs:
        if r.v is None:
            assert r.value is None
        else:
            assert float(np.float32(r.v)) == r.value


def test_samples_and_cleaning(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(E.sample_metadata(spark, d), E.SAMPLE_METADATA_SQL, d, ["col_ord"])
        assert_same(E.prepare_exploration_matrix(spark, d), E.PREPARE_EXPLORATION_MATRIX_SQL, d,
                    ["row_ord", "col_ord"])
        assert_same(E.expression_cleaning_report(spark, d), E.EXPRESSION_CLEANING_REPORT_SQL, d)
        assert_same(E.expression_matrix_shape(spark, d), E.EXPRESSION_MATRIX_SHAPE_SQL, d)
        assert_same(E.tissue_counts(spark, d), E.TISSUE_COUNTS_SQL, d, ["tissue"])
        assert_same(E.expression_preview(spark, d), E.EXPRESSION_PREVIEW_SQL, d, ["row_ord", "col_ord"])
        assert_same(E.gene_mean_ranking(spark, d), E.GENE_MEAN_RANKING_SQL, d, ["row_ord"])
        assert_same(E.top_expressed_genes(spark, d), E.TOP_EXPRESSED_GENES_SQL, d, ["rank"])


def test_cleaning_rules(spark):
    # Gene A's first row is incomplete, so A vanishes; B stays; C repeats B's symbol on a later row.
    rows = [
        (0, 0, "id0", "A", "X_LUNG", 1.0), (0, 1, "id0", "A", "X_LARGE_INTESTINE", None),
        (1, 0, "id1", "A", "X_LUNG", 2.0), (1, 1, "id1", "A", "X_LARGE_INTESTINE", 3.0),
        (2, 0, "id2", "B", "X_LUNG", 1.0), (2, 1, "id2", "B", "X_LARGE_INTESTINE", 3.0),
        (3, 0, "id3", "B", "X_LUNG", 5.0), (3, 1, "id3", "B", "X_LARGE_INTESTINE", 5.0),
    ]
    cells = spark.createDataFrame(rows, "row_ord bigint, col_ord bigint, gene_id string, gene string, "
                                        "sample string, value double")
    m = E.clean_matrix(cells).orderBy("col_ord").collect()
    assert [(r.gene, r.row_ord, r.sample, r.tissue, r.tpm) for r in m] == [
        ("B", 2, "X", "LUNG", 1e6), ("B", 2, "X_1", "LARGE", 1e6)]
    rep = E.cleaning_report(cells).first()
    assert (rep.gene_rows_in, rep.duplicates_removed, rep.incomplete_removed, rep.gene_rows_out, rep.samples) == \
        (4, 2, 1, 1, 2)


def test_sample_ranking(spark, sf_dir):
    rows = E.sample_mean_ranking(spark, sf_dir).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    summ = E.sample_mean_summary(spark, sf_dir).first()
    means = [r.mean_tpm for r in rows if r.mean_tpm is not None]
    assert abs(summ.max_mean - max(means)) <= 1e-6 * max(means)
    assert abs(summ.min_mean - min(means)) <= 1e-6 * max(means)


def test_histograms_and_wide(spark, sf_dir):
    h = E.expression_mean_histograms(spark, sf_dir).collect()
    assert {r.measure for r in h} == {"gene_mean", "sample_mean"}
    assert len(h) == 100
    m = E.exploration(spark, sf_dir)
    n_cells = m.count()
    for o in ("genes", "samples"):
        w = E.expression_to_wide(spark, sf_dir, o)
        back = w.select(F.explode("values")).count()
        assert back == n_cells


def test_a_line_is_split_once_and_not_for_each_of_its_cells(spark):
    lines = spark.createDataFrame([(1, 3, "G1.1\t\t0.5\tNA")], "file_id bigint, line_no bigint, text string")
    files = spark.createDataFrame([(1, ["a", "b"], None)], "file_id bigint, samples array<string>, reason string")
    cells = M.matrix_cells(lines, files)
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan[: plan.index("Generate")]
    assert [tuple(r) for r in cells.orderBy("col_ord").collect()] == [(1, 0, 0, "G1.1", None, "a", 0.5), (1, 0, 1, "G1.1", None, "b", None)]
