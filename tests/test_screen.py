from pyspark.sql import functions as F

from pharmaspark.plans import screen as S
from tests.conftest import assert_same


def test_threshold_counts(spark, sf_dir):
    assert_same(S.screen_threshold_counts(spark, sf_dir), S.SCREEN_THRESHOLD_COUNTS_SQL, sf_dir, ["drug"])


def test_threshold_counts_odd(spark, odd_dir):
    assert_same(S.screen_threshold_counts(spark, odd_dir), S.SCREEN_THRESHOLD_COUNTS_SQL, odd_dir, ["drug"])


def test_threshold_bounds_inclusive(spark):
    df = spark.createDataFrame(
        [("d", 0.06), ("d", 0.07), ("d", 5.0), ("d", 5.01), ("d", None), ("e", 9.0)],
        "drug string, avg_auc double",
    )
    got = {r.drug: r.n_measurements for r in S.threshold_counts(df).collect()}
    assert got == {"d": 2}


def test_cell_lines_per_drug(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_cell_lines_per_drug(spark, d), S.SCREEN_CELL_LINES_PER_DRUG_SQL, d, ["drug"])


def test_watchlist(spark, sf_dir):
    assert_same(S.screen_watchlist_coverage(spark, sf_dir), S.SCREEN_WATCHLIST_COVERAGE_SQL, sf_dir, ["drug"])
    some = [r.drug for r in S.screen_cell_lines_per_drug(spark, sf_dir).limit(2).collect()]
    got = S.screen_watchlist_coverage(spark, sf_dir, some + some + ["not-a-drug"])
    assert sorted(r.drug for r in got.collect()) == sorted(some)


def test_coverage_extremes(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_coverage_extremes(spark, d), S.SCREEN_COVERAGE_EXTREMES_SQL, d, ["extreme"])


def test_distinct_drugs(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_distinct_drugs(spark, d), S.SCREEN_DISTINCT_DRUGS_SQL, d, ["drug"])


def test_histograms(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_auc_histograms(spark, d), S.SCREEN_AUC_HISTOGRAMS_SQL, d, ["measure", "bin"])


def test_histogram_edges(spark):
    from pharmaspark.operators.histogram import histogram

    df = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("a", 10.0), ("b", 3.0), ("b", 3.0)], "g string, v double")
    rows = {(r.g, r.bin): r.n for r in histogram(df, "v", 2, ["g"]).collect()}
    assert rows == {("a", 0): 1, ("a", 1): 2, ("b", 0): 2, ("b", 1): 0}


def test_range_and_regression(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_auc_range(spark, d), S.SCREEN_AUC_RANGE_SQL, d)
        assert_same(S.screen_auc_regression(spark, d), S.SCREEN_AUC_REGRESSION_SQL, d, rel=1e-7)


def test_pivot(spark, sf_dir):
    assert_same(S.screen_response_pivot(spark, sf_dir), S.SCREEN_RESPONSE_PIVOT_SQL, sf_dir,
                ["drug", "cell_line"])


def test_approx_counts_close(spark, sf_dir):
    exact = {r.drug: r.n_cell_lines for r in S.screen_cell_lines_per_drug(spark, sf_dir).collect()}
    approx = {r.drug: r.n_cell_lines for r in S.approx_cell_lines_per_drug(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (1 if v < 20 else 0.05 * v)


def test_approx_quartiles_ranks(spark, sf_dir):
    rows = S.approx_drug_auc_quartiles(spark, sf_dir).collect()
    vals = (
        S.screen_rows(spark, sf_dir).where(F.col("drug").isNotNull() & F.col("auc").isNotNull())
        .groupBy("drug").agg(F.sort_array(F.collect_list("auc")).alias("v")).collect()
    )
    by_drug = {r.drug: r.v for r in vals}
    for r in rows:
        v = by_drug[r.drug]
        n = len(v)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i for i, x in enumerate(v) if x == q]
            assert ranks, (r.drug, q)
            tol = max(1, 0.01 * n)
            assert min(abs(i - p * n) for i in ranks + [ranks[-1] + 1]) <= tol + 1


def test_replicate_spread(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(S.screen_replicate_spread(spark, d), S.SCREEN_REPLICATE_SPREAD_SQL, d, ["drug", "cell_line"],
                    rel=1e-7)


def test_response_wide_round_trip(spark, sf_dir):
    wide = S.screen_response_wide(spark, sf_dir)
    back = wide.select("metric", "drug", F.explode("values").alias("cell_line", "value"))
    long = S.screen_response_pivot(spark, sf_dir)
    assert back.exceptAll(long).count() == 0 and long.exceptAll(back).count() == 0
