import json

from pyspark.sql import functions as F
from pharmaspark.plans import registry as R
from tests.conftest import assert_same


def test_band_and_frequency(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(R.models_in_rmse_band(spark, d), R.MODELS_IN_RMSE_BAND_SQL, d, ["line_no"])
        assert_same(R.model_frequency(spark, d), R.MODEL_FREQUENCY_SQL, d, ["model"])
        assert_same(R.rmse_histogram(spark, d), R.RMSE_HISTOGRAM_SQL, d, ["bin"])
        assert_same(R.format_model_metrics(spark, d), R.FORMAT_MODEL_METRICS_SQL, d, ["line_no"])


def test_bands_edges(spark):
    df = spark.createDataFrame([(i, "d", v) for i, v in enumerate([0.0, 1.0, 1.5, 2.0, None])],
                               "line_no bigint, drug string, rmse double")
    for band, want in {"[0,1)": [0], "[1,1.5)": [1], "[1.5,2)": [2], ">=2": [3], "<1.5": [0, 1],
                       "All": [0, 1, 2, 3, 4]}.items():
        assert sorted(r.line_no for r in R.rmse_band_filter(df, band).collect()) == want


def test_holdout_reports(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        assert_same(R.ingest_holdout_results(spark, d), R.INGEST_HOLDOUT_RESULTS_SQL, d, ["line_no"])
        assert_same(R.drug_holdout_detail(spark, d), R.DRUG_HOLDOUT_DETAIL_SQL, d, ["line_no"])
        assert_same(R.prediction_extremes(spark, d), R.PREDICTION_EXTREMES_SQL, d, ["drug"])
        assert_same(R.error_bands(spark, d), R.ERROR_BANDS_SQL, d, ["drug"])
        assert_same(R.residual_histogram(spark, d), R.RESIDUAL_HISTOGRAM_SQL, d, ["drug", "bin"])
        assert_same(R.calibration_fit(spark, d), R.CALIBRATION_FIT_SQL, d, ["drug"], rel=1e-7)
        assert_same(R.model_metrics(spark, d), R.MODEL_METRICS_SQL, d, ["drug"], rel=1e-7)


def test_error_band_edges(spark):
    df = spark.createDataFrame([("d", 0.0), ("d", 1.0), ("d", 2.0), ("d", 3.0), ("d", None)],
                               "drug string, difference double")
    d = F.col("difference")
    n = F.count(F.lit(1))
    r = df.groupBy("drug").agg((100.0 * F.count_if((d >= 0) & (d <= 1)) / n).alias("a"),
                               (100.0 * F.count_if((d > 1) & (d <= 2)) / n).alias("b")).first()
    assert (r.a, r.b) == (40.0, 20.0)
