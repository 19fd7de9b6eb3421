"""Model-results reports: the per-compound model registry and the holdout predictions.

The registry holds one line per compound (metrics, chosen model, its parameters
as Python dict text and the top PC1 genes as list text); the holdout table
holds actual versus predicted average AUC of held-out cell lines. Both are
small next to the screen, but every job is still a plain aggregation so it
scales with them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark.sql.window import Window
from pharmaspark.operators.histogram import histogram
from pharmaspark.plans.sqltext import no_nan
from pharmaspark.session import table_path, write_and_read
from pharmaspark.sources.tables import holdout_rows, registry_rows, screen_rows

# RMSE bands offered by the model-results page: label -> (lower bound inclusive, upper bound exclusive).
RMSE_BANDS = {
    "<1": (None, 1.0),
    "<1.5": (None, 1.5),
    "<2": (None, 2.0),
    "[0,1)": (0.0, 1.0),
    "[1,1.5)": (1.0, 1.5),
    "[1.5,2)": (1.5, 2.0),
    ">=2": (2.0, None),
}


def rmse_band_filter(df: DataFrame, band: str) -> DataFrame:
    """Lines whose rmse is in `band`; any label not in RMSE_BANDS keeps all lines."""
    if band not in RMSE_BANDS:
        return df
    lo, hi = RMSE_BANDS[band]
    cond = F.col("rmse").isNotNull()
    if lo is not None:
        cond = cond & (F.col("rmse") >= lo)
    if hi is not None:
        cond = cond & (F.col("rmse") < hi)
    return df.where(cond)


def models_in_rmse_band(spark: SparkSession, tables: str, band: str = "All") -> DataFrame:
    """Registry lines in an RMSE band, with the size of the selection on every row."""
    kept = rmse_band_filter(registry_rows(spark, tables), band).select("line_no", "drug", "rmse")
    # The registry has one line per compound and does not grow with the screen,
    # so the selection size is one cheap count.
    return kept.withColumn("n_selected", F.lit(kept.count()).cast("bigint"))


MODELS_IN_RMSE_BAND_SQL = """
SELECT line_no, drug, rmse, count(*) OVER () AS n_selected FROM (
  SELECT line_no, drug, CASE WHEN lower(CAST(rmse AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE rmse END AS rmse
  FROM model_registry)
"""


def model_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Registry lines per model name, most frequent first (ties by name)."""
    counts = registry_rows(spark, tables).groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), "model")
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


MODEL_FREQUENCY_SQL = """
SELECT model, n, CAST(row_number() OVER (ORDER BY n DESC, model) AS INTEGER) AS rank
FROM (SELECT model, count(*) AS n FROM model_registry GROUP BY model)
"""


def rmse_histogram(spark: SparkSession, tables: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of registry RMSE."""
    return histogram(registry_rows(spark, tables), "rmse", bins)


RMSE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {no_nan('rmse')} AS x FROM model_registry),
r AS (SELECT min(x) AS m, max(x) AS mx FROM v WHERE x IS NOT NULL),
b AS (SELECT CASE WHEN r.mx = r.m THEN 0 WHEN v.x >= r.mx THEN 19
          ELSE CAST(least(greatest(floor(20 * (v.x - r.m) / nullif(r.mx - r.m, 0)), 0), 19) AS INTEGER) END AS bin
      FROM v, r WHERE v.x IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT r.*, CAST(s.bin AS INTEGER) AS bin FROM r, range(20) s(bin) WHERE r.m IS NOT NULL)
SELECT g.bin, g.m + g.bin * (g.mx - g.m) / 20 AS lo, g.m + g.bin * (g.mx - g.m) / 20 + (g.mx - g.m) / 20 AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.bin = c.bin
"""


@pandas_udf(StringType())
def _fixed4(values: pd.Series) -> pd.Series:
    # Python's fixed-point formatting rounds the exact binary value, half to even.
    return values.map(lambda v: None if v is None or pd.isna(v) else "%.4f" % v)


def format_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE and R² as text with exactly four decimals, for display."""
    reg = registry_rows(spark, tables)
    return reg.select("line_no", "drug", _fixed4("rmse").alias("rmse_text"), _fixed4("r2").alias("r2_text"))


FORMAT_MODEL_METRICS_SQL = f"""
SELECT line_no, drug, printf('%.4f', {no_nan('rmse')}) AS rmse_text, printf('%.4f', {no_nan('r2')}) AS r2_text
FROM model_registry
"""


def first_registry_line(reg: DataFrame) -> DataFrame:
    """For each drug, its registry line with the smallest line_no."""
    cols = [c for c in reg.columns if c != "drug"]
    first = reg.groupBy("drug").agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("_r"))
    return first.select("drug", *[F.col(f"_r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- holdout results


def ingest_holdout_results(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Holdout lines with |difference| and NaN as NULL, written as a table."""
    path = output or table_path(spark, "holdout_results")
    return write_and_read(holdout_rows(spark, tables), path)


INGEST_HOLDOUT_RESULTS_SQL = f"""
SELECT line_no, drug, {no_nan('actual')} AS actual, {no_nan('predicted')} AS predicted,
       abs({no_nan('difference')}) AS difference
FROM holdout_results
"""


def drug_holdout_detail(spark: SparkSession, tables: str, drug: str | None = None) -> DataFrame:
    """One compound's holdout lines numbered in file order, with the RMSE of its first registry line.

    Without a drug, the first compound of the registry by name is shown, as
    the results page does.
    """
    reg = registry_rows(spark, tables)
    if drug is None:
        first = reg.agg(F.min("drug").alias("d")).first()
        drug = first["d"] if first else None
    ho = holdout_rows(spark, tables).where(F.col("drug") == F.lit(drug))
    rmse = first_registry_line(reg.where(F.col("drug") == F.lit(drug)).select("drug", "line_no", "rmse")) \
        .select("drug", "rmse")
    order = Window.partitionBy("drug").orderBy("line_no")
    return (
        ho.join(F.broadcast(rmse), "drug", "left")
        .select(F.row_number().over(order).cast("bigint").alias("row_number"), "line_no", "drug", "actual",
                "predicted", "difference", "rmse")
    )


DRUG_HOLDOUT_DETAIL_SQL = f"""
WITH d AS (SELECT min(drug) AS drug FROM model_registry),
r AS (SELECT drug, {no_nan('rmse')} AS rmse FROM (
        SELECT *, row_number() OVER (PARTITION BY drug ORDER BY line_no) AS k FROM model_registry) WHERE k = 1)
SELECT CAST(row_number() OVER (ORDER BY h.line_no) AS BIGINT) AS row_number, h.line_no, h.drug,
       {no_nan('h.actual')} AS actual, {no_nan('h.predicted')} AS predicted,
       abs({no_nan('h.difference')}) AS difference, r.rmse
FROM holdout_results h JOIN d ON h.drug = d.drug LEFT JOIN r ON r.drug = h.drug
"""


def prediction_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound: max and min of actual and predicted, and the common axis range."""
    agg = holdout_rows(spark, tables).groupBy("drug").agg(
        F.max("actual").alias("max_actual"), F.min("actual").alias("min_actual"),
        F.max("predicted").alias("max_predicted"), F.min("predicted").alias("min_predicted"),
    )
    # least/greatest skip NULLs, so an all-NULL predicted column leaves the actual range.
    return agg.select(
        "*",
        F.least("min_actual", "min_predicted").alias("axis_lo"),
        F.greatest("max_actual", "max_predicted").alias("axis_hi"),
    )


PREDICTION_EXTREMES_SQL = f"""
SELECT drug, max(a) AS max_actual, min(a) AS min_actual, max(p) AS max_predicted, min(p) AS min_predicted,
       least(min(a), coalesce(min(p), min(a))) AS axis_lo, greatest(max(a), coalesce(max(p), max(a))) AS axis_hi
FROM (SELECT drug, {no_nan('actual')} AS a, {no_nan('predicted')} AS p FROM holdout_results)
GROUP BY drug
"""


def error_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound: percent of lines off by [0,1], (1,2] and >2; NULL differences stay in the total."""
    d = F.col("difference")
    n = F.count(F.lit(1))
    return holdout_rows(spark, tables).groupBy("drug").agg(
        n.alias("n"),
        (100.0 * F.count_if((d >= 0) & (d <= 1)) / n).alias("pct_0_1"),
        (100.0 * F.count_if((d > 1) & (d <= 2)) / n).alias("pct_1_2"),
        (100.0 * F.count_if(d > 2) / n).alias("pct_over_2"),
    )


ERROR_BANDS_SQL = f"""
SELECT drug, count(*) AS n,
       100.0 * count(*) FILTER (WHERE d >= 0 AND d <= 1) / count(*) AS pct_0_1,
       100.0 * count(*) FILTER (WHERE d > 1 AND d <= 2) / count(*) AS pct_1_2,
       100.0 * count(*) FILTER (WHERE d > 2) / count(*) AS pct_over_2
FROM (SELECT drug, abs({no_nan('difference')}) AS d FROM holdout_results)
GROUP BY drug
"""


def residual_histogram(spark: SparkSession, tables: str, bins: int = 20) -> DataFrame:
    """Per compound, equal-width bins of |actual - predicted| recomputed from the two columns."""
    res = holdout_rows(spark, tables).select("drug", F.abs(F.col("actual") - F.col("predicted")).alias("residual"))
    return histogram(res, "residual", bins, by=["drug"])


RESIDUAL_HISTOGRAM_SQL = f"""
WITH v AS (SELECT drug, abs({no_nan('actual')} - {no_nan('predicted')}) AS x FROM holdout_results),
r AS (SELECT drug, min(x) AS m, max(x) AS mx FROM v WHERE x IS NOT NULL GROUP BY drug),
b AS (SELECT v.drug, CASE WHEN r.mx = r.m THEN 0 WHEN v.x >= r.mx THEN 19
          ELSE CAST(least(greatest(floor(20 * (v.x - r.m) / nullif(r.mx - r.m, 0)), 0), 19) AS INTEGER) END AS bin
      FROM v JOIN r ON v.drug = r.drug WHERE v.x IS NOT NULL),
c AS (SELECT drug, bin, count(*) AS n FROM b GROUP BY drug, bin),
g AS (SELECT r.*, CAST(s.bin AS INTEGER) AS bin FROM r, range(20) s(bin))
SELECT g.drug, g.bin, g.m + g.bin * (g.mx - g.m) / 20 AS lo, g.m + g.bin * (g.mx - g.m) / 20 + (g.mx - g.m) / 20 AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.drug = c.drug AND g.bin = c.bin
"""


def calibration_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound: least-squares line of actual on predicted, evaluated at both ends of predicted."""
    ho = holdout_rows(spark, tables).where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    stats = ho.groupBy("drug").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("predicted", "actual").alias("_c"),
        F.var_pop("predicted").alias("_v"),
        F.avg("predicted").alias("_mp"),
        F.avg("actual").alias("_ma"),
        F.min("predicted").alias("_lo"),
        F.max("predicted").alias("_hi"),
    )
    slope = F.when(F.col("_v") > 0, F.col("_c") / F.col("_v"))
    intercept = F.col("_ma") - slope * F.col("_mp")
    return stats.select(
        "drug", F.col("n").cast("bigint").alias("n"), slope.alias("slope"), intercept.alias("intercept"),
        (intercept + slope * F.col("_lo")).alias("fit_at_min"),
        (intercept + slope * F.col("_hi")).alias("fit_at_max"),
    )


CALIBRATION_FIT_SQL = f"""
WITH h AS (SELECT drug, {no_nan('actual')} AS a, {no_nan('predicted')} AS p FROM holdout_results),
s AS (SELECT drug, count(*) AS n, covar_pop(p, a) AS c, var_pop(p) AS v, avg(p) AS mp, avg(a) AS ma,
             min(p) AS lo, max(p) AS hi
      FROM h WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY drug),
f AS (SELECT *, CASE WHEN v > 0 THEN c / v END AS slope FROM s)
SELECT drug, n, slope, ma - slope * mp AS intercept, ma - slope * mp + slope * lo AS fit_at_min,
       ma - slope * mp + slope * hi AS fit_at_max
FROM f
"""


def holdout_metrics(ap: DataFrame) -> DataFrame:
    """Per drug: n, RMSE and R² = 1 - SSE/SST of (actual, predicted) lines with both present."""
    used = ap.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    err = F.col("actual") - F.col("predicted")
    stats = used.groupBy("drug").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.var_pop("actual").alias("_vy"),
    )
    return stats.select(
        "drug", F.col("n").cast("bigint").alias("n"), F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_vy") > 0, 1 - F.col("_mse") / F.col("_vy")).alias("r2"),
    )


def model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound: RMSE and coefficient of determination of the holdout predictions."""
    return holdout_metrics(holdout_rows(spark, tables))


MODEL_METRICS_SQL = f"""
WITH h AS (SELECT drug, {no_nan('actual')} AS a, {no_nan('predicted')} AS p FROM holdout_results),
s AS (SELECT drug, count(*) AS n, avg((a - p) * (a - p)) AS mse, var_pop(a) AS vy
      FROM h WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY drug)
SELECT drug, n, sqrt(mse) AS rmse, CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2 FROM s
"""
