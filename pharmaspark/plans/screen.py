"""Drug-screen reports: counts, coverage, distributions, regression and pivot.

Every job reads `screen_auc` from the folder `tables` and returns a DataFrame.
Most are one or two aggregations, so Spark's partial (map-side) aggregation
absorbs the hot control compound that sits on every plate.

The `*_SQL` constants state the same results in plain SQL over the raw table
(registered under its own name); the tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.operators.histogram import histogram
from pharmaspark.operators.snapshot import latest_per_key
from pharmaspark.plans.sqltext import no_nan
from pharmaspark.sources.tables import screen_rows

# Compounds of interest listed by the screen-coverage page, in its order.
DEFAULT_WATCHLIST = (
    "AT7867", "AZD6482", "AZD7762", "AZD8055", "BMS-345541", "BMS-536924", "BMS-754807",
    "CHIR-99021", "GSK1059615", "IC-87114", "KU-55933", "MK-2206", "OSI-027", "OSI-930",
    "PHA-793887", "PI-103", "PIK-93", "PLX-4720", "SN-38", "SNX-2112", "SU11274", "TPCA-1",
    "UNC0638", "ZSTK474",
)

# Sensitivity range of average AUC used by the threshold page (both ends inclusive).
DEFAULT_LO = 0.07
DEFAULT_HI = 5.0


def threshold_counts(screen: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """Rows per drug whose avg_auc lies in [lo, hi]; drugs with none are absent."""
    return (
        screen.where(F.col("drug").isNotNull() & F.col("avg_auc").between(lo, hi))
        .groupBy("drug")
        .agg(F.count(F.lit(1)).alias("n_measurements"))
    )


def screen_threshold_counts(spark: SparkSession, tables: str, lo: float = DEFAULT_LO,
                            hi: float = DEFAULT_HI) -> DataFrame:
    """Number of measurements per compound with average AUC in the sensitivity range."""
    # A raw range test is false for NaN and NULL alike, so it is pushed to the scan as is.
    pushed = F.col("cpd_name").isNotNull() & F.col("avg_auc").between(lo, hi)
    return threshold_counts(screen_rows(spark, tables, where=pushed), lo, hi)


SCREEN_THRESHOLD_COUNTS_SQL = f"""
SELECT cpd_name AS drug, count(*) AS n_measurements
FROM screen_auc
WHERE cpd_name IS NOT NULL AND {no_nan('avg_auc')} BETWEEN 0.07 AND 5.0
GROUP BY cpd_name
"""


def cell_lines_per_drug(screen: DataFrame) -> DataFrame:
    return screen.where(F.col("drug").isNotNull()).groupBy("drug").agg(
        F.count_distinct("cell_line").alias("n_cell_lines")
    )


def screen_cell_lines_per_drug(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-NULL cell lines per compound (replicates do not add)."""
    return cell_lines_per_drug(screen_rows(spark, tables))


SCREEN_CELL_LINES_PER_DRUG_SQL = """
SELECT cpd_name AS drug, count(DISTINCT ccl_name) AS n_cell_lines
FROM screen_auc WHERE cpd_name IS NOT NULL GROUP BY cpd_name
"""


def screen_watchlist_coverage(spark: SparkSession, tables: str,
                              drugs: tuple[str, ...] | list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Cell-line coverage of a caller-given list of compounds (exact names).

    The list is a parameter of bounded size, so it is filtered with `isin`
    before the aggregation rather than joined after it.
    """
    wanted = sorted(set(drugs))
    screen = screen_rows(spark, tables).where(F.col("drug").isin(wanted))
    return cell_lines_per_drug(screen)


SCREEN_WATCHLIST_COVERAGE_SQL = """
SELECT cpd_name AS drug, count(DISTINCT ccl_name) AS n_cell_lines
FROM screen_auc
WHERE cpd_name IN ('AT7867', 'AZD6482', 'AZD7762', 'AZD8055', 'BMS-345541', 'BMS-536924',
  'BMS-754807', 'CHIR-99021', 'GSK1059615', 'IC-87114', 'KU-55933', 'MK-2206', 'OSI-027',
  'OSI-930', 'PHA-793887', 'PI-103', 'PIK-93', 'PLX-4720', 'SN-38', 'SNX-2112', 'SU11274',
  'TPCA-1', 'UNC0638', 'ZSTK474')
GROUP BY cpd_name
"""


def screen_coverage_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """The compounds on the fewest and on the most cell lines; ties to the smaller name."""
    per_drug = cell_lines_per_drug(screen_rows(spark, tables))
    ext = per_drug.agg(
        F.min(F.struct("n_cell_lines", "drug")).alias("fewest"),
        F.min(F.struct((-F.col("n_cell_lines")).alias("neg"), "drug", "n_cell_lines")).alias("most"),
    )
    return ext.select(
        F.inline(F.array(
            F.struct(F.lit("fewest").alias("extreme"), F.col("fewest.drug").alias("drug"),
                     F.col("fewest.n_cell_lines").alias("n_cell_lines")),
            F.struct(F.lit("most").alias("extreme"), F.col("most.drug").alias("drug"),
                     F.col("most.n_cell_lines").alias("n_cell_lines")),
        ))
    ).where(F.col("drug").isNotNull())


SCREEN_COVERAGE_EXTREMES_SQL = """
WITH c AS (
  SELECT cpd_name AS drug, count(DISTINCT ccl_name) AS n_cell_lines
  FROM screen_auc WHERE cpd_name IS NOT NULL GROUP BY cpd_name)
SELECT * FROM (SELECT 'fewest' AS extreme, drug, n_cell_lines FROM c
               ORDER BY n_cell_lines, drug LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most' AS extreme, drug, n_cell_lines FROM c
               ORDER BY n_cell_lines DESC, drug LIMIT 1)
"""


def screen_distinct_drugs(spark: SparkSession, tables: str) -> DataFrame:
    """Each compound once, in order of first appearance (smallest record_id)."""
    firsts = (
        screen_rows(spark, tables).where(F.col("drug").isNotNull())
        .groupBy("drug").agg(F.min("record_id").alias("first_record"))
    )
    # One row per compound: a small aggregate, so a global ordering window is cheap.
    order = Window.orderBy("first_record", "drug")
    return firsts.withColumn("position", (F.row_number().over(order) - 1).cast("bigint"))


SCREEN_DISTINCT_DRUGS_SQL = """
SELECT drug, first_record, CAST(row_number() OVER (ORDER BY first_record, drug) - 1 AS BIGINT) AS position
FROM (SELECT cpd_name AS drug, min(record_id) AS first_record
      FROM screen_auc WHERE cpd_name IS NOT NULL GROUP BY cpd_name)
"""


def screen_auc_histograms(spark: SparkSession, tables: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of AUC and of average AUC over all measurements."""
    screen = screen_rows(spark, tables)
    parts = [histogram(screen, c, bins).select(F.lit(c).alias("measure"), "*") for c in ("auc", "avg_auc")]
    return parts[0].unionByName(parts[1])


def _hist_sql(source: str, value: str, bins: int, by: list[str]) -> str:
    keys = ", ".join(by)
    join = " AND ".join(f"v.{k} = r.{k}" for k in by) or "TRUE"
    sel = ", ".join(f"g.{k}" for k in by)
    return f"""
WITH v AS ({source}),
r AS (SELECT {keys}{',' if by else ''} min({value}) AS m, max({value}) AS mx FROM v
      WHERE {value} IS NOT NULL {'GROUP BY ' + keys if by else ''}),
b AS (SELECT {', '.join('v.' + k for k in by)}{',' if by else ''}
        CASE WHEN r.mx = r.m THEN 0 WHEN v.{value} >= r.mx THEN {bins - 1}
             ELSE CAST(least(greatest(floor({bins} * (v.{value} - r.m) / nullif(r.mx - r.m, 0)), 0), {bins - 1}) AS INTEGER)
        END AS bin
      FROM v JOIN r ON {join} WHERE v.{value} IS NOT NULL),
c AS (SELECT {keys}{',' if by else ''} bin, count(*) AS n FROM b GROUP BY {keys}{',' if by else ''} bin),
g AS (SELECT r.*, CAST(s.bin AS INTEGER) AS bin FROM r, range({bins}) s(bin))
SELECT {sel}{',' if by else ''} g.bin, g.m + g.bin * (g.mx - g.m) / {bins} AS lo,
       g.m + g.bin * (g.mx - g.m) / {bins} + (g.mx - g.m) / {bins} AS hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON {' AND '.join(f'g.{k} = c.{k}' for k in by + ['bin'])}
"""


SCREEN_AUC_HISTOGRAMS_SQL = _hist_sql(
    f"SELECT 'auc' AS measure, {no_nan('area_under_curve')} AS x "
    f"FROM screen_auc UNION ALL SELECT 'avg_auc', {no_nan('avg_auc')} "
    "FROM screen_auc", "x", 50, ["measure"])


def screen_auc_range(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum and maximum of AUC and of average AUC."""
    return screen_rows(spark, tables).agg(
        F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
        F.min("avg_auc").alias("min_avg_auc"), F.max("avg_auc").alias("max_avg_auc"),
    )


SCREEN_AUC_RANGE_SQL = f"""
WITH s AS (SELECT {no_nan('area_under_curve')} AS auc,
                  {no_nan('avg_auc')} AS avg_auc FROM screen_auc)
SELECT min(auc) AS min_auc, max(auc) AS max_auc, min(avg_auc) AS min_avg_auc, max(avg_auc) AS max_avg_auc FROM s
"""


def least_squares(df: DataFrame, y: str, x: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per group: n, slope, intercept and r2 of y = intercept + slope x (rows with both non-NULL).

    slope, intercept and r2 are NULL when x is constant or n < 2. r2 is
    1 - SSE/SST, which for a least-squares line with intercept equals the
    squared correlation; NULL when y is constant.
    """
    used = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    grouped = used.groupBy(*by) if by else used.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.try_divide(F.col("_cxy"), F.col("_vx")))
    return stats.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy"))).alias("r2"),
        F.col("_mx"),
    )


def screen_auc_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line of AUC on average AUC over all complete measurements."""
    fit = least_squares(screen_rows(spark, tables), "auc", "avg_auc")
    return fit.select("n", "slope", "intercept", "r2")


SCREEN_AUC_REGRESSION_SQL = f"""
WITH s0 AS (SELECT {no_nan('area_under_curve')} AS y, {no_nan('avg_auc')} AS x FROM screen_auc),
s AS (SELECT * FROM s0 WHERE x IS NOT NULL AND y IS NOT NULL),
a AS (SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM s)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""


def screen_response_pivot(spark: SparkSession, tables: str, metric: str = "auc") -> DataFrame:
    """Mean of a metric for every compound and cell line tested together (heatmap data).

    Long form: the wide heatmap is `to_wide` of this, and stays bounded by
    drugs x cell lines however many replicates there are.
    """
    if metric not in ("auc", "avg_auc"):
        raise ValueError(f"metric must be 'auc' or 'avg_auc', not {metric!r}")
    return (
        screen_rows(spark, tables)
        .where(F.col("drug").isNotNull() & F.col("cell_line").isNotNull() & F.col(metric).isNotNull())
        .groupBy("drug", "cell_line")
        .agg(F.avg(metric).alias("value"))
        .select(F.lit(metric).alias("metric"), "drug", "cell_line", "value")
    )


SCREEN_RESPONSE_PIVOT_SQL = f"""
SELECT 'auc' AS metric, drug, cell_line, avg(x) AS value
FROM (SELECT cpd_name AS drug, ccl_name AS cell_line, {no_nan('area_under_curve')} AS x FROM screen_auc)
WHERE drug IS NOT NULL AND cell_line IS NOT NULL AND x IS NOT NULL
GROUP BY drug, cell_line
"""


def approx_cell_lines_per_drug(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cell lines per compound (1% relative std. error)."""
    return (
        screen_rows(spark, tables).where(F.col("drug").isNotNull())
        .groupBy("drug").agg(F.approx_count_distinct("cell_line", rsd).cast("bigint").alias("n_cell_lines"))
    )


def approx_drug_auc_quartiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of AUC per compound; rank error at most n / accuracy."""
    q = F.percentile_approx("auc", [0.25, 0.5, 0.75], accuracy)
    return (
        screen_rows(spark, tables)
        .where(F.col("drug").isNotNull() & F.col("auc").isNotNull())
        .groupBy("drug")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("drug", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
    )


def screen_replicate_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Replicate agreement per compound and cell line over the current snapshot (latest row per record).

    n_replicates counts records with an AUC; sd_auc is the sample standard
    deviation (NULL for a single replicate); range_auc = max - min. Pairs
    whose replicates disagree widely point at plates to re-check.
    """
    snap = latest_per_key(screen_rows(spark, tables), "record_id", "loaded_at").where(
        F.col("drug").isNotNull() & F.col("cell_line").isNotNull() & F.col("auc").isNotNull())
    return snap.groupBy("drug", "cell_line").agg(
        F.count(F.lit(1)).alias("n_replicates"), F.avg("auc").alias("mean_auc"),
        F.stddev_samp("auc").alias("sd_auc"), (F.max("auc") - F.min("auc")).alias("range_auc"),
    )


SCREEN_REPLICATE_SPREAD_SQL = f"""
WITH s AS (SELECT cpd_name AS drug, ccl_name AS cell_line, {no_nan('area_under_curve')} AS auc,
                  row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS k FROM screen_auc)
SELECT drug, cell_line, count(*) AS n_replicates, avg(auc) AS mean_auc, stddev_samp(auc) AS sd_auc,
       max(auc) - min(auc) AS range_auc
FROM s WHERE k = 1 AND drug IS NOT NULL AND cell_line IS NOT NULL AND auc IS NOT NULL
GROUP BY drug, cell_line
"""


def screen_response_wide(spark: SparkSession, tables: str, metric: str = "auc") -> DataFrame:
    """The heatmap as one row per compound: a map from cell line to the mean metric.

    Built from the long pivot, so each row holds at most one entry per cell
    line tested with that compound and no column list has to be known.
    """
    long = screen_response_pivot(spark, tables, metric)
    return long.groupBy("metric", "drug").agg(
        F.map_from_entries(F.collect_list(F.struct("cell_line", "value"))).alias("values"))
