"""How compounds relate to each other and to tissues, from the screen's response matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.operators.matrix import block_pairs, dense_positions
from pharmaspark.operators.snapshot import latest_per_key
from pharmaspark.plans.expression import SAMPLE_METADATA_SQL, sample_metadata
from pharmaspark.plans.screen import SCREEN_RESPONSE_PIVOT_SQL, screen_response_pivot
from pharmaspark.plans.sqltext import no_nan
from pharmaspark.sources.tables import screen_rows

#: Compounds of a block, and the fewest common cell lines that two compounds are compared on.
BLOCK_DRUGS = 512
LEAST_COMMON = 3


def _dense(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, values (0 where missing) and which values are there."""
    at, there = np.zeros((len(rows), width)), np.zeros((len(rows), width))
    for i, values in enumerate(rows["values"]):
        position = values.values.field("pos").to_numpy()
        at[i, position], there[i, position] = values.values.field("value").to_numpy(), 1.0
    return np.array(rows["id"].to_pylist(), dtype=object), at, there


def common_correlations(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of common entries of every two rows, and their correlation over these (NaN if either is constant there)."""
    centre = lambda x, there: (x - (x.sum(axis=1) / np.maximum(there.sum(axis=1), 1))[:, None]) * there
    x, y = centre(a, in_a), centre(b, in_b)
    n = in_a @ in_b.T
    size = np.maximum(n, 1)
    sx, sy, xx, yy = x @ in_b.T, in_a @ y.T, (x * x) @ in_b.T, in_a @ (y * y).T
    vx, vy = xx - sx * sx / size, yy - sy * sy / size
    with np.errstate(invalid="ignore", divide="ignore"):
        r = (x @ y.T - sx * sy / size) / np.sqrt(vx * vy)
    # Where next to nothing is left of a variance, rounding may be all of it.
    for i, j in zip(*np.nonzero((n >= LEAST_COMMON) & ((vx <= 1e-6 * xx) | (vy <= 1e-6 * yy)))):
        common = (in_a[i] > 0) & (in_b[j] > 0)
        p, q = a[i, common], b[j, common]
        r[i, j] = np.nan if p.min() == p.max() or q.min() == q.max() else np.corrcoef(p, q)[0, 1]
    return n, r


def compound_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of the mean AUC of every two compounds over the cell lines that both were screened on.

    Compounds with fewer than three common cell lines are no pair. Compounds are compared a block
    against a block, so only their pairs are rows, never pairs times cell lines.
    """
    response = screen_response_pivot(spark, tables).join(dense_positions(screen_response_pivot(spark, tables), "cell_line"), "cell_line")
    vectors = response.groupBy(F.col("drug").alias("id")).agg(F.collect_list(F.struct("pos", "value")).alias("values"))
    size = response.agg(F.count_distinct("drug").alias("drugs"), F.max("pos").alias("last")).first()
    width = (size["last"] or 0) + 1

    def compare(group: pa.Table) -> pa.Table:
        within = group["ba"][0] == group["bb"][0]
        side = pc.equal(group["side"], "a")
        names, x, in_x = _dense(group.filter(side), width)
        others, y, in_y = (names, x, in_x) if within else _dense(group.filter(pc.invert(side)), width)
        n, r = common_correlations(x, in_x, y, in_y)
        i, j = np.nonzero((n >= LEAST_COMMON) & ((names[:, None] < others[None, :]) | (not within)))
        first, second = names[i], others[j]
        swap = first > second
        return pa.table({
            "drug_a": pa.array(np.where(swap, second, first), pa.string()), "drug_b": pa.array(np.where(swap, first, second), pa.string()),
            "n": n[i, j].astype(np.int64), "r": pa.array(np.clip(r[i, j], -1, 1), pa.float64(), from_pandas=True)})

    blocks = math.ceil(max(size["drugs"], 1) / BLOCK_DRUGS)
    return block_pairs(vectors, blocks, ("id", "values")).groupBy("ba", "bb").applyInArrow(compare, "drug_a string, drug_b string, n long, r double")


COMPOUND_SIMILARITY_SQL = f"""
WITH p AS ({SCREEN_RESPONSE_PIVOT_SQL})
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
FROM p a JOIN p b ON a.cell_line = b.cell_line AND a.drug < b.drug
GROUP BY a.drug, b.drug HAVING count(*) >= 3
"""


def tissue_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Mean AUC of each compound on the cell lines of a tissue, against its mean on those of all other tissues.

    Each cell line counts once, with the mean of its current measurements. A negative difference
    means that the compound works better in the tissue than elsewhere.
    """
    tissues = sample_metadata(spark, tables).where(F.col("tissue").isNotNull()).groupBy("cell_line").agg(F.min_by("tissue", "col_ord").alias("tissue"))
    current = latest_per_key(screen_rows(spark, tables), "record_id", "loaded_at").where(F.col("drug").isNotNull() & F.col("auc").isNotNull())
    lines = current.groupBy("drug", "cell_line").agg(F.avg("auc").alias("auc")).join(tissues, "cell_line")
    here = lines.groupBy("drug", "tissue").agg(F.count("*").alias("n_cell_lines"), F.sum("auc").alias("_sum"))
    # One row for each tissue of a compound.
    of_drug = Window.partitionBy("drug")
    other = F.sum("n_cell_lines").over(of_drug) - F.col("n_cell_lines")
    mean, other_mean = F.col("_sum") / F.col("n_cell_lines"), F.try_divide(F.sum("_sum").over(of_drug) - F.col("_sum"), "n_other")
    return here.withColumn("n_other", other).withColumn("mean_auc", mean).withColumn("other_mean_auc", other_mean).select(
        "drug", "tissue", "n_cell_lines", "mean_auc", "n_other", "other_mean_auc", (F.col("mean_auc") - F.col("other_mean_auc")).alias("difference"))


TISSUE_SENSITIVITY_SQL = f"""
WITH t AS (SELECT cell_line, arg_min(tissue, col_ord) AS tissue FROM ({SAMPLE_METADATA_SQL}) WHERE tissue IS NOT NULL GROUP BY cell_line),
s AS (SELECT cpd_name AS drug, ccl_name AS cell_line, {no_nan('area_under_curve')} AS auc,
             row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS k FROM screen_auc),
m AS (SELECT drug, tissue, avg(auc) AS auc FROM s JOIN t USING (cell_line)
      WHERE k = 1 AND drug IS NOT NULL AND auc IS NOT NULL GROUP BY drug, tissue, cell_line)
SELECT a.drug, a.tissue, a.n AS n_cell_lines, a.v AS mean_auc, count(b.auc) AS n_other, avg(b.auc) AS other_mean_auc, a.v - avg(b.auc) AS difference
FROM (SELECT drug, tissue, count(*) AS n, avg(auc) AS v FROM m GROUP BY drug, tissue) a LEFT JOIN m b ON a.drug = b.drug AND a.tissue <> b.tissue
GROUP BY a.drug, a.tissue, a.n, a.v
"""
