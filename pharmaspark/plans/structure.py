"""Structure of the cleaned exploration matrix: correlations and principal components.

Columns whose TPM is NULL (their RPKM summed to 0) are left out first, so every
remaining gene row and sample column is a complete vector.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.operators import svd
from pharmaspark.operators.matrix import correlated_pairs, dense_positions, lsh_pairs, pack
from pharmaspark.plans.expression import exploration, sample_metadata
from pharmaspark.session import reliable_checkpoint

DEFAULT_MIN_R = 0.975


def complete_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned matrix without the sample columns whose TPM is NULL.

    Written once to the shared checkpoint folder: every job here reads it two
    or three times (positions, vectors, names), and the cut keeps a lost
    executor from replaying the whole cleaning.
    """
    m = exploration(spark, tables)
    empty = m.where(F.col("tpm").isNull()).select("col_ord").distinct()
    return reliable_checkpoint(m.join(empty, "col_ord", "left_anti"))


def gene_vectors(m: DataFrame) -> DataFrame:
    """id = row_ord, name = gene, vec = TPM over sample columns in col_ord order."""
    pos = dense_positions(m, "col_ord")
    return pack(m.join(pos, "col_ord"), "row_ord", "gene", "pos", "tpm")


def sample_vectors(m: DataFrame) -> DataFrame:
    """id = col_ord, name = sample, vec = TPM over gene rows in row_ord order."""
    pos = dense_positions(m, "row_ord")
    return pack(m.join(pos, "row_ord"), "col_ord", "sample", "pos", "tpm")


def gene_correlation_pairs(spark: SparkSession, tables: str, min_r: float = DEFAULT_MIN_R) -> DataFrame:
    """Gene-row pairs whose correlation across samples is strictly above min_r (signed)."""
    pairs = correlated_pairs(gene_vectors(complete_matrix(spark, tables)), min_r)
    return pairs.select(F.col("id_a").alias("row_ord_a"), F.col("name_a").alias("gene_a"),
                        F.col("id_b").alias("row_ord_b"), F.col("name_b").alias("gene_b"), "r")


def sample_correlation_pairs(spark: SparkSession, tables: str, min_r: float = DEFAULT_MIN_R) -> DataFrame:
    """Sample-column pairs whose correlation across genes is strictly above min_r (signed)."""
    pairs = correlated_pairs(sample_vectors(complete_matrix(spark, tables)), min_r)
    return pairs.select(F.col("id_a").alias("col_ord_a"), F.col("name_a").alias("sample_a"),
                        F.col("id_b").alias("col_ord_b"), F.col("name_b").alias("sample_b"), "r")


def correlation_matrix(spark: SparkSession, tables: str, axis: str = "sample") -> DataFrame:
    """Every unordered pair of samples (or genes) with its Pearson r; NULL for a constant vector."""
    m = complete_matrix(spark, tables)
    if axis == "sample":
        vectors = sample_vectors(m)
    elif axis == "gene":
        vectors = gene_vectors(m)
    else:
        raise ValueError("axis must be 'sample' or 'gene'")
    pairs = correlated_pairs(vectors, None)
    return pairs.select(F.lit(axis).alias("axis"), F.col("id_a").alias("ord_a"), F.col("id_b").alias("ord_b"), "r")


def approx_gene_correlation_pairs(spark: SparkSession, tables: str, min_r: float = DEFAULT_MIN_R) -> DataFrame:
    """Strongly correlated gene pairs found by locality-sensitive hashing (no all-pairs pass)."""
    pairs = lsh_pairs(gene_vectors(complete_matrix(spark, tables)), min_r)
    return pairs.select(F.col("id_a").alias("row_ord_a"), F.col("name_a").alias("gene_a"),
                        F.col("id_b").alias("row_ord_b"), F.col("name_b").alias("gene_b"), "r")


def centred_cells(m: DataFrame, scale: bool) -> DataFrame:
    """(i, j, value): each TPM less its gene row's mean, by dense gene row and sample column numbers.

    With `scale`, values are also divided by the row's population standard deviation. All values
    of a constant row are 0.
    """
    rows = m.groupBy("row_ord").agg(
        F.avg("tpm").alias("_mean"), F.stddev_pop("tpm").alias("_sd"), (F.min("tpm") == F.max("tpm")).alias("_constant"))
    value = (F.col("tpm") - F.col("_mean")) / (F.col("_sd") if scale else F.lit(1.0))
    return m.join(rows.join(dense_positions(m, "row_ord", "i"), "row_ord"), "row_ord").join(dense_positions(m, "col_ord", "j"), "col_ord").select(
        "row_ord", "col_ord", "sample", "i", "j", F.when(F.col("_constant"), F.lit(0.0)).otherwise(value).alias("value"))


def _decompose(cells: DataFrame, needed: Callable[[np.ndarray, float], int | None]) -> tuple[svd.Decomposition, float]:
    """The leading singular values and vectors of the cells, and the sum of all squared singular values."""
    size = cells.agg(F.max("i"), F.max("j"), F.sum(F.col("value") ** 2)).first()
    total = size[2] or 0.0
    return svd.decompose(cells.select("i", "j", "value"), size[0] + 1, size[1] + 1, lambda values: needed(values, total)), total


def sample_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of each sample on the first two centred, unscaled components, and their joint variance share.

    The gene row with the largest loading of a component is positive (on ties, the first).
    """
    cells = reliable_checkpoint(centred_cells(complete_matrix(spark, tables), scale=False))
    samples = cells.where("i = 0").select("j", "col_ord", "sample")
    if samples.isEmpty():
        return spark.createDataFrame([], "col_ord bigint, sample string, pc1 double, pc2 double, pct double")
    found, total = _decompose(cells, lambda values, _: min(2, len(values)))
    loadings = svd.vectors(found.loadings, 2)
    entry = lambda c: F.coalesce(F.get("v", F.lit(c)), F.lit(0.0))
    signs = loadings.agg(*[F.signum(F.min_by(entry(c), F.struct(-F.round(F.abs(entry(c)), 12), "position"))).alias(f"s{c}") for c in (0, 1)])
    pct = 100 * float((found.values[:2] ** 2).sum()) / total if total else None
    return svd.vectors(found.scores, 2).join(samples, F.col("position") == F.col("j")).crossJoin(F.broadcast(signs)).select(
        "col_ord", "sample", (entry(0) * F.col("s0")).alias("pc1"), (entry(1) * F.col("s1")).alias("pc2"), F.lit(pct).cast("double").alias("pct"))


def cell_line_tissue_map(spark: SparkSession, tables: str) -> DataFrame:
    """`sample_pca` with the cell line and tissue of every sample column, to see whether tissues lie apart."""
    return sample_pca(spark, tables).join(sample_metadata(spark, tables).select("col_ord", "cell_line", "tissue"), "col_ord").select(
        "col_ord", "sample", "cell_line", "tissue", "pc1", "pc2", "pct")


def standardized_pca_spectrum(spark: SparkSession, tables: str, variance: float = 0.95) -> DataFrame:
    """Singular values and variance ratios of the standardised sample matrix, up to the fewest that explain more than `variance`."""
    schema = "component int, singular_value double, ratio double, cumulative double, max_singular double"
    cells = reliable_checkpoint(centred_cells(complete_matrix(spark, tables), scale=True))
    if cells.isEmpty():
        return spark.createDataFrame([], schema)

    def needed(values: np.ndarray, total: float) -> int | None:
        above = np.flatnonzero(np.cumsum(values ** 2) > variance * total)
        return int(above[0]) + 1 if len(above) else None

    found, total = _decompose(cells, needed)
    kept = found.values[: needed(found.values, total) or len(found.values)]
    ratio = kept ** 2 / total if total else np.zeros(len(kept))
    rows = zip(range(1, len(kept) + 1), kept.tolist(), ratio.tolist(), np.cumsum(ratio).tolist())
    return spark.createDataFrame([(*r, float(kept[0])) for r in rows], schema)
