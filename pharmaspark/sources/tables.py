"""Readers of the project's input tables, one Parquet table per name in a folder.

Each reader declares the columns it needs (so the scan reads only those),
maps NaN to NULL in measure columns and renames to the names the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.functions.columns import cell_line_of, nan_to_null

SCREEN_COLUMNS = (
    "record_id", "experiment_id", "master_cpd_id", "cpd_name", "ccl_name",
    "area_under_curve", "avg_auc", "screened_at", "loaded_at",
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table `name` in folder `tables`."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, needed: tuple[str, ...] | list[str], what: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {missing}")


def screen_rows(spark: SparkSession, tables: str, where=None) -> DataFrame:
    """All screen measurements as delivered (repeats and corrections included).

    Columns: record_id, experiment_id, drug, cell_line, auc, avg_auc,
    screened_at, loaded_at. NaN in auc and avg_auc is NULL. `where`, a
    condition on the raw columns, is applied before the mapping so the Parquet
    scan can use it to skip row groups.
    """
    raw = table(spark, tables, "screen_auc")
    require_columns(raw, SCREEN_COLUMNS, "screen_auc")
    return screen_from_raw(raw if where is None else raw.where(where))


def screen_from_raw(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        F.col("experiment_id").cast("bigint").alias("experiment_id"),
        F.col("cpd_name").cast("string").alias("drug"),
        F.col("ccl_name").cast("string").alias("cell_line"),
        nan_to_null(F.col("area_under_curve").cast("double")).alias("auc"),
        nan_to_null(F.col("avg_auc").cast("double")).alias("avg_auc"),
        F.col("screened_at").cast("timestamp").alias("screened_at"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def rpkm_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Exploration matrix cells: row_ord, col_ord, gene_id, gene, sample, value (NaN as NULL)."""
    raw = table(spark, tables, "rpkm_cells")
    return raw.select(
        F.col("row_ord").cast("bigint").alias("row_ord"),
        F.col("col_ord").cast("bigint").alias("col_ord"),
        F.col("gene_id").cast("string").alias("gene_id"),
        F.col("gene_symbol").cast("string").alias("gene"),
        F.col("sample_header").cast("string").alias("sample"),
        nan_to_null(F.col("rpkm").cast("double")).alias("value"),
    )


def tpm_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Training matrix cells: row_ord, col_ord, gene, sample, cell_line, value (NaN as NULL)."""
    raw = table(spark, tables, "tpm_cells")
    return raw.select(
        F.col("row_ord").cast("bigint").alias("row_ord"),
        F.col("col_ord").cast("bigint").alias("col_ord"),
        F.col("gene").cast("string").alias("gene"),
        F.col("ccl_header").cast("string").alias("sample"),
        cell_line_of(F.col("ccl_header").cast("string")).alias("cell_line"),
        nan_to_null(F.col("tpm").cast("double")).alias("value"),
    )


def holdout_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout actual/predicted lines; difference made absolute; NaN as NULL."""
    raw = table(spark, tables, "holdout_results")
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("drug").cast("string").alias("drug"),
        nan_to_null(F.col("actual").cast("double")).alias("actual"),
        nan_to_null(F.col("predicted").cast("double")).alias("predicted"),
        F.abs(nan_to_null(F.col("difference").cast("double"))).alias("difference"),
    )


def registry_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw registry lines with metric NaN as NULL (parameter and list text unparsed)."""
    raw = table(spark, tables, "model_registry")
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("drug").cast("string").alias("drug"),
        nan_to_null(F.col("rmse").cast("double")).alias("rmse"),
        nan_to_null(F.col("r2").cast("double")).alias("r2"),
        F.col("model").cast("string").alias("model"),
        F.col("best_model_params").cast("string").alias("params_text"),
        F.col("top_20_genes_pc1").cast("string").alias("top_genes_text"),
    )


def chain_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Registry lines of compounds whose model is a chain of transforms (parameter text unparsed)."""
    return table(spark, tables, "chain_registry").select(
        F.col("line_no").cast("bigint").alias("line_no"), F.col("drug").cast("string").alias("drug"),
        F.col("model").cast("string").alias("model"), F.col("best_model_params").cast("string").alias("params_text"))


def uploads(spark: SparkSession, tables: str) -> DataFrame:
    raw = table(spark, tables, "uploads")
    return raw.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("header").cast("string").alias("header"),
        F.col("uploaded_at").cast("timestamp").alias("uploaded_at"),
    )


def upload_cells(spark: SparkSession, tables: str) -> DataFrame:
    raw = table(spark, tables, "upload_cells")
    return raw.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("row_ord").cast("bigint").alias("row_ord"),
        F.col("gene_id").cast("string").alias("gene_id"),
        F.col("gene_name").cast("string").alias("gene_name"),
        F.col("col_ord").cast("bigint").alias("col_ord"),
        nan_to_null(F.col("value").cast("double")).alias("value"),
    )
