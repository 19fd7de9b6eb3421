"""Readers of the project's original text files, and a table writer.

Matrix files are wide (one column per sample) and are read as text lines, so
a file of any width becomes a long table without a schema of thousands of
columns: each line is split into fields with `posexplode`, and the header
line, one row per column, names them. File order matters (the first row of a
repeated gene wins), so every line gets its position in the file from the
split it was read in (`_metadata.file_block_start`) and its position within
that split; per-split offsets come from a small aggregate.

Missing-value tokens of the files (as pandas reads them) become NULL, as does NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Cell texts read as missing values.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def to_double(text: Column) -> Column:
    """A cell's number, NULL for a missing-value token, NaN or unparsable text."""
    t = F.trim(text)
    v = t.try_cast("double")
    return F.when(t.isin(*MISSING_TOKENS) | t.isNull(), F.lit(None).cast("double")).otherwise(
        F.nanvl(v, F.lit(None).cast("double")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (or folder of files) with `line`, their 0-based position in file order."""
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_id"))
    splits = raw.groupBy("_f", "_b").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per split: the ordering window runs over a table of split descriptors only.
    before = F.sum("_n").over(Window.partitionBy("_f").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_off", F.coalesce(before, F.lit(0)))
    return raw.join(F.broadcast(offsets), ["_f", "_b"]).select(
        F.col("_f").alias("file"), (F.col("_off") + F.col("_id") - F.col("_first")).alias("line"), "value")


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("file", "line", F.posexplode(F.split("value", "\t", -1)).alias("pos", "text"))


def _wide_to_long(lines: DataFrame, first_data_line: int, id_columns: int) -> DataFrame:
    """Cells of a tab-separated matrix: header at line first_data_line - 1, ids in the first columns."""
    header = _fields(lines.where(F.col("line") == first_data_line - 1)).where(F.col("pos") >= id_columns) \
        .select("file", (F.col("pos") - id_columns).cast("bigint").alias("col_ord"), F.col("text").alias("sample"))
    data = lines.where(F.col("line") >= first_data_line).withColumn("_f", F.split("value", "\t", -1))
    ids = [F.get("_f", i).alias(f"_id{i}") for i in range(id_columns)]
    cells = data.select("file", (F.col("line") - first_data_line).cast("bigint").alias("row_ord"), *ids,
                        F.posexplode("_f").alias("pos", "text")).where(F.col("pos") >= id_columns)
    cells = cells.select("file", "row_ord", *[f"_id{i}" for i in range(id_columns)],
                         (F.col("pos") - id_columns).cast("bigint").alias("col_ord"), to_double(F.col("text")).alias("value"))
    # The header has one row per sample column: small, so it is broadcast to the cells.
    return cells.join(F.broadcast(header), ["file", "col_ord"])


def read_gct(spark: SparkSession, path: str) -> DataFrame:
    """An expression matrix in GCT format: version line, dimensions line, header, then rows.

    Columns: row_ord, col_ord, gene_id (Name), gene (Description), sample, value.
    The version line must start with '#1.' and the dimensions line must match
    the rows and sample columns actually present; otherwise the read fails.
    """
    lines = numbered_lines(spark, path).cache()
    head = {r["line"]: r["value"] for r in lines.where(F.col("line") < 3).collect()}
    if not str(head.get(0, "")).startswith("#1."):
        raise ValueError(f"{path}: first line is not a GCT version line")
    dims = str(head.get(1, "")).split("\t")
    n_rows, n_cols = int(dims[0]), int(dims[1])
    header_cols = len(str(head.get(2, "")).split("\t")) - 2
    data_rows = lines.where(F.col("line") >= 3).count()
    if (n_rows, n_cols) != (data_rows, header_cols):
        raise ValueError(f"{path}: dimensions line says {n_rows} x {n_cols}, data has {data_rows} x {header_cols}")
    cells = _wide_to_long(lines, 3, 2)
    return cells.select("row_ord", "col_ord", F.col("_id0").alias("gene_id"), F.col("_id1").alias("gene"),
                        "sample", "value")


def read_expression(spark: SparkSession, path: str) -> DataFrame:
    """A training matrix TSV whose blank first header is the gene column.

    Columns: row_ord, col_ord, gene, sample, cell_line, value.
    """
    cells = _wide_to_long(numbered_lines(spark, path), 1, 1)
    return cells.select("row_ord", "col_ord", F.col("_id0").alias("gene"), "sample",
                        F.substring_index("sample", "_", 1).alias("cell_line"), "value")


def read_query_expression(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """A new-sample TSV: optional gene_id, then gene_name, then one column per sample.

    The file name must end in '.tsv' and the header must have a 'gene_name'
    field. Columns: row_ord, gene_id, gene_name, col_ord (position in the
    header), sample, value.
    """
    name = file_name or path.rstrip("/").split("/")[-1]
    if not name.endswith(".tsv"):
        raise ValueError(f"{name}: not a .tsv file")
    lines = numbered_lines(spark, path).cache()
    header = (lines.where(F.col("line") == 0).first() or {"value": ""})["value"].split("\t")
    if "gene_name" not in header:
        raise ValueError(f"{name}: header has no gene_name column")
    ids = [i for i, h in enumerate(header) if h in ("gene_id", "gene_name")]
    data = lines.where(F.col("line") >= 1).withColumn("_f", F.split("value", "\t", -1))
    gene_id = F.get("_f", header.index("gene_id")) if "gene_id" in header else F.lit(None).cast("string")
    cells = data.select((F.col("line") - 1).cast("bigint").alias("row_ord"), gene_id.alias("gene_id"),
                        F.get("_f", header.index("gene_name")).alias("gene_name"),
                        F.posexplode("_f").alias("pos", "text")).where(~F.col("pos").isin(ids))
    names = F.array(*[F.lit(h) for h in header])
    return cells.select("row_ord", "gene_id", "gene_name", F.col("pos").cast("bigint").alias("col_ord"),
                        F.get(names, F.col("pos")).alias("sample"), to_double(F.col("text")).alias("value"))


def _read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return spark.read.option("header", True).option("sep", sep).option("escape", '"').csv(path)


def read_response(spark: SparkSession, path: str) -> DataFrame:
    """The screen TSV: row_ord (file order), drug, cell_line, auc, avg_auc; a missing column fails."""
    df = _read_delimited(spark, path, "\t")
    needed = ("cpd_name", "CCL_Name", "area_under_curve", "Avg_AUC")
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing column(s) {missing}")
    ordered = _with_line(df, spark, path)
    return ordered.select("row_ord", F.col("cpd_name").alias("drug"), F.col("CCL_Name").alias("cell_line"),
                          to_double(F.col("area_under_curve")).alias("auc"), to_double(F.col("Avg_AUC")).alias("avg_auc"))


def _with_line(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Attach the 0-based file-order position of each data row."""
    keyed = df.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_f", F.col("_metadata.file_path")).withColumn("_b", F.col("_metadata.file_block_start"))
    splits = keyed.groupBy("_f", "_b").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_f").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_off", F.coalesce(before, F.lit(0)))
    return keyed.join(F.broadcast(offsets), ["_f", "_b"]).withColumn(
        "row_ord", (F.col("_off") + F.col("_id") - F.col("_first")).cast("bigint"))


def read_model_results(spark: SparkSession, path: str) -> DataFrame:
    """The registry CSV; its blank first header is the drug. Parameter and list text stay text."""
    df = _with_line(_read_delimited(spark, path, ","), spark, path)
    return df.select(F.col("row_ord").alias("line_no"), F.col("_c0").alias("drug"),
                     to_double(F.col("RMSE")).alias("rmse"), to_double(F.col("R2")).alias("r2"),
                     F.col("Model").alias("model"), F.col("Best_model_params").alias("params_text"),
                     F.col("Top_20_genes_pc1").alias("top_genes_text"))


def read_actual_predicted(spark: SparkSession, path: str) -> DataFrame:
    """The holdout CSV with the stored difference replaced by its absolute value."""
    df = _with_line(_read_delimited(spark, path, ","), spark, path)
    return df.select(F.col("row_ord").alias("line_no"), F.col("Drug").alias("drug"),
                     to_double(F.col("Actual")).alias("actual"), to_double(F.col("Predicted")).alias("predicted"),
                     F.abs(to_double(F.col("Difference"))).alias("difference"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Persist a result as Parquet (default) or CSV with a header, replacing `path`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError("format must be 'parquet' or 'csv'")
