"""Ingest of expression files kept as text lines, with quarantine of malformed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.session import table_path, write_and_read
from pharmaspark.sources.tables import table

VERSION = "#1.2"
MISSING = ("", "NA", "NaN", "nan")
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def check_matrix_files(lines: DataFrame) -> DataFrame:
    """(file_id, samples, reason) of every file; reason is NULL if the file is well-formed.

    `lines` has file_id, line_no and text. A file starts with its version, the numbers of
    gene rows and sample columns, and a header line. Each gene row is judged where it is read, so
    that only counts per file are gathered.
    """
    fields = F.split("text", "\t", -1)
    at = lambda n, c: F.max(F.when(F.col("line_no") == n, c))
    head = lines.where("line_no <= 2").groupBy("file_id").agg(
        at(0, F.col("text")).alias("version"), at(1, F.col("text")).alias("sizes"), at(2, F.col("text")).alias("header"))
    values = F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0)))
    rows = lines.where("line_no > 2").select(
        "file_id", F.size(fields).alias("width"),
        F.exists(values, lambda v: ~v.isin(*MISSING) & ~v.rlike(NUMBER)).alias("bad"),
    ).groupBy("file_id").agg(
        F.count("*").alias("n"), F.min("width").alias("least"), F.max("width").alias("most"), F.count_if("bad").alias("bad"))
    names, sizes = F.split("header", "\t", -1), F.split("sizes", "\t", -1)
    size = lambda i: F.try_element_at(sizes, F.lit(i)).try_cast("bigint")
    n, width = F.coalesce("n", F.lit(0)), F.size(names)
    reason = (
        F.when(~F.col("version").eqNullSafe(VERSION), "version")
        .when(F.col("header").isNull() | (width < 2), "header")
        .when(~size(1).eqNullSafe(n) | ~size(2).eqNullSafe(width - 2), "dimensions")
        .when((F.col("least") != width) | (F.col("most") != width), "fields")
        .when(F.col("bad") > 0, "values")
    )
    files = lines.select("file_id").distinct()
    return files.join(head, "file_id", "left").join(rows, "file_id", "left").select(
        "file_id", F.slice(names, 3, F.greatest(width - 2, F.lit(0))).alias("samples"), reason.alias("reason"))


def matrix_cells(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per accepted file, gene row and sample column."""
    fields = F.split("text", "\t", -1)
    rows = lines.where("line_no > 2").join(files.where("reason IS NULL").drop("reason"), "file_id")
    # Split before cells become rows: a split beside them would be done again for every cell of a line.
    split = rows.select(
        "file_id", (F.col("line_no") - 3).cast("bigint").alias("row_ord"), fields[0].alias("gene_id"), F.nullif(fields[1], F.lit("")).alias("gene"),
        F.arrays_zip(F.col("samples").alias("sample"), F.slice(fields, 3, F.size("samples")).alias("value")).alias("cells"))
    return split.select("file_id", "row_ord", "gene_id", "gene", F.posexplode("cells").alias("col_ord", "cell")).select(
        "file_id", "row_ord", F.col("col_ord").cast("bigint").alias("col_ord"), "gene_id", "gene", "cell.sample",
        F.when(~F.col("cell.value").isin(*MISSING), F.col("cell.value").cast("double")).alias("value"))


def ingest_rpkm_matrix(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Exploration expression files as one long matrix, written as a table.

    A malformed file gives no rows. It is listed, with what is wrong with it, in a table of files
    beside the matrix, and does not stop the job.
    """
    output = output or table_path(spark, "rpkm_matrix")
    lines = table(spark, tables, "gct_lines")
    files = write_and_read(check_matrix_files(lines), f"{output}_files")
    return write_and_read(matrix_cells(lines, files), output)


INGEST_RPKM_MATRIX_SQL = r"""
WITH l AS (SELECT file_id, line_no, text, string_split(text, chr(9)) AS f FROM gct_lines),
h AS (SELECT file_id, max(CASE WHEN line_no = 0 THEN text END) AS version, max(CASE WHEN line_no = 1 THEN f END) AS sizes,
             max(CASE WHEN line_no = 2 THEN f END) AS names FROM l GROUP BY file_id),
r AS (SELECT file_id, count(*) AS n, min(len(f)) AS least, max(len(f)) AS most,
             bool_or(len(list_filter(f[3:], lambda v: v NOT IN ('', 'NA', 'NaN', 'nan') AND TRY_CAST(v AS DOUBLE) IS NULL)) > 0) AS bad
      FROM l WHERE line_no > 2 GROUP BY file_id),
ok AS (SELECT h.file_id, names FROM h JOIN r USING (file_id)
       WHERE version = '#1.2' AND TRY_CAST(sizes[1] AS BIGINT) = n AND TRY_CAST(sizes[2] AS BIGINT) = len(names) - 2
         AND least = len(names) AND most = len(names) AND NOT bad),
c AS (SELECT l.file_id, line_no, f, names, unnest(range(len(names) - 2)) AS col_ord FROM l JOIN ok USING (file_id) WHERE line_no > 2)
SELECT file_id, line_no - 3 AS row_ord, col_ord, f[1] AS gene_id, nullif(f[2], '') AS gene, names[col_ord + 3] AS sample,
       CASE WHEN f[col_ord + 3] IN ('', 'NA', 'NaN', 'nan') THEN NULL ELSE CAST(f[col_ord + 3] AS DOUBLE) END AS value
FROM c
"""
