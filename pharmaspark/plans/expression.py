"""Expression-matrix jobs: ingest, cleaning to TPM, and the exploration summaries.

Matrices are long tables, one row per cell (row_ord = gene row of the file,
col_ord = sample column). Cleaning decides per gene row and per sample column,
so it is done on two small dimension tables (one row per gene row, one per
sample column) that are joined back to the cells; Spark picks broadcast or
shuffle joins for them from their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.functions.columns import cell_line_of, tissue_of
from pharmaspark.operators.histogram import histogram
from pharmaspark.operators.ranking import global_row_number
from pharmaspark.plans.sqltext import no_nan
from pharmaspark.session import table_path, write_and_read
from pharmaspark.sources.tables import rpkm_cells, tpm_cells

TPM_SCALE = 1_000_000.0


# ------------------------------------------------------------------ ingest


def ingest_tpm_matrix(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The training matrix as a long table with the cell line parsed from each header, written."""
    cells = tpm_cells(spark, tables)
    return write_and_read(cells, output or table_path(spark, "tpm_matrix"))


INGEST_TPM_MATRIX_SQL = f"""
SELECT row_ord, col_ord, gene, ccl_header AS sample,
       CASE WHEN strpos(ccl_header, '_') > 0 THEN substr(ccl_header, 1, strpos(ccl_header, '_') - 1)
            ELSE ccl_header END AS cell_line,
       {no_nan('tpm')} AS value
FROM tpm_cells
"""


def compact_training_matrix(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The training matrix in single precision (half the storage), written as a table."""
    cells = tpm_cells(spark, tables).select(
        "row_ord", "col_ord", "gene", "cell_line", F.col("value").cast("float").alias("value")
    )
    return write_and_read(cells, output or table_path(spark, "tpm_matrix_float"))


def gene_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Per training gene row: non-NULL count, mean and population variance across cell lines."""
    cells = tpm_cells(spark, tables)
    stats = cells.groupBy("row_ord").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    names = cells.select("row_ord", "gene").distinct().groupBy("row_ord").agg(F.min("gene").alias("gene"))
    return stats.join(names, "row_ord").select("row_ord", "gene", "n", "mean", "variance")


GENE_VARIANCE_SQL = f"""
SELECT row_ord, any_value(gene) AS gene, count(v) AS n, avg(v) AS mean, var_pop(v) AS variance
FROM (SELECT row_ord, gene, {no_nan('tpm')} AS v FROM tpm_cells) GROUP BY row_ord
"""


# ------------------------------------------------------------------ cleaning


def sample_table(cells: DataFrame) -> DataFrame:
    """One row per sample column: col_ord, header, cell_line, tissue, and a unique sample name.

    The first column (by col_ord) of a cell line keeps its name; the k-th later
    one becomes `<cell_line>_<k>`.
    """
    # Distinct (col_ord, header) pairs first: a hash aggregate over the cells, then a tiny one.
    cols = cells.select("col_ord", "sample").distinct().groupBy("col_ord").agg(F.min("sample").alias("header"))
    parsed = cols.select("col_ord", "header", cell_line_of("header").alias("cell_line"),
                         tissue_of("header").alias("tissue"))
    k = F.row_number().over(Window.partitionBy("cell_line").orderBy("col_ord")) - 1
    return parsed.withColumn(
        "sample", F.when(k == 0, F.col("cell_line")).otherwise(F.concat_ws("_", "cell_line", k.cast("string")))
    )


def sample_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Cell line, tissue and unique sample name of every exploration sample column."""
    return sample_table(rpkm_cells(spark, tables)).select("col_ord", "header", "cell_line", "tissue", "sample")


_SAMPLES_SQL = """
SELECT col_ord, header, cell_line, tissue,
       CASE WHEN k = 0 THEN cell_line ELSE cell_line || '_' || CAST(k AS VARCHAR) END AS sample
FROM (SELECT col_ord, header, cell_line,
             CASE WHEN strpos(header, '_') = 0 THEN NULL
                  ELSE split_part(substr(header, strpos(header, '_') + 1), '_', 1) END AS tissue,
             row_number() OVER (PARTITION BY cell_line ORDER BY col_ord) - 1 AS k
      FROM (SELECT col_ord, any_value(sample_header) AS header,
                   split_part(any_value(sample_header), '_', 1) AS cell_line
            FROM rpkm_cells GROUP BY col_ord))
"""

SAMPLE_METADATA_SQL = _SAMPLES_SQL


def gene_row_table(cells: DataFrame) -> DataFrame:
    """One row per gene row: gene, gene_id, and the two cleaning decisions.

    first: the row is the first (smallest row_ord) of its non-NULL symbol, or
    has no symbol. complete: symbol, gene_id and value are present in every
    cell of the row (a symbol missing from some cells makes the row incomplete).
    The first row per symbol comes from an aggregate, not a window, so a symbol
    repeated on a large share of rows is combined map-side instead of landing
    in one task.
    """
    # Only numeric work runs over every cell; the names come from distinct (row, name) pairs,
    # about one per gene row, so no sort-based string aggregation touches the cells.
    flags = cells.groupBy("row_ord").agg(
        F.count_if(F.col("value").isNull() | F.col("gene").isNull() | F.col("gene_id").isNull()).alias("_nulls"))
    # A row's symbol is that of its first cell which has one.
    names = cells.groupBy("row_ord", "gene", "gene_id").agg(F.min("col_ord").alias("_col")).groupBy("row_ord").agg(
        F.min_by("gene", F.when(F.col("gene").isNotNull(), F.col("_col"))).alias("gene"), F.min("gene_id").alias("gene_id"))
    rows = flags.join(names, "row_ord")
    firsts = rows.where(F.col("gene").isNotNull()).groupBy("gene").agg(F.min("row_ord").alias("_first"))
    return rows.join(firsts, "gene", "left").select(
        "row_ord", "gene", "gene_id",
        (F.col("gene").isNull() | (F.col("row_ord") == F.col("_first"))).alias("first"),
        (F.col("gene").isNotNull() & F.col("gene_id").isNotNull() & (F.col("_nulls") == 0)).alias("complete"),
    )


def clean_matrix(cells: DataFrame) -> DataFrame:
    """First row per symbol, complete rows only, unique sample names, values as TPM.

    Columns: gene, row_ord, col_ord, sample, cell_line, tissue, tpm. A column
    whose remaining values sum to 0 has NULL tpm.
    """
    # Both dimension tables are small (one row per gene row, per sample) and used twice.
    keep = gene_row_table(cells).where(F.col("first") & F.col("complete")).select("row_ord", "gene").cache()
    kept = cells.select("row_ord", "col_ord", "value").join(keep, "row_ord")
    sums = kept.groupBy("col_ord").agg(F.sum("value").alias("_total"))
    samples = sample_table(cells).join(sums, "col_ord", "left").cache()
    return kept.join(samples.drop("header"), "col_ord").select(
        "gene", "row_ord", "col_ord", "sample", "cell_line", "tissue",
        F.try_divide(F.col("value") * F.lit(TPM_SCALE), F.col("_total")).alias("tpm"),
    )


def prepare_exploration_matrix(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Clean the exploration matrix to TPM and write it (see `clean_matrix`)."""
    return write_and_read(clean_matrix(rpkm_cells(spark, tables)), output or table_path(spark, "exploration_tpm"))


_CLEAN_SQL = f"""
WITH c AS (SELECT row_ord, col_ord, gene_id, gene_symbol AS gene, sample_header, {no_nan('rpkm')} AS v
           FROM rpkm_cells),
r AS (SELECT row_ord, min(gene) AS gene, min(gene_id) AS gene_id,
             count(*) FILTER (WHERE v IS NULL OR gene IS NULL OR gene_id IS NULL) AS nulls FROM c GROUP BY row_ord),
f AS (SELECT gene, min(row_ord) AS first FROM r WHERE gene IS NOT NULL GROUP BY gene),
k AS (SELECT r.row_ord, r.gene FROM r JOIN f ON r.gene = f.gene AND r.row_ord = f.first
      WHERE r.gene_id IS NOT NULL AND r.nulls = 0),
kc AS (SELECT c.row_ord, c.col_ord, k.gene, c.v FROM c JOIN k ON c.row_ord = k.row_ord),
t AS (SELECT col_ord, sum(v) AS total FROM kc GROUP BY col_ord),
s AS ({_SAMPLES_SQL})
SELECT kc.gene, kc.row_ord, kc.col_ord, s.sample, s.cell_line, s.tissue,
       CASE WHEN t.total = 0 THEN NULL ELSE kc.v * 1000000.0 / t.total END AS tpm
FROM kc JOIN t ON kc.col_ord = t.col_ord JOIN s ON kc.col_ord = s.col_ord
"""

PREPARE_EXPLORATION_MATRIX_SQL = _CLEAN_SQL


def cleaning_report(cells: DataFrame) -> DataFrame:
    """Gene rows in, removed as repeated symbols, removed as incomplete, left; and sample columns."""
    rows = gene_row_table(cells)
    counts = rows.agg(
        F.count(F.lit(1)).alias("gene_rows_in"),
        F.count_if(~F.col("first")).alias("duplicates_removed"),
        F.count_if(F.col("first") & ~F.col("complete")).alias("incomplete_removed"),
        F.count_if(F.col("first") & F.col("complete")).alias("gene_rows_out"),
    )
    samples = cells.agg(F.count_distinct("col_ord").alias("samples"))
    return _one_row(counts, samples)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two single-row aggregates (joined on a constant key)."""
    k = F.lit(0).alias("_k")
    return a.select(k, "*").join(b.select(k, "*"), "_k").drop("_k")


def expression_cleaning_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many exploration gene rows cleaning removed, and why."""
    return cleaning_report(rpkm_cells(spark, tables))


EXPRESSION_CLEANING_REPORT_SQL = f"""
WITH c AS (SELECT row_ord, col_ord, gene_id, gene_symbol AS gene, {no_nan('rpkm')} AS v FROM rpkm_cells),
r AS (SELECT row_ord, min(gene) AS gene, min(gene_id) AS gene_id,
             count(*) FILTER (WHERE v IS NULL OR gene IS NULL OR gene_id IS NULL) AS nulls FROM c GROUP BY row_ord),
f AS (SELECT gene, min(row_ord) AS first FROM r WHERE gene IS NOT NULL GROUP BY gene),
d AS (SELECT r.*, (r.gene IS NULL OR r.row_ord = f.first) AS is_first,
             (r.gene IS NOT NULL AND r.gene_id IS NOT NULL AND r.nulls = 0) AS complete
      FROM r LEFT JOIN f ON r.gene = f.gene)
SELECT count(*) AS gene_rows_in,
       count(*) FILTER (WHERE NOT is_first) AS duplicates_removed,
       count(*) FILTER (WHERE is_first AND NOT complete) AS incomplete_removed,
       count(*) FILTER (WHERE is_first AND complete) AS gene_rows_out,
       (SELECT count(DISTINCT col_ord) FROM rpkm_cells) AS samples
FROM d
"""


def exploration(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned exploration matrix (recomputed; jobs that share it can read the written table)."""
    return clean_matrix(rpkm_cells(spark, tables))


def expression_matrix_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Genes and cell lines left in the cleaned exploration matrix."""
    return exploration(spark, tables).agg(
        F.count_distinct("row_ord").alias("n_genes"), F.count_distinct("col_ord").alias("n_cell_lines")
    )


EXPRESSION_MATRIX_SHAPE_SQL = f"""
WITH m AS ({_CLEAN_SQL})
SELECT count(DISTINCT row_ord) AS n_genes, count(DISTINCT col_ord) AS n_cell_lines FROM m
"""


def tissue_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Sample columns per tissue and each tissue's percent share (NULL tissue included)."""
    counts = sample_metadata(spark, tables).groupBy("tissue").agg(F.count(F.lit(1)).alias("n"))
    # One row per tissue: a global window over this small aggregate is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("tissue", "n", (100.0 * F.col("n") / total).alias("share"))


TISSUE_COUNTS_SQL = f"""
SELECT tissue, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM ({_SAMPLES_SQL}) GROUP BY tissue
"""


def expression_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """All cells of the first `n` remaining gene rows (smallest row_ord)."""
    m = exploration(spark, tables)
    first_rows = m.select("row_ord").distinct().orderBy("row_ord").limit(n)
    return m.join(first_rows, "row_ord", "left_semi").select("row_ord", "gene", "col_ord", "sample", "tpm")


EXPRESSION_PREVIEW_SQL = f"""
WITH m AS ({_CLEAN_SQL}),
f AS (SELECT DISTINCT row_ord FROM m ORDER BY row_ord LIMIT 20)
SELECT row_ord, gene, col_ord, sample, tpm FROM m WHERE row_ord IN (SELECT row_ord FROM f)
"""


def tie_groups(means: DataFrame, value: str = "mean_tpm") -> DataFrame:
    """Add `tie`, an ascending number shared by values that follow each other within relative 1e-9; NULL for NULL.

    For one row per sample column: the rows are ordered in a single window.
    """
    order = Window.orderBy(F.col(value).asc_nulls_last())
    gap = F.col(value) - F.lag(value).over(order) > 1e-9 * F.abs(value)
    marked = means.withColumn("_gap", F.coalesce(gap.cast("int"), F.lit(0)))
    return marked.withColumn("tie", F.when(F.col(value).isNotNull(), F.sum("_gap").over(order))).drop("_gap")


def _sig(c: Column, digits: int) -> Column:
    """`c` rounded to `digits` significant digits: equal keys mean equal within about 10^-digits."""
    e = F.floor(F.log10(F.abs(c)))
    scale = F.pow(F.lit(10.0), e)
    return F.when(c == 0, F.lit(0.0)).otherwise(F.round(c / scale, digits - 1) * scale)


def gene_means(m: DataFrame) -> DataFrame:
    # A cleaned row has one symbol, so grouping by it too keeps the aggregate hash-based.
    return m.groupBy("row_ord", "gene").agg(F.avg("tpm").alias("mean_tpm"))


def sample_means(m: DataFrame) -> DataFrame:
    return m.groupBy("col_ord", "sample").agg(F.avg("tpm").alias("mean_tpm"))


def gene_mean_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Mean TPM of every gene row across cell lines, with its 0-based ascending position."""
    means = gene_means(exploration(spark, tables))
    # One row per gene row: numbered by range partitions, not in a single task.
    ranked = global_row_number(means, [(_sig(F.col("mean_tpm"), 12), False), (F.col("gene"), False),
                                       (F.col("row_ord"), False)], "_pos")
    return ranked.select("row_ord", "gene", "mean_tpm", (F.col("_pos") - 1).alias("position"))


GENE_MEAN_RANKING_SQL = f"""
WITH m AS ({_CLEAN_SQL})
SELECT row_ord, gene, mean_tpm, CAST(row_number() OVER (ORDER BY mean_tpm NULLS LAST, gene, row_ord) - 1 AS BIGINT) AS position
FROM (SELECT row_ord, any_value(gene) AS gene, avg(tpm) AS mean_tpm FROM m GROUP BY row_ord)
"""


def sample_mean_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Mean TPM of every sample column across genes, ranked ascending (ties by col_ord, NULL last)."""
    means = sample_means(exploration(spark, tables))
    position = F.row_number().over(Window.orderBy(F.col("tie").asc_nulls_last(), "col_ord")) - 1
    return tie_groups(means).select("col_ord", "sample", "mean_tpm", position.cast("bigint").alias("position"))


def sample_mean_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Highest, lowest and median sample mean, and the samples holding the extremes."""
    means = sample_means(exploration(spark, tables)).where(F.col("mean_tpm").isNotNull())
    key = F.col("tie")
    return tie_groups(means).agg(
        F.min_by(F.struct("mean_tpm", "sample"), F.struct((-key).alias("k"), F.col("col_ord"))).alias("_max"),
        F.min_by(F.struct("mean_tpm", "sample"), F.struct(key.alias("k"), F.col("col_ord"))).alias("_min"),
        F.median("mean_tpm").alias("median_mean"),
    ).select(
        F.col("_max.mean_tpm").alias("max_mean"), F.col("_max.sample").alias("max_sample"),
        F.col("_min.mean_tpm").alias("min_mean"), F.col("_min.sample").alias("min_sample"),
        "median_mean",
    )


def expression_mean_histograms(spark: SparkSession, tables: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histograms of gene means and of sample means of the cleaned matrix."""
    m = exploration(spark, tables)
    both = gene_means(m).select(F.lit("gene_mean").alias("measure"), "mean_tpm").unionByName(
        sample_means(m).select(F.lit("sample_mean").alias("measure"), "mean_tpm")
    )
    return histogram(both, "mean_tpm", bins, by=["measure"])


def top_expressed_genes(spark: SparkSession, tables: str, k: int = 40) -> DataFrame:
    """The k gene rows with the highest mean TPM (a top-k, planned without a full sort)."""
    means = gene_means(exploration(spark, tables)).where(F.col("mean_tpm").isNotNull())
    top = means.orderBy(_sig(F.col("mean_tpm"), 12).desc(), "gene", "row_ord").limit(k)
    order = Window.orderBy(_sig(F.col("mean_tpm"), 12).desc(), "gene", "row_ord")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "row_ord", "gene", "mean_tpm")


TOP_EXPRESSED_GENES_SQL = f"""
WITH m AS ({_CLEAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY mean_tpm DESC, gene, row_ord) AS INTEGER) AS rank, row_ord, gene, mean_tpm
FROM (SELECT row_ord, any_value(gene) AS gene, avg(tpm) AS mean_tpm FROM m GROUP BY row_ord)
WHERE mean_tpm IS NOT NULL
ORDER BY mean_tpm DESC, gene, row_ord LIMIT 40
"""


def to_wide(m: DataFrame, orientation: str = "genes") -> DataFrame:
    """One row per gene row (values keyed by sample) or per sample column (values keyed by gene)."""
    if orientation == "genes":
        key, ident, name, inner = "row_ord", "row_ord", "gene", "sample"
    elif orientation == "samples":
        key, ident, name, inner = "col_ord", "col_ord", "sample", "gene"
    else:
        raise ValueError("orientation must be 'genes' or 'samples'")
    return m.groupBy(key, name).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col("tpm")))).alias("values"),
    ).select(F.lit(orientation).alias("orientation"), F.col(ident).alias("id"), F.col(name).alias("name"), "values")


def expression_to_wide(spark: SparkSession, tables: str, orientation: str = "genes") -> DataFrame:
    """The cleaned exploration matrix in wide form, in either orientation."""
    return to_wide(exploration(spark, tables), orientation)
