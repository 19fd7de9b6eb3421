"""Genes whose expression goes with the response to a compound."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.plans.relations import common_correlations
from pharmaspark.plans.sqltext import no_nan
from pharmaspark.plans.training import TRAINING_LABELS_SQL, _frame, _matrix, drug_columns, gene_rows, tile_apply, training_labels
from pharmaspark.session import reliable_checkpoint
from pharmaspark.sources.tables import tpm_cells

LEAST_LINES = 3
#: Correlations this close in absolute value count as equal.
TIE = 1e-9
_SCHEMA = "drug string, row_ord long, gene string, n long, r double"


def _strongest(size: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest sizes, and of those that tie with the last of them."""
    order = np.argsort(-size, kind="stable")
    apart = np.flatnonzero(size[order[k - 1 : -1]] - size[order[k:]] > TIE) if len(order) > k else []
    return order[: k + int(apart[0])] if len(apart) else order


def marker_genes(rows: DataFrame, drugs: DataFrame, k: int = 20) -> DataFrame:
    """The k gene rows with the largest absolute correlation of each drug.

    `rows` are packed gene rows, `drugs` holds drug, part, cols and the labels of these columns. Every
    tile returns only its own strongest genes, so a drug's final ranking reads k rows a block.
    """
    blocks = [r.block for r in rows.select("block").distinct().collect()]

    def correlate(tile: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        x, parts = _matrix(tile, members), []
        for m in members.itertuples() if len(tile) else ():
            own = x[:, m.cols]
            there = ~np.isnan(own)
            n, r = common_correlations(np.array([m.labels]), np.ones((1, len(m.labels))), np.where(there, own, 0.0), there.astype(float))
            known = np.flatnonzero((n[0] >= LEAST_LINES) & np.isfinite(r[0]))
            at = known[_strongest(np.abs(r[0, known]), k)]
            parts.append({"drug": m.drug, "row_ord": tile["row_ord"].to_numpy()[at], "gene": tile["gene"].to_numpy()[at],
                          "n": n[0, at].astype(np.int64), "r": np.clip(r[0, at], -1, 1)})
        return _frame(_SCHEMA, parts)

    found = tile_apply(rows, drugs.withColumn("block", F.explode(F.lit(blocks or [0]))), correlate, _SCHEMA)
    by_size = Window.partitionBy("drug").orderBy(F.desc("_size"), "row_ord")
    new = (F.lag("_size").over(by_size) - F.col("_size") > TIE).cast("int")
    order = Window.partitionBy("drug").orderBy("_tie", "gene", "row_ord")
    return found.withColumn("_size", F.abs("r")).withColumn("_new", F.coalesce(new, F.lit(0))).withColumn("_tie", F.sum("_new").over(by_size)) \
        .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select("drug", "rank", "row_ord", "gene", "n", "r")


def response_marker_genes(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per compound, the genes whose expression is most strongly correlated with response over its cell lines.

    A negative correlation means that cell lines with much of the gene are more sensitive. Genes with
    fewer than three values, or the same value everywhere, have no correlation.
    """
    lines = reliable_checkpoint(training_labels(spark, tables).withColumn(
        "idx", F.row_number().over(Window.partitionBy("drug").orderBy("cell_line"))).withColumn("n_train", F.lit(0)))
    labels = lines.groupBy("drug").agg(F.array_sort(F.collect_list(F.struct("idx", "label")))["label"].alias("labels"))
    return marker_genes(gene_rows(tpm_cells(spark, tables), lines), drug_columns(lines).join(labels, "drug"), k)


RESPONSE_MARKER_GENES_SQL = f"""
WITH l AS ({TRAINING_LABELS_SQL}),
c AS (SELECT row_ord, col_ord, gene, {no_nan('tpm')} AS v FROM tpm_cells),
r AS (SELECT drug, row_ord, any_value(gene) AS gene, count(*) AS n, corr(label, v) AS r
      FROM c JOIN l USING (col_ord) WHERE v IS NOT NULL GROUP BY drug, row_ord
      HAVING count(*) >= 3 AND min(v) < max(v) AND min(label) < max(label)),
g AS (SELECT *, CASE WHEN lag(abs(r)) OVER w - abs(r) > 1e-9 THEN 1 ELSE 0 END AS new FROM r WINDOW w AS (PARTITION BY drug ORDER BY abs(r) DESC, row_ord)),
t AS (SELECT *, sum(new) OVER (PARTITION BY drug ORDER BY abs(r) DESC, row_ord) AS tie FROM g)
SELECT drug, CAST(row_number() OVER (PARTITION BY drug ORDER BY tie, gene, row_ord) AS INTEGER) AS rank, row_ord, gene, n, r
FROM t QUALIFY rank <= 20
"""
