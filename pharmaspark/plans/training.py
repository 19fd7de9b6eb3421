"""Per-compound training data: labels, split, gene selection and principal components.

Every compound gets its own model, so the compound is a grouping key, never a
loop. The training matrix is packed into gene rows, and work that needs both genes
and compounds runs in tiles: a block of gene rows with a part of the compounds.
Most compounds keep nearly the same genes: those that vary most over all cell lines.
Products of cell lines over these are summed once for all; a compound adds or takes away its own
few differences before its products are decomposed. Only these differences are stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pharmaspark.plans.sqltext import no_nan
from pharmaspark.session import parallelism, reliable_checkpoint, spread, written
from pharmaspark.sources.tables import screen_rows, tpm_cells

DEFAULT_DROP = 0.2
DEFAULT_VARIANCE = 0.90
#: Most gene rows and drugs in one tile, and the fewest gene rows worth a tile.
GENE_BLOCK = 4096
DRUG_PART = 512
LEAST_BLOCK = 256
#: Drugs that are decomposed together, and new samples that are scored together.
DRUG_TEAM = 128
SAMPLE_GROUP = 1024
#: Bytes of a matrix in one row of a table, and gene rows among which the largest loadings are looked for first.
SHEET_BYTES = 1 << 22
LOUD_GENES = 4096
#: Variance below this share of a drug's sums of squares is rounding.
ROUNDING = 1e-14
#: Variances are counted in 16 classes for each power of two, from the lowest to the highest of these powers, and are known to this share.
LOWEST_CLASS, HIGHEST_CLASS = (1023 - 64) << 4, (1023 + 64) << 4
VARIANCE_ERROR = 1e-6


def keep_until(ratios: np.ndarray, threshold: float) -> int:
    """The fewest leading components whose cumulative ratio is strictly above `threshold`."""
    above = np.flatnonzero(np.cumsum(ratios) > threshold)
    return int(above[0]) + 1 if len(above) else len(ratios)


def training_columns(spark: SparkSession, tables: str) -> DataFrame:
    """One row per training cell line: its first (smallest) col_ord in the training matrix."""
    return tpm_cells(spark, tables).groupBy("cell_line").agg(F.min("col_ord").alias("col_ord"))


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One label per compound and cell line present in the training matrix: the first avg_auc.

    "First" is the screen row with the smallest record_id, then the earliest
    loaded_at, even when replicates differ. Pairs whose first label is NULL
    are dropped.
    """
    screen = screen_rows(spark, tables).where(F.col("drug").isNotNull() & F.col("cell_line").isNotNull())
    firsts = screen.groupBy("drug", "cell_line").agg(
        F.min_by("avg_auc", F.struct("record_id", "loaded_at")).alias("label")
    ).where(F.col("label").isNotNull())
    return firsts.join(training_columns(spark, tables), "cell_line").select("drug", "cell_line", "label", "col_ord")


TRAINING_LABELS_SQL = f"""
WITH s AS (SELECT cpd_name AS drug, ccl_name AS cell_line, {no_nan('avg_auc')} AS a,
                  row_number() OVER (PARTITION BY cpd_name, ccl_name ORDER BY record_id, loaded_at) AS k
           FROM screen_auc WHERE cpd_name IS NOT NULL AND ccl_name IS NOT NULL),
t AS (SELECT split_part(ccl_header, '_', 1) AS cell_line, min(col_ord) AS col_ord FROM tpm_cells GROUP BY 1)
SELECT s.drug, s.cell_line, s.a AS label, t.col_ord
FROM s JOIN t ON s.cell_line = t.cell_line WHERE s.k = 1 AND s.a IS NOT NULL
"""


def split_labels(labels: DataFrame) -> DataFrame:
    """Adds side: per drug, cell lines in byte order at positions 0, 5, 10, ... are 'test'."""
    pos = F.row_number().over(Window.partitionBy("drug").orderBy("cell_line")) - 1
    return labels.withColumn("side", F.when(pos % 5 == 0, F.lit("test")).otherwise(F.lit("train")))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each compound's labelled cell lines split into train and test (one in five held out)."""
    return split_labels(training_labels(spark, tables)).select("drug", "cell_line", "label", "col_ord", "side")


TRAIN_TEST_SPLIT_SQL = f"""
WITH l AS ({TRAINING_LABELS_SQL})
SELECT drug, cell_line, label, col_ord,
       CASE WHEN (row_number() OVER (PARTITION BY drug ORDER BY cell_line) - 1) % 5 = 0 THEN 'test' ELSE 'train' END AS side
FROM l
"""


def select_genes(stats: DataFrame, drop: float = DEFAULT_DROP) -> DataFrame:
    """Non-zero gene rows, then the floor(n (1 - drop)) most variable per drug (all unless 0 < drop < 1)."""
    nonzero = stats.where((F.col("_n") > 0) & (F.col("_sum") != 0))
    by_drug = Window.partitionBy("drug")
    ranked = nonzero.withColumn(
        "rank", F.row_number().over(by_drug.orderBy(F.desc("variance"), "gene", "row_ord")).cast("bigint")
    ).withColumn("_total", F.count(F.lit(1)).over(by_drug))
    if 0 < drop < 1:
        ranked = ranked.where(F.col("rank") <= F.floor(F.col("_total") * F.lit(1 - Decimal(str(drop)))))
    return ranked.select("drug", "row_ord", "gene", "variance", "rank")


def drug_training_genes(spark: SparkSession, tables: str, drop: float = DEFAULT_DROP) -> DataFrame:
    """Per compound, the non-zero gene rows kept for its model (the most variable 80% by default)."""
    lines = reliable_checkpoint(_lines(split_labels(training_labels(spark, tables))))
    return select_genes(gene_stats(gene_rows(tpm_cells(spark, tables), lines), drug_columns(lines)), drop)


DRUG_TRAINING_GENES_SQL = f"""
WITH l AS ({TRAINING_LABELS_SQL}),
c AS (SELECT row_ord, col_ord, gene, {no_nan('tpm')} AS v FROM tpm_cells),
s AS (SELECT l.drug, c.row_ord, any_value(c.gene) AS gene, sum(c.v) AS sm, count(c.v) AS n, var_pop(c.v) AS variance
      FROM c JOIN l ON c.col_ord = l.col_ord GROUP BY l.drug, c.row_ord),
r AS (SELECT *, row_number() OVER (PARTITION BY drug ORDER BY variance DESC, gene, row_ord) AS rank,
             count(*) OVER (PARTITION BY drug) AS total
      FROM s WHERE n > 0 AND sm <> 0)
SELECT drug, row_ord, gene, variance, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= floor(total * 0.8)
"""


# ------------------------------------------------------------------ per-drug PCA

_STATS_SCHEMA = "drug string, row_ord long, gene string, _sum double, _n long, variance double"
_SHEET_SCHEMA = "kind string, ids array<long>, common array<boolean>, data binary"
_EIGEN_SCHEMA = (
    "drug string, component int, eigenvalue double, ratio double, cumulative double, weight array<double>, raw array<double>, "
    "raw_mean double, raw_std double, sign double, offset double")
_PEAK_SCHEMA = "drug string, component int, size double, row_ord long, loading double"
_LOADING_SCHEMA = "drug string, row_ord long, gene string, mean double, component int, loading double"
_SCORE_SCHEMA = "drug string, component int, upload_id long, col_ord long, score double"
_LINE_SCORE_SCHEMA = "drug string, cell_line string, side string, label double, z array<double>"


@dataclass
class DrugFit:
    """The per-drug PCA fit, as tables. Loadings follow from it and are only computed when read.

    Scores are kept as one row for each line. As one row for each line and component they take many
    times the space, so these rows are only made when read.
    """

    lines: DataFrame        # drug, cell_line, label, col_ord, side, idx, n_train
    fit: DataFrame          # drug, component, variance, ratio, cumulative, n_train, n_genes
    line_scores: DataFrame  # drug, cell_line, side, label, z: standardised scores in component order
    score_stats: DataFrame  # drug, component, raw_mean, raw_std (train side), offset (scores of the mean line)
    rows: DataFrame         # row_ord, gene, block, cols, vals, common: the packed training matrix, and which genes vary most over all lines
    members: DataFrame      # drug, part, block, cols, n_train, changed: a drug's lines, and the genes of a block where its choice is not the common one
    weights: DataFrame      # drug, component, weight: loadings are a gene's centred train values times these

    @property
    def scores(self) -> DataFrame:
        """drug, cell_line, side, label, component, z of every labelled line and component."""
        line = ("drug", "cell_line", "side", "label")
        return self.line_scores.select(*line, F.posexplode("z").alias("_k", "z")).select(*line, (F.col("_k") + 1).alias("component"), "z")

    @property
    def loadings(self) -> DataFrame:
        """drug, row_ord, gene, mean, component, loading of every kept gene and component."""
        return drug_loadings(self)


def _lines(split: DataFrame) -> DataFrame:
    """Labelled lines per drug numbered train first (idx 0..n_train-1), then test; both by cell_line."""
    order = Window.partitionBy("drug").orderBy(F.col("side").desc(), "cell_line")
    return split.withColumn("idx", (F.row_number().over(order) - 1).cast("int")).withColumn(
        "n_train", F.count_if(F.col("side") == "train").over(Window.partitionBy("drug")).cast("int"))


def gene_rows(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per gene row with its cells of labelled columns, and its block of gene rows.

    There are enough blocks for all tasks, and more only where blocks would get too large: what is
    known of the drugs is sent to every block.
    """
    # Both lists take every cell, in one order. As a list of pairs the cells would need over twice the space.
    rows = written(cells.join(F.broadcast(lines.select("col_ord").distinct()), "col_ord").groupBy("row_ord").agg(
        F.min("gene").alias("gene"), F.var_pop("value").alias("spread"), F.collect_list(F.col("col_ord").cast("int")).alias("cols"),
        F.collect_list(F.coalesce("value", F.lit(float("nan")))).alias("vals")))
    n = rows.count()
    size = min(GENE_BLOCK, max(LEAST_BLOCK, math.ceil(n / (2 * parallelism(rows.sparkSession)))))
    return rows.withColumn("block", F.pmod(F.xxhash64("row_ord"), F.lit(max(1, math.ceil(n / size)))).cast("int"))


def drug_columns(lines: DataFrame) -> DataFrame:
    """(drug, part, cols, n_train): each drug's matrix columns in idx order, and its part of the drugs."""
    drugs = lines.groupBy("drug").agg(
        F.array_sort(F.collect_list(F.struct("idx", F.col("col_ord").cast("int").alias("c"))))["c"].alias("cols"),
        F.first("n_train").alias("n_train"))
    parts = max(1, math.ceil(lines.select("drug").distinct().count() / DRUG_PART))
    return drugs.withColumn("part", F.pmod(F.xxhash64("drug"), F.lit(parts)).cast("int"))


def tile_apply(rows: DataFrame, members: DataFrame, fn: Callable, schema: str, *more: str) -> DataFrame:
    """`fn(gene rows, drugs)` for every tile: one block of gene rows and one part of the drugs.

    A tile's size does not grow with the data's genes or drugs. `more` names further keys that
    both sides carry.
    """
    keys = ["part", "block", *more]
    dealt = rows.join(F.broadcast(members.select("part", "block").distinct()), "block")
    # New names for the same columns: both sides may come from one table, which the planner cannot tell apart.
    members = members.select(*[F.col(c).alias(f"{c}_" if c in keys else c) for c in members.columns])
    theirs = [f"{k}_" for k in keys]
    n = 8 * parallelism(rows.sparkSession)
    return spread(dealt, *keys, partitions=n).groupBy(*keys).cogroup(
        spread(members, *theirs, partitions=n).groupBy(*theirs)).applyInPandas(fn, schema)


def _frame(schema: str, parts: list[dict]) -> pd.DataFrame:
    """The parts' rows below each other, with the schema's columns even if there are none."""
    names = [field.split()[0] for field in schema.split(", ")]
    return pd.concat([pd.DataFrame(p, columns=names) for p in parts], ignore_index=True) if parts else pd.DataFrame(columns=names)


def _matrix(rows: pd.DataFrame, members: pd.DataFrame, width: int | None = None) -> np.ndarray:
    """Gene rows x matrix columns, NaN where the matrix has no value."""
    width = width or 1 + max((int(c.max()) for side in (rows, members) for c in side["cols"] if len(c)), default=0)
    x = np.full((len(rows), width), np.nan)
    for own, cols, values in zip(x, rows["cols"], rows["vals"]):
        own[cols] = values
    return x


def _moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's number of values, their sum and their population variance."""
    x = np.ascontiguousarray(x)  # equal rows get equal variances
    ok = ~np.isnan(x)
    n, total = ok.sum(axis=1), np.where(ok, x, 0.0).sum(axis=1)
    mean = total / np.maximum(n, 1)
    return n, total, np.where(ok, (x - mean[:, None]) ** 2, 0.0).sum(axis=1) / np.maximum(n, 1)


def _gene_stats(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    x, parts = _matrix(rows, members), []
    for m in members.itertuples():
        n, total, variance = _moments(x[:, m.cols])
        parts.append({"drug": m.drug, "row_ord": rows["row_ord"], "gene": rows["gene"], "_sum": total, "_n": n, "variance": variance})
    return _frame(_STATS_SCHEMA, parts)


def gene_stats(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Per drug and gene row over the drug's labelled columns: sum, non-NULL count, population variance."""
    blocks = F.array_sort(F.collect_set("block"))
    every = rows.agg(blocks.alias("blocks")).first()["blocks"] or [0]
    members = columns.withColumn("block", F.explode(F.lit(every)))
    stats = tile_apply(rows, members, _gene_stats, _STATS_SCHEMA)
    seen = F.col("_n") > 0
    return stats.withColumn("_sum", F.when(seen, F.col("_sum"))).withColumn("variance", F.when(seen, F.col("variance")))


def _value_sheets(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), LEAST_BLOCK):
                some = rows.iloc[start : start + LEAST_BLOCK]
                yield from _sheets("genes", some["row_ord"].to_numpy(), _matrix(some, some, width), some["common"].to_numpy(bool))
    return fn


def _beside_drugs(rows: DataFrame, columns: DataFrame, *more: str) -> DataFrame:
    """Gene rows as sheets, each beside every part of the drugs: their lines one after another, and `more` of their columns."""
    width = 1 + (columns.agg(F.max(F.array_max("cols"))).first()[0] or 0)
    parts = columns.groupBy("part").agg(F.collect_list(F.struct("drug", "cols", *more)).alias("_d")).select(
        "part", F.col("_d.drug").alias("drugs"), F.transform("_d.cols", F.size).alias("sizes"), F.flatten("_d.cols").alias("cols"),
        *[F.col(f"_d.{c}").alias(c) for c in more])
    return rows.mapInPandas(_value_sheets(width), _SHEET_SCHEMA).hint("shuffle_replicate_nl").crossJoin(parts.coalesce(1))


def _variances(x: np.ndarray, sizes: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Genes x drugs: variances over the drugs' lines, right to VARIANCE_ERROR; -1 where there is no value or the sum is zero."""
    own = np.zeros((x.shape[1], len(sizes)))
    own[cols, np.repeat(np.arange(len(sizes)), sizes)] = 1.0
    ok = ~np.isnan(x)
    n = np.maximum(ok.astype(float) @ own, 1.0)
    filled = np.where(ok, x, 0.0)
    centred = np.where(ok, x - filled.sum(axis=1, keepdims=True) / np.maximum(ok.sum(axis=1, keepdims=True), 1), 0.0)
    total, square = np.abs(filled) @ own, centred**2 @ own / n
    variance = square - (centred @ own / n) ** 2
    # Rounding weighs most where a drug's lines are alike but far from the others; sums can only vanish where signs differ.
    doubt = (total > 0) & ((1e-15 * (n + 8) * square > VARIANCE_ERROR * variance) | (filled < 0).any(axis=1)[:, None])
    ends = np.cumsum(sizes)
    for drug in np.flatnonzero(doubt.any(axis=0)):
        at = np.flatnonzero(doubt[:, drug])
        _, total[at, drug], variance[at, drug] = _moments(x[np.ix_(at, cols[ends[drug] - sizes[drug] : ends[drug]])])
    return np.where(total != 0, variance, -1.0)


def _count_variances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many genes each drug has in each class of variances."""
    counts, n = {}, HIGHEST_CLASS - LOWEST_CLASS + 1
    for batch in batches:
        for data, ids, part, drugs, sizes, cols in zip(*(batch[c] for c in ("data", "ids", "part", "drugs", "sizes", "cols"))):
            variance = _variances(np.frombuffer(data).reshape(len(ids), -1), sizes, cols)
            gene, drug = np.nonzero(variance >= 0)
            level = np.clip(variance[gene, drug].view(np.int64) >> 48, LOWEST_CLASS, HIGHEST_CLASS) - LOWEST_CLASS
            found = np.bincount(drug * n + level, minlength=n * len(drugs)).reshape(-1, n)
            counts[part] = drugs, found + counts[part][1] if part in counts else found
    for drugs, found in counts.values():
        levels = [np.flatnonzero(own) for own in found]
        yield pd.DataFrame({"drug": drugs, "levels": levels, "counts": [own[at] for own, at in zip(found, levels)]})


def _variance_bounds(drop: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A drug's number of genes to keep, and the bounds of the class of variances in which the last of them lies."""
    def fn(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(np.concatenate(found["levels"].to_numpy()).astype(int), np.concatenate(found["counts"].to_numpy()),
                             HIGHEST_CLASS - LOWEST_CLASS + 1).astype(np.int64)
        total, low, high = int(counts.sum()), -0.5, -0.5
        keep = math.floor(total * (1 - Decimal(str(drop)))) if 0 < drop < 1 else total
        if keep < total:
            level = int(np.flatnonzero(np.cumsum(counts[::-1])[::-1] >= max(keep, 1))[-1])
            edges = (np.array([level, level + 1]) + LOWEST_CLASS << 48).view(np.float64)
            low = edges[0] * (1 - 4 * VARIANCE_ERROR) if level else -0.5
            high = edges[1] * (1 + 4 * VARIANCE_ERROR) if level < len(counts) - 1 else math.inf
        return pd.DataFrame({"drug": found["drug"].iloc[:1], "n_genes": keep, "low": low, "high": high})
    return fn


def _choose_genes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Genes where a drug's choice is not the common one, genes between its bounds with their variances, and its number of genes above them."""
    names = ("data", "ids", "common", "drugs", "sizes", "cols", "low", "high")
    for batch in batches:
        for data, ids, common, drugs, sizes, cols, low, high in zip(*(batch[c] for c in names)):
            x, ends = np.frombuffer(data).reshape(len(ids), -1), np.cumsum(sizes)
            variance = _variances(x, sizes, cols)
            above = variance > high
            near = (variance >= low) & ~above
            gene, drug = np.nonzero((above != np.asarray(common, bool)[:, None]) & ~near)
            yield pd.DataFrame({"drug": drugs, "row_ord": None, "variance": None, "above": above.sum(axis=0)})
            yield pd.DataFrame({"drug": drugs[drug], "row_ord": ids[gene], "variance": None, "above": 0})
            drug, gene = np.nonzero(near.T)
            exact = [_moments(x[np.ix_(near[:, d], cols[ends[d] - sizes[d] : ends[d]])])[2] for d in np.unique(drug)]
            yield pd.DataFrame({"drug": drugs[drug], "row_ord": ids[gene], "variance": np.concatenate([np.zeros(0), *exact]), "above": 0})


def changed_genes(rows: DataFrame, columns: DataFrame, drop: float) -> tuple[DataFrame, DataFrame]:
    """The choice of `select_genes` without a row for every drug and gene.

    Returns each drug's number of kept genes (drug, n_genes), and the gene rows that it keeps though they are
    not common, or leaves out though they are (drug, row_ord). Variances are counted by size first. Then only
    those near a drug's last kept gene have to be compared exactly.
    """
    counted = _beside_drugs(rows, columns).mapInPandas(_count_variances, "drug string, levels array<int>, counts array<int>")
    bounds = written(spread(counted, "drug").groupBy("drug").applyInPandas(
        _variance_bounds(drop), "drug string, n_genes long, low double, high double").where("n_genes > 0"))
    found = written(_beside_drugs(rows, columns.join(bounds, "drug"), "low", "high").mapInPandas(
        _choose_genes, "drug string, row_ord long, variance double, above long"))
    left = found.groupBy("drug").agg(F.sum("above").alias("_above")).join(bounds, "drug").select("drug", (F.col("n_genes") - F.col("_above")).alias("_left"))
    near = found.where(F.col("variance").isNotNull()).join(F.broadcast(rows.select("row_ord", "gene", "common")), "row_ord")
    order = Window.partitionBy("drug").orderBy(F.desc("variance"), "gene", "row_ord")
    moved = near.withColumn("_rank", F.row_number().over(order)).join(left, "drug").where((F.col("_rank") <= F.col("_left")) != F.col("common"))
    changed = found.where(F.col("variance").isNull() & F.col("row_ord").isNotNull())
    return bounds.select("drug", "n_genes"), changed.select("drug", "row_ord").union(moved.select("drug", "row_ord"))


def _centred(rows: pd.DataFrame, members: pd.DataFrame) -> Iterator[tuple]:
    """Each drug with the positions of its kept gene rows, their train means and their centred values by line."""
    x = np.nan_to_num(_matrix(rows, members))
    place, common = pd.Index(rows["row_ord"]), rows["common"].to_numpy(bool)
    for m in members.itertuples():
        kept, differs = common.copy(), place.get_indexer(m.changed)
        kept[differs[differs >= 0]] ^= True  # a tile may hold only some genes of its block
        at = np.flatnonzero(kept)
        if len(at):
            own = x[np.ix_(at, m.cols)]
            mean = own[:, : m.n_train].mean(axis=1)
            yield m, at, mean, own - mean[:, None]


def _columns(rows: pd.DataFrame, width: int) -> np.ndarray:
    """Gene rows x matrix columns, centred on each gene's mean, with that mean as one more column."""
    x = np.nan_to_num(_matrix(rows, rows, width))
    mean = x.mean(axis=1, keepdims=True)
    return np.hstack([x - mean, mean])


def _sheets(kind: str, ids: np.ndarray, x: np.ndarray, common: np.ndarray | None = None) -> Iterator[pd.DataFrame]:
    """The rows of a matrix as sheets of bounded size."""
    size = max(1, SHEET_BYTES // (8 * x.shape[1]))
    for start in range(0, len(x), size):
        part = slice(start, start + size)
        yield pd.DataFrame({"kind": [kind], "ids": [ids[part]], "common": [[] if common is None else common[part]], "data": [x[part].tobytes()]})


def _line_products(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A partition's products of all lines over its common genes."""
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in batches:
            for start in range(0, len(rows), LEAST_BLOCK):
                x = _columns(rows.iloc[start : start + LEAST_BLOCK], width)
                total = x.T @ x if total is None else np.add(total, x.T @ x, out=total)
        if total is not None:
            yield from _sheets("lines", np.arange(width + 1), total)
    return fn


def _gene_sheets(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), LEAST_BLOCK):
                some = rows.iloc[start : start + LEAST_BLOCK]
                yield from _sheets("genes", some["row_ord"].to_numpy(), _columns(some, width), some["common"].to_numpy(bool))
    return fn


def _spans(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """How far each gene's values lie from their mean, over all lines together."""
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), LEAST_BLOCK):
                some = rows.iloc[start : start + LEAST_BLOCK]
                yield pd.DataFrame({"row_ord": some["row_ord"], "span": np.linalg.norm(_columns(some, width)[:, :-1], axis=1)})
    return fn


def _add_sheets(sheets: pd.DataFrame) -> pd.DataFrame:
    total = np.frombuffer(sheets["data"].iloc[0]).copy()
    for data in sheets["data"].iloc[1:]:
        total += np.frombuffer(data)
    return sheets.iloc[:1].assign(data=[total.tobytes()])


def _decompose(width: int, variance: float, loud_genes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Components of drugs from the products of their lines, and the scores of all their lines.

    The largest loading of a component is looked for among the gene rows at hand. The squares of all its
    loadings add up to 1, and none exceeds the gene's own spread over the component's size. Both bound the
    loadings of the other genes, which vary less; where that leaves a doubt, the sign is NULL.
    """
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, teams, genes = np.zeros((width + 1, width + 1)), {}, {}
        for batch in batches:
            for kind, ids, common, data, team, drugs in zip(*(batch[c] for c in ("kind", "ids", "common", "data", "team", "drugs"))):
                teams.setdefault(team, drugs)
                if kind == "lines":
                    products[ids] = np.frombuffer(data).reshape(len(ids), -1)
                elif ids[0] not in genes:
                    genes[ids[0]] = ids, common, np.frombuffer(data).reshape(len(ids), -1)
        if not teams:
            return
        none = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros((0, width + 1))
        row_ord, common, x = (np.concatenate(part) for part in zip(none, *genes.values()))
        order = np.argsort(row_ord)
        place, common, x = pd.Index(row_ord[order]), common[order].astype(bool), x[order]
        spans = np.sort(np.linalg.norm(x[:, :-1], axis=1))[::-1]
        widest = spans[loud_genes - 1] if len(spans) >= loud_genes else 0.0  # no other gene's values lie further apart
        for drug in (d for drugs in teams.values() for d in drugs):
            n, cols = drug["n_train"], np.append(drug["cols"], width)
            product, differs = products[np.ix_(cols, cols[:n])], place.get_indexer(np.asarray(drug["changed"], np.int64))
            if len(differs):
                values = x[np.ix_(differs, cols)]
                product = product + (values * np.where(common[differs], -1.0, 1.0)[:, None]).T @ values[:, :n]
            means, product = product[-1], product[:-1]
            scale = np.abs(products[cols[:-1], cols[:-1]]).sum()
            # Centred on the mean of the train lines; `middle` holds the products of that mean itself with the lines.
            middle = means + product[:n].mean(axis=0)
            product = product - product.mean(axis=1, keepdims=True) - product[:n].mean(axis=0) + product[:n].mean()
            values, vectors = np.linalg.eigh((product[:n] + product[:n].T) / 2)
            values, vectors = np.clip(values[::-1], 0.0, None), vectors[:, ::-1]
            if values.sum() <= ROUNDING * scale:
                continue
            ratios = values / values.sum()
            kept = keep_until(ratios, variance)
            size = np.sqrt(values[:kept])
            weight = vectors[:, :kept] * np.divide(1.0, size, out=np.zeros(kept), where=size > 0)
            raw = product @ weight
            own = common.copy()
            own[differs] ^= True
            loud = x[np.ix_(np.flatnonzero(own), cols[:n])]
            load = np.vstack([np.zeros(kept), (loud - loud.mean(axis=1, keepdims=True)) @ weight])
            best = load[np.abs(load).argmax(axis=0), np.arange(kept)]
            others = np.divide(widest**2, values[:kept], out=np.ones(kept), where=values[:kept] > 0)
            sure = best**2 > np.minimum(np.maximum(1 - (load**2).sum(axis=0), 0), others) + 1e-9
            yield _frame(_EIGEN_SCHEMA, [{
                "drug": drug["drug"], "component": range(1, kept + 1), "eigenvalue": values[:kept], "ratio": ratios[:kept],
                "cumulative": np.cumsum(ratios)[:kept], "weight": list(weight.T), "raw": list(raw.T),
                "raw_mean": raw[:n].mean(axis=0), "raw_std": raw[:n].std(axis=0),
                "sign": np.where(sure, np.sign(best), np.nan), "offset": (middle - middle.mean()) @ weight}])
    return fn


def line_components(rows: DataFrame, members: DataFrame, columns: DataFrame, variance: float, loud: int = LOUD_GENES) -> DataFrame:
    """Eigenvalues, weights, signs and line scores of every drug, from products of its lines over its kept genes.

    The products over common genes are summed once. They are stored once too, with the gene rows on which
    drugs differ and the `loud` rows that vary most, and every team of drugs reads them from there: sent to the teams,
    they would be written once for each.
    """
    spark = rows.sparkSession
    drugs = columns.count()
    teams = max(1, min(drugs, max(parallelism(spark), math.ceil(drugs / DRUG_TEAM))))
    width = 1 + (columns.agg(F.max(F.array_max("cols"))).first()[0] or 0)
    # No more partial sums than keep them smaller than the gene rows themselves.
    sums = max(1, min(parallelism(spark), rows.count() // width))
    products = rows.where("common").coalesce(sums).mapInPandas(_line_products(width), _SHEET_SCHEMA).groupBy(F.col("ids")[0]).applyInPandas(
        lambda pdf: _add_sheets(pdf), _SHEET_SCHEMA)
    top = rows.mapInPandas(_spans(width), "row_ord long, span double").orderBy(F.desc("span"), "row_ord").limit(loud)
    needed = members.select(F.explode("changed").alias("row_ord")).union(top.select("row_ord")).distinct()
    genes = rows.join(F.broadcast(needed), "row_ord", "left_semi").mapInPandas(_gene_sheets(width), _SHEET_SCHEMA)
    sheets = written(products.unionByName(genes))
    changed = members.groupBy("drug").agg(F.flatten(F.collect_list("changed")).alias("changed"))
    team = F.pmod(F.xxhash64("drug"), F.lit(teams)).cast("int")
    theirs = columns.select("drug", "cols", "n_train").join(changed, "drug").groupBy(team.alias("team")).agg(
        F.collect_list(F.struct("drug", "cols", "n_train", "changed")).alias("drugs"))
    return sheets.coalesce(1).hint("shuffle_replicate_nl").crossJoin(theirs.repartitionById(teams, F.col("team"))).mapInPandas(
        _decompose(width, variance, loud), _EIGEN_SCHEMA).withColumn("sign", F.nanvl("sign", F.lit(None).cast("double")))


def _with_weights(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds each drug's components and their weights, in order."""
    listed = weights.groupBy("drug").agg(F.array_sort(F.collect_list(F.struct("component", "weight"))).alias("_w"))
    return members.join(listed, "drug").select(
        *members.columns, F.col("_w.component").alias("components"), F.col("_w.weight").alias("weights"))


def _block_loadings(rows: pd.DataFrame, members: pd.DataFrame) -> Iterator[tuple]:
    for m, at, mean, x in _centred(rows, members):
        yield m, at, mean, x[:, : m.n_train] @ np.vstack(m.weights).T


def _peaks(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """A block's largest loading of each component (the first gene row on a tie)."""
    rows, parts = rows.sort_values("row_ord", ignore_index=True), []
    for m, at, _, load in _block_loadings(rows, members):
        top = np.abs(load).argmax(axis=0)
        best = load[top, np.arange(load.shape[1])]
        parts.append({"drug": m.drug, "component": m.components, "size": np.abs(best), "row_ord": rows["row_ord"].to_numpy()[at[top]],
                      "loading": best})
    return _frame(_PEAK_SCHEMA, parts)


def _long_loadings(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for m, at, mean, load in _block_loadings(rows, members):
        k = load.shape[1]
        own = rows.iloc[np.repeat(at, k)]
        parts.append({"drug": m.drug, "row_ord": own["row_ord"].to_numpy(), "gene": own["gene"].to_numpy(), "mean": np.repeat(mean, k),
                      "component": np.tile(m.components, len(at)), "loading": load.ravel()})
    return _frame(_LOADING_SCHEMA, parts)


def drug_loadings(fit: DrugFit, components: int | None = None) -> DataFrame:
    """Oriented loadings of every kept gene on each drug's first `components` components (default: all)."""
    weights = fit.weights if components is None else fit.weights.where(F.col("component") <= components)
    return tile_apply(fit.rows, _with_weights(fit.members, weights), _long_loadings, _LOADING_SCHEMA)


def _sample_scores(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """A block's share of the scores of new samples; a NULL value makes its sample's scores NaN."""
    if rows.empty:
        return _frame(_SCORE_SCHEMA, [])
    pairs = np.column_stack([np.concatenate(rows[c].to_numpy()) for c in ("uploads", "places")])
    samples, column = np.unique(pairs, axis=0, return_inverse=True)
    values = np.zeros((len(rows), len(samples)))
    values[np.repeat(np.arange(len(rows)), rows["x"].map(len)), column.ravel()] = np.concatenate(rows["x"].to_numpy())
    parts = []
    for m, at, _, load in _block_loadings(rows, members):
        score, k = values[at].T @ load, load.shape[1]
        parts.append({"drug": m.drug, "component": np.tile(m.components, len(samples)), "upload_id": np.repeat(samples[:, 0], k),
                      "col_ord": np.repeat(samples[:, 1], k), "score": score.ravel()})
    return _frame(_SCORE_SCHEMA, parts)


def sample_scores(fit: DrugFit, values: DataFrame) -> DataFrame:
    """Sum of value times loading for each sample (upload_id, col_ord), drug and component.

    `values` holds gene, upload_id, col_ord and x. Every gene row of that name takes the value; genes
    that a sample lacks count as zero, and a sample without any gene of a drug has no row.
    """
    samples = values.select("upload_id", "col_ord").distinct().count()
    group = F.pmod(F.xxhash64("upload_id", "col_ord"), F.lit(max(1, math.ceil(samples / SAMPLE_GROUP))))
    packed = values.groupBy("gene", group.alias("samples")).agg(
        F.collect_list(F.struct("upload_id", "col_ord", "x")).alias("_v")).select(
        "gene", "samples", F.col("_v.upload_id").alias("uploads"), F.col("_v.col_ord").alias("places"), F.col("_v.x").alias("x"))
    groups = packed.select("samples").distinct()
    members = _with_weights(fit.members, fit.weights).crossJoin(groups)
    shares = tile_apply(fit.rows.join(packed, "gene"), members, _sample_scores, _SCORE_SCHEMA, "samples")
    # NaN comes back from pandas as NULL, which a sum would leave out.
    share = F.coalesce("score", F.lit(float("nan")))
    return shares.groupBy("drug", "component", "upload_id", "col_ord").agg(F.sum(share).alias("score"))


@dataclass
class DrugComponents:
    """What the components of every drug are computed from, and the components before their signs are set."""

    lines: DataFrame
    rows: DataFrame
    members: DataFrame
    eigen: DataFrame
    fit: DataFrame


def drug_components(spark: SparkSession, tables: str, drop: float, variance: float) -> DrugComponents:
    """Centred PCA of each drug's train lines over its kept genes.

    The training matrix is packed once into gene rows, so that drugs x genes x lines never becomes
    rows, and neither does drugs x genes. Genes that vary enough over all lines together are common; a
    drug's own choice is stored as its differences from them.
    """
    lines = reliable_checkpoint(_lines(split_labels(training_labels(spark, tables))).where(F.col("n_train") >= 2))
    rows, columns = gene_rows(tpm_cells(spark, tables), lines), drug_columns(lines)
    common = F.lit(True)
    if 0 < drop < 1:
        common = F.coalesce(F.col("spread") > F.lit(rows.agg(F.percentile_approx("spread", drop)).first()[0]), F.lit(False))
    rows = rows.withColumn("common", common).drop("spread")
    columns = written(columns)
    sizes, changed = changed_genes(rows, columns, drop)
    columns = written(columns.join(sizes, "drug"))
    changed = changed.join(F.broadcast(rows.select("row_ord", "block")), "row_ord").groupBy("drug", "block").agg(F.collect_list("row_ord").alias("changed"))
    members = written(columns.drop("n_genes").crossJoin(F.broadcast(rows.select("block").distinct())).join(changed, ["drug", "block"], "left").withColumn(
        "changed", F.coalesce("changed", F.array().cast("array<bigint>"))))
    # The scores of the train lines are their weights times the eigenvalue, so the weights are not stored.
    eigen = reliable_checkpoint(line_components(rows, members, columns, variance).withColumn("_n", F.size("weight")).drop("weight")).withColumn(
        "weight", F.transform(F.slice("raw", 1, F.col("_n")), lambda score: F.coalesce(F.try_divide(score, "eigenvalue"), F.lit(0.0)))).drop("_n")
    sizes = columns.select("drug", F.col("n_train").cast("bigint").alias("n_train"), "n_genes")
    fit = eigen.join(sizes, "drug").select(
        "drug", "component", (F.col("eigenvalue") / (F.col("n_train") - 1)).alias("variance"), "ratio", "cumulative", "n_train", "n_genes")
    return DrugComponents(lines, rows, members, eigen, fit)


def with_signs(c: DrugComponents, eigen: DataFrame) -> DataFrame:
    """The components in `eigen` with signs that make the largest loading positive.

    Most signs are known from the genes that vary most. For the others, each block of genes offers its
    largest loading, so loadings are not stored.
    """
    open_ = eigen.where(F.col("sign").isNull())
    if open_.isEmpty():
        return eigen
    peaks = tile_apply(c.rows, _with_weights(c.members, open_), _peaks, _PEAK_SCHEMA)
    first = F.min(F.struct((-F.col("size")).alias("m"), "row_ord", "loading"))
    found = reliable_checkpoint(peaks.groupBy("drug", "component").agg(first.alias("_b")).select(
        "drug", "component", F.when(F.col("_b.loading") < 0, F.lit(-1.0)).otherwise(F.lit(1.0)).alias("_sign")))
    return eigen.join(found, ["drug", "component"], "left").withColumn("sign", F.coalesce("sign", "_sign")).drop("_sign")


def _signed_weights(oriented: DataFrame) -> DataFrame:
    return oriented.select("drug", "component", F.transform("weight", lambda w: w * F.col("sign")).alias("weight"))


def _line_scores(components: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """Standardised scores of a drug's lines, from its raw scores by component."""
    if components.empty or lines.empty:
        return _frame(_LINE_SCORE_SCHEMA, [])
    components, lines = components.sort_values("component"), lines.sort_values("idx")
    mean, std, sign = (components[c].to_numpy()[:, None] for c in ("raw_mean", "raw_std", "sign"))
    z = sign * (np.vstack(components["raw"].to_numpy()) - mean) / np.where(std > 0, std, 1.0)
    return pd.DataFrame({**{c: lines[c].to_numpy() for c in ("drug", "cell_line", "side", "label")}, "z": list(z.T)})


def fit_drug_pca(spark: SparkSession, tables: str, drop: float = DEFAULT_DROP, variance: float = DEFAULT_VARIANCE) -> DrugFit:
    """Every drug's components with their signs set, and the standardised scores of its labelled lines."""
    c = drug_components(spark, tables, drop, variance)
    oriented = with_signs(c, c.eigen)
    stats = reliable_checkpoint(oriented.select(
        "drug", "component", (F.col("raw_mean") * F.col("sign")).alias("raw_mean"), "raw_std", (F.col("offset") * F.col("sign")).alias("offset")))
    raw = oriented.select("drug", "component", "sign", "raw", "raw_mean", "raw_std")
    lines = c.lines.select(F.col("drug").alias("drug"), "idx", "cell_line", "side", "label")
    scores = spread(raw, "drug").groupBy("drug").cogroup(spread(lines, "drug").groupBy("drug")).applyInPandas(_line_scores, _LINE_SCORE_SCHEMA)
    return DrugFit(lines=c.lines, fit=c.fit, line_scores=reliable_checkpoint(scores), score_stats=stats,
                   rows=c.rows, members=c.members, weights=_signed_weights(oriented))


def drug_pca_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound, the kept principal components of its train lines (up to 90% of variance)."""
    return drug_components(spark, tables, DEFAULT_DROP, DEFAULT_VARIANCE).fit


def top_loading_genes(fit: DrugFit | DrugComponents, weights: DataFrame, k: int = 20) -> DataFrame:
    """Per drug, the k genes with the largest signed loading on its first component."""
    def largest(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        rows, parts = rows.sort_values(["gene", "row_ord"], ignore_index=True), []
        for m, at, mean, load in _block_loadings(rows, members):
            top = np.argsort(-load[:, 0], kind="stable")[:k]
            own = rows.iloc[at[top]]
            parts.append({"drug": m.drug, "row_ord": own["row_ord"].to_numpy(), "gene": own["gene"].to_numpy(), "mean": mean[top],
                          "component": 1, "loading": load[top, 0]})
        return _frame(_LOADING_SCHEMA, parts)

    order = Window.partitionBy("drug").orderBy(F.desc("loading"), "gene", "row_ord")
    found = tile_apply(fit.rows, _with_weights(fit.members, weights.where(F.col("component") == 1)), largest, _LOADING_SCHEMA)
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k) \
        .select("drug", "rank", "row_ord", "gene", "loading")


def drug_top_loading_genes(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per compound, the k genes with the largest signed loading on its first component."""
    c = drug_components(spark, tables, DEFAULT_DROP, DEFAULT_VARIANCE)
    first = c.eigen.where(F.col("component") == 1)
    return top_loading_genes(c, _signed_weights(with_signs(c, first)), k)


def drug_training_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound, standardised component scores of its labelled cell lines (both sides)."""
    return fit_drug_pca(spark, tables).scores.select("drug", "cell_line", "side", "label", "component", "z")
