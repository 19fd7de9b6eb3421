"""PCA whitening of embeddings with distributed block matrices.

Vectors are turned into whole numbers first, so that means and distances from them are
exact. Every different vector counts once in the statistics, however often it is repeated.
The centred vectors form a block matrix; its product with its own transpose gives the
scatter matrix, whose size depends on the width of the embeddings only. That is
decomposed in one place, and a second block product projects all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.llm.scratch import Scratch
from pharmaspark.sources.tables import table

#: Steps between whole numbers: entry c becomes floor(SCALE * c).
SCALE = 256
COMPONENTS = 4
#: Rows of a block, and how many blocks a task multiplies for the scatter matrix.
BLOCK = 1024
TASK_BLOCKS = 64
#: Variance below this share of the total is rounding, and its direction cannot be whitened.
NO_VARIANCE = 1e-12

SCHEMA = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """`rows` with array column x of whole numbers, without vectors that are null or hold null, NaN or infinite entries."""
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.withColumn("x", entries).where(F.col("x").isNotNull() & (F.size("x") > 0) & finite).withColumn(
        "x", F.transform("x", lambda c: F.floor(c * SCALE).cast("long")))


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of each dimension over the vectors of a task."""
    total, n = 0, 0
    for batch in batches:
        if batch.num_rows:
            total = total + batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
            n += batch.num_rows
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], names=["dimension", "total", "n"])


def in_blocks(rows: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, int]:
    """`rows`, written, with the block (numbered from 0) and the row inside it that each belongs to; and how many blocks there are."""
    rows = scratch.save(name, rows.withColumn("place", F.monotonically_increasing_id()))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    first, firsts = 0, []
    for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect():  # one short row for each written partition
        firsts.append((r.part, first))
        first += -(-r.n // BLOCK)
    firsts = F.broadcast(rows.sparkSession.createDataFrame(firsts, "part long, first long"))
    return rows.withColumns({"part": part, "within": within}).join(firsts, "part").withColumns({
        "block": F.col("first") + F.expr(f"within div {BLOCK}"), "line": (F.col("within") % BLOCK).cast("int")}).drop("part", "first", "within", "place"), first


def block_matrix(rows: DataFrame, mean: np.ndarray, columns: int = 1) -> BlockMatrix:
    """The vectors less their mean, in blocks that are dealt row by row over a grid with so many columns."""
    width = len(mean)

    def pack(group: pa.Table) -> pa.Table:
        values = np.zeros((BLOCK, width))
        x = group.column("x").combine_chunks().flatten().to_numpy()
        values[group.column("line").to_numpy()] = x.reshape(-1, width) - mean
        return pa.table({"block": group.column("block").slice(0, 1), "values": [values.tobytes("F")]})

    packed = rows.select("block", "line", "x").groupBy("block").applyInArrow(pack, "block long, values binary")
    blocks = packed.rdd.map(lambda r: (divmod(r.block, columns), DenseMatrix(BLOCK, width, np.frombuffer(r["values"]))))
    # The products below read the blocks several times.
    return BlockMatrix(blocks, BLOCK, width).persist(StorageLevel.MEMORY_AND_DISK)


def scatter_matrix(x: BlockMatrix, blocks: int) -> np.ndarray:
    """The sum of the outer products of the rows of `x`."""
    # Only the Scala method takes the number of tasks that share the rows; by default one task multiplies them all.
    product = x.transpose()._java_matrix_wrapper.call("multiply", x._java_matrix_wrapper._java_model, -(-blocks // TASK_BLOCKS))
    s = BlockMatrix(product, x.colsPerBlock, x.colsPerBlock).toLocalMatrix().toArray()
    return (s + s.T) / 2


def project(x: BlockMatrix, columns: int, weights: np.ndarray) -> DataFrame:
    """(block, line, w): each row of `x`, a grid with so many columns of blocks, times the weights."""
    width, used = weights.shape
    diagonal = SparkSession.active().sparkContext.parallelize(range(columns)).map(lambda g: ((g, g), DenseMatrix(width, used, weights.ravel("F"))))
    product = x.multiply(BlockMatrix(diagonal, width, used))
    return product.blocks.flatMap(lambda b: (
        (b[0][0] * columns + b[0][1], line, w) for line, w in enumerate(b[1].toArray().tolist()))).toDF("block long, line int, w array<double>")


def whiten(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project each vector on the leading principal components, scaled to variance 1 and no correlation.

    Returns one row per input row and component: the id, component (from 1, by falling variance), n
    (different vectors), deviation (exact: the sum of (n x - S)^2 over the dimensions, S being their
    sums), whitened, explained (share of the total variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity). Rows whose vector is null, empty or
    holds null or non-finite entries are left out, and so are vectors of another length than most
    (the longer one on a tie). Directions without variance are no components: equal vectors alone
    give no rows. Ids may repeat or be null; other columns are ignored.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "whitening")
    given = whole_vectors(rows.select(F.col(id).alias("key"), F.col(vector).alias("v")), "v").select("key", "x")
    given = scratch.save("given", given)
    result = f"{id} {given.schema['key'].dataType.simpleString()}, {SCHEMA}"
    width = given.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], result)
    every, blocks = in_blocks(given.where(F.size("x") == width.width), scratch, "rows")
    # One row of each different vector stands for all of its copies.
    fit = scratch.save("different", every.groupBy("x").agg(F.min(F.struct("block", "line")).alias("at")))
    sums = fit.select("x").mapInArrow(_sums, "dimension long, total long, n long").groupBy("dimension").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
    n, total = int(sums[0].n), [int(r.total) for r in sums]
    mean = np.array([t / n for t in total])

    numbers, fit_blocks = in_blocks(fit.select("x"), scratch, "fit")
    covariance = scatter_matrix(block_matrix(numbers, mean), fit_blocks) / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    used = min(components, int((variances > NO_VARIANCE * max(variances.sum(), 1e-300)).sum()))
    if not used:
        return spark.createDataFrame([], result)
    # On a square grid, the product is spread over as many tasks as there are partitions.
    side = math.isqrt(blocks - 1) + 1
    values = scratch.save("values", project(block_matrix(every, mean, side), side, directions[:, :used] / np.sqrt(variances[:used])))

    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    spread = values.join(fit.select("at.*"), ["block", "line"]).agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    error = float(max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs)))

    # (n x - S)^2 summed over the dimensions is n^2 x.x - 2 n x.S + S.S.
    exact = lambda v: F.lit(v).cast("decimal(38,0)")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0).cast("long"), lambda s, p: s + p).cast("decimal(20,0)")
    sums_array = F.array(*[F.lit(t).cast("long") for t in total])
    deviation = exact(sum(t * t for t in total)) + (exact(n * n) * dot("x", "x")).cast("decimal(38,0)") - (exact(2 * n) * dot("x", sums_array)).cast("decimal(38,0)")
    share = F.array(*[F.lit(float(v / variances.sum())) for v in variances[:used]])
    return every.select("block", "line", "key", deviation.cast("decimal(38,0)").alias("deviation")).join(values, ["block", "line"]).select(
        "key", "deviation", F.posexplode("w").alias("place", "whitened")).select(
        F.col("key").alias(id), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the four leading whitened components."""
    return whiten(table(spark, tables, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
