"""Randomised singular value decomposition of a distributed matrix.

The matrix is a table of square tiles. A narrow random matrix is multiplied by it, made
orthonormal, and multiplied by its transpose; the result holds the leading singular
values and vectors, which further rounds refine. The narrow matrices are tables of row
blocks, and every sum or QR decomposition over blocks runs as a tree of small groups, so
no task and no single machine ever holds a row or column of the whole matrix. Only the list
of singular values is read by the calling program.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspark.session import spread, written

#: Rows and columns of a tile, blocks that a task combines, and columns of the narrow matrices.
TILE = 512
FAN = 16
WIDTH = 1024
#: Directions with less than this part of the largest singular value count as zero.
NOTHING = 1e-10
#: Singular values have settled when a round changes none of them by more than this part.
SETTLED = 1e-12
#: Rounds after which a matrix twice as wide is tried: it settles sooner where singular values lie close together.
ROUNDS = 8

BLOCKS = "block int, part int, data binary"


def _blocks(rows: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    block, part, data = zip(*rows)
    return pa.table({"block": pa.array(block, pa.int32()), "part": pa.array(part, pa.int32()),
                     "data": pa.array([np.ascontiguousarray(d).tobytes() for d in data], pa.binary())})


def _matrix(data: pa.Scalar, rows: int = TILE) -> np.ndarray:
    return np.frombuffer(data.as_buffer()).reshape(rows, -1)


def tiles(cells: DataFrame) -> DataFrame:
    """Tiles of the cells (i, j, value) of a matrix, numbered by rows (`i`) and columns (`j`) from 0; absent cells are 0."""
    def pack(cells: pa.Table) -> pa.Table:
        tile = np.zeros((TILE, TILE))
        i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
        tile[i % TILE, j % TILE] = cells["value"].to_numpy()
        return _blocks([(i[0] // TILE, j[0] // TILE, tile)])

    keyed = cells.select(F.col("i").cast("long"), F.col("j").cast("long"), "value", F.expr(f"i div {TILE}").alias("_i"), F.expr(f"j div {TILE}").alias("_j"))
    return spread(keyed, "_i", "_j").groupBy("_i", "_j").applyInArrow(lambda t: pack(t.drop(["_i", "_j"])), BLOCKS)


def _tree(blocks: DataFrame, parts: int, fold: Callable[[list[np.ndarray]], np.ndarray], rows: int) -> DataFrame:
    """Fold the parts of each block into one, a few at a time."""
    def some(group: pa.Table) -> pa.Table:
        return _blocks([(group["block"][0].as_py(), group["part"][0].as_py(), fold([_matrix(d, rows) for d in group["data"]]))])

    while parts > 1:
        blocks = blocks.withColumn("part", F.expr(f"int(part div {FAN})")).groupBy("block", "part").applyInArrow(some, BLOCKS)
        parts = -(-parts // FAN)
    return blocks


def _times(matrix: DataFrame, narrow: DataFrame, parts: int, transposed: bool) -> DataFrame:
    """The matrix (or its transpose) times a narrow matrix; `parts` is the number of blocks of the latter."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part, tile, other in zip(*(batch.column(c) for c in ("block", "part", "data", "other"))):
                tile = _matrix(tile)
                yield from _blocks([(block.as_py(), part.as_py(), (tile.T if transposed else tile) @ _matrix(other))]).to_batches()

    if transposed:
        matrix = matrix.select(F.col("part").alias("block"), F.col("block").alias("part"), "data")
    other = narrow.select(F.col("block").alias("part"), F.col("data").alias("other"))
    return _tree(matrix.join(other, "part").mapInArrow(products, BLOCKS), parts, sum, TILE)


def _factor(narrow: DataFrame, parts: int, width: int) -> DataFrame:
    """One row (right, values): the right singular vectors and the singular values of a narrow matrix, by a tree of QR steps."""
    triangle = lambda ms: np.linalg.qr(np.vstack([*ms, np.zeros((width, width))]), "r")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block"), batch.column("data")):
                yield from _blocks([(0, block.as_py(), triangle([_matrix(data)]))]).to_batches()

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                _, values, right = np.linalg.svd(_matrix(data, width))
                yield pa.RecordBatch.from_arrays([pa.array([right.T.tobytes()]), pa.array([values])], names=["right", "values"])

    return _tree(narrow.mapInArrow(local, BLOCKS), parts, triangle, width).mapInArrow(last, "right binary, values array<double>")


def _turned(narrow: DataFrame, factor: DataFrame, width: int, unit: bool) -> DataFrame:
    """A narrow matrix times the right singular vectors of `factor`, divided by the singular values if `unit` is set (0 where there is nothing)."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, right, values in zip(*(batch.column(c) for c in ("block", "data", "right", "values"))):
                values = np.array(values.as_py())
                length = np.where(values > NOTHING * values[0], values, np.inf) if unit else 1.0
                yield from _blocks([(block.as_py(), 0, _matrix(data) @ (_matrix(right, width) / length))]).to_batches()

    # The factor is one row, whose size depends on the width only.
    return narrow.crossJoin(F.broadcast(factor)).mapInArrow(turn, BLOCKS)


def _orthonormal(narrow: DataFrame, parts: int, width: int) -> DataFrame:
    """Orthonormal columns that span those of a narrow matrix. The second pass removes what rounding left of the first."""
    for _ in range(2):
        narrow = written(_turned(narrow, _factor(narrow, parts, width), width, True))
    return narrow


@dataclass
class Decomposition:
    """The leading singular values, and the scaled right vectors (scores of the columns) and left vectors (loadings of the rows) as blocks."""

    values: np.ndarray
    scores: DataFrame
    loadings: DataFrame


def vectors(blocks: DataFrame, count: int) -> DataFrame:
    """(position, v): the first `count` entries of each row of a narrow matrix."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block"), batch.column("data")):
                first = _matrix(data)[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(TILE) + block.as_py() * TILE), pa.array(list(first), pa.list_(pa.float64()))], names=["position", "v"])

    return blocks.mapInArrow(rows, "position long, v array<double>")


def decompose(cells: DataFrame, rows: int, columns: int, needed: Callable[[np.ndarray], int | None]) -> Decomposition:
    """Leading singular values and vectors of the matrix with cells (i, j, value).

    `needed` gets the singular values found so far, largest first, and returns how many of them
    are asked for, or None if there are too few; then wider matrices are used. The result is
    exact up to rounding where the matrix is no wider than WIDTH in its shorter direction.
    Else rounds go on, with wider matrices if need be, until the values asked for have settled.
    """
    spark = cells.sparkSession
    matrix = written(tiles(cells))
    parts, other_parts, width = -(-rows // TILE), -(-columns // TILE), min(WIDTH, rows, columns)
    while True:
        narrow, before = _random(spark, other_parts, width), None
        for _ in range(ROUNDS):
            left = _orthonormal(written(_times(matrix, narrow, other_parts, False)), parts, width)
            right = written(_times(matrix, left, parts, True))
            factor = written(_factor(right, other_parts, width))
            values = np.array(factor.select("values").first()[0])
            count, whole = needed(values), width == min(rows, columns)
            settled = count is not None and before is not None and np.all(np.abs(values - before)[:count] <= SETTLED * values[:count])
            if whole or settled:
                # `left` times the directions of `right` gives the loadings of the rows.
                return Decomposition(values, _turned(right, factor, width, False), _turned(left, factor, width, False))
            if count is None:
                break
            narrow, before = _turned(right, factor, width, True), values
        width = min(2 * width, rows, columns)


def _random(spark: SparkSession, parts: int, width: int) -> DataFrame:
    """A narrow matrix of random numbers, made where it is used; the same at every run."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("id"):
                yield from _blocks([(block.as_py(), 0, np.random.default_rng(block.as_py()).normal(size=(TILE, width)))]).to_batches()

    return spark.range(parts).mapInArrow(draw, BLOCKS)
