"""Whitening of embeddings with distributed block matrices.

Components are read as integers on a fine grid, so that sums over any number of rows are exact.
The centred rows are indexed into the blocks of a distributed matrix; that matrix times its own
transpose gives the scatter, whose eigenvectors are found locally (it has only as many rows as a
vector has components), and a second product projects every row on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

COMPONENTS = 8
STEPS = 1024          # steps of the grid in a unit
ORIGIN = 100_000      # the step at zero
LARGEST = 2.0 ** 32   # components beyond it count as not finite
BLOCK = 1024          # rows, and columns, of a matrix block

OUTPUT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def grid_steps(embedding: Column) -> Column:
    """The components of a vector as whole steps."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` written once, with a gapless ``_index`` from 0 and no sort."""
    rows = materialize(df.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = sorted(rows.groupBy(part.alias("_part")).count().collect())
    before = np.cumsum([0, *(c for _, c in counts)]).tolist()
    starts = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "_part long, _before long")
    # One row per partition of the written table.
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("_index", F.col("_before") + F.col("_at") - F.shiftleft("_part", 33)).drop("_part", "_before", "_at"))


def deviation(steps: Column, sums: list[int], n: int) -> Column:
    """Exact sum over the components of (n * steps - sum) ** 2; null if it does not fit a long."""
    near = [s // n for s in sums]
    rest = [s - n * m for s, m in zip(sums, near)]
    off = F.zip_with(steps, F.lit(near), lambda x, m: x - m)
    zero = F.lit(0).cast("long")
    squares = F.aggregate(off, zero, lambda a, y: a + y * y).cast("decimal(38,0)")
    mixed = F.aggregate(F.zip_with(off, F.lit(rest), lambda y, r: y * r), zero, lambda a, y: a + y).cast("decimal(38,0)")

    def whole(x: int) -> Column:
        return F.lit(str(x)).cast("decimal(38,0)")

    return (squares * whole(n * n) - mixed * whole(2 * n) + whole(sum(r * r for r in rest))).try_cast("long")


def scatter_matrix(rows: BlockMatrix) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``.

    The product has few blocks, so the rows between are split into as many tasks as they have
    blocks; each adds up its own part of the product.
    """
    left = rows.transpose()
    product = left._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, int(rows.numRowBlocks))
    return BlockMatrix(product, left.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def local_blocks(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix as a distributed one whose row blocks match those of the data's columns."""
    parts = [((i // BLOCK, 0), DenseMatrix(len(part), part.shape[1], part.ravel(order="F")))
             for i in range(0, len(matrix), BLOCK) for part in [matrix[i:i + BLOCK]]]
    return BlockMatrix(spark.sparkContext.parallelize(parts, len(parts)), BLOCK, BLOCK, *matrix.shape)


def block_rows(block: tuple) -> Iterator[tuple[int, list[float]]]:
    """Index and values of each row of a block."""
    (at, _), matrix = block
    for i, row in enumerate(matrix.toArray().tolist()):
        yield at * BLOCK + i, row


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (``vec_id, embedding``) on their first principal components, at unit variance.

    One row per vector and component, largest variance first: ``vec_id, component`` (from 1), ``n``
    (vectors), ``deviation`` (exact squared distance from the mean, in steps, times n squared; null
    if it does not fit), ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of all ``whitened`` values is from the identity).

    Vectors that are null or empty, or hold null or non-finite components or ones beyond
    ``LARGEST``, take no part; nor do those of another length than most (ties: the longer). Repeated
    rows count as often as they occur. Components without variance are left out, so a table of
    equal vectors, or without any, gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    usable = vectors.select("vec_id", "embedding").filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    empty = spark.createDataFrame([], OUTPUT).select(F.lit(None).cast(vectors.schema["vec_id"].dataType).alias("vec_id"), "*")
    most = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return empty
    width, n = most
    rows = number_rows(usable.filter(F.size("embedding") == width).select("vec_id", grid_steps(F.col("embedding")).alias("steps")))
    sums = [r[1] for r in sorted(rows.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())]

    centred = array_to_vector(F.zip_with("steps", F.lit([s / n for s in sums]), lambda x, mean: x - mean))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("_index", centred.alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, n, width).toBlockMatrix(BLOCK, BLOCK)
    covariance = scatter_matrix(blocks) / n
    variances, directions = np.linalg.eigh(covariance)
    real = np.flatnonzero(variances > variances[-1] * width * np.finfo(float).eps)[::-1][:components]
    if variances[-1] <= 0 or not len(real):
        return empty
    shares = (variances[real] / np.trace(covariance)).tolist()
    projected = blocks.multiply(local_blocks(spark, directions[:, real] / np.sqrt(variances[real])))
    whitened = materialize(spark.createDataFrame(projected.blocks.flatMap(block_rows), "_index long, values array<double>",
                                                 verifySchema=False))

    pairs = [F.abs(F.covar_pop(F.col("values")[i], F.col("values")[j]) - float(i == j)) for i in range(len(real)) for j in range(i + 1)]
    error = max(whitened.agg(*pairs).first())
    return (rows.select("vec_id", "_index", deviation(F.col("steps"), sums, n).alias("deviation")).join(whitened, "_index")
            .select("vec_id", "deviation", F.posexplode("values").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(shares)[F.col("_at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of a data folder on their first eight components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
