"""Whitening of embeddings: projections on the principal components, scaled to
unit variance.

The centred rows form a distributed block matrix.  Its product with its own
transpose is the scatter matrix, as wide and high as a vector is long, whose
eigenvectors are found on the driver.  A second product with the whitening
matrix projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import finite, saved
from riskframe.sources.tables import read_table

COMPONENTS = 8
BLOCK_BYTES = 8 << 20  # of a block of rows
ROUNDING = 1e-12  # of the largest eigenvalue: what is below has no variance


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` learned, and the projected rows."""

    rows: DataFrame  # the input's columns, component, whitened, explained
    count: int  # rows that took part
    sums: list  # of each dimension, exact for whole numbers
    identity_error: float  # of the covariance of the projections, at most


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, a table read from files, with ``index`` from 0 on.

    The place of a row in its file and the length of the files before give
    it, so nothing is shuffled and a task that runs again finds the same.
    Rows that a filter left out leave gaps."""
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_n"))
    offsets = saved(files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")), "whitening-files")
    return placed.join(offsets, "_file").withColumn("index", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transposed matrix times matrix.  Every block of rows is multiplied in a
    group of its own; without this argument, which the Python method lacks,
    one task would get all blocks."""
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, matrix.numRowBlocks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def local_blocks(spark: SparkSession, values: np.ndarray, rows_per_block: int) -> BlockMatrix:
    """A matrix of the driver as one column of blocks."""
    parts = [values[k : k + rows_per_block] for k in range(0, len(values), rows_per_block)]
    blocks = [((i, 0), Matrices.dense(*x.shape, x.ravel(order="F"))) for i, x in enumerate(parts)]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), rows_per_block, values.shape[1], *values.shape)


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Project every vector on the leading components of all of them.

    Each row comes back once per component, numbered from 1 by falling
    variance, with ``whitened`` and ``explained``, the component's part of the
    whole variance.  Means, covariance (divisor: number of rows) and
    components come from all rows; repeated rows count each time.  Components
    without variance are left out, so equal vectors or a single one give no
    rows, as does an empty table.

    A row takes no part if its vector is null, holds a null or a value that is
    not finite, or is not as long as most (of equally frequent lengths, the
    larger).  Earlier columns with the names of new ones are replaced.
    """
    spark = rows.sparkSession
    new = {"component": "int", "whitened": "double", "explained": "double"}
    kept = rows.select(F.struct(*[c for c in rows.columns if c not in new]).alias("row"), F.col(vector).alias("x"))
    good = saved(kept.where(finite(F.col("x")) & (F.size("x") > 0)), "whitening-rows")
    nothing = good.limit(0).select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()])
    lengths = good.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head()
    if lengths is None:
        return Whitening(nothing, 0, [], 0.0)
    width, n = lengths
    good = good.where(F.size("x") == width)
    totals = good.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("total")).orderBy("at").collect()
    sums = [r.total for r in totals]  # as many as a vector has entries
    mean = F.lit([float(s) / n for s in sums])

    rows_of = numbered(good)
    centred = F.zip_with("x", mean, lambda x, m: x.cast("double") - m)
    vectors = rows_of.select("index", array_to_vector(centred).alias("vector"))
    size = rows_of.agg(F.max("index")).head()[0] + 1
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), size, width)
    blocks = matrix.toBlockMatrix(max(1, BLOCK_BYTES // (8 * width)), width)

    variance, axes = np.linalg.eigh(scatter(blocks) / n)
    order = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > ROUNDING * variance[-1]]
    if not order:
        return Whitening(nothing, n, sums, 0.0)
    projected = blocks.multiply(local_blocks(spark, axes[:, order] / np.sqrt(variance[order]), width))
    error = float(np.abs(scatter(projected) / n - np.eye(len(order))).max())

    pieces = projected.blocks.flatMap(lambda b: ((b[0][0], i, x.tolist()) for i, x in enumerate(b[1].toArray())))
    found = spark.createDataFrame(pieces, "block long, row long, values array<double>")
    found = found.select((F.col("block") * projected.rowsPerBlock + F.col("row")).alias("index"), "values")
    shares = F.lit([float(variance[i] / variance.sum()) for i in order])
    every = rows_of.join(found, "index").select("row", F.posexplode("values").alias("at", "whitened"))
    every = every.select("row.*", (F.col("at") + 1).alias("component"), "whitened", F.element_at(shares, F.col("at") + 1).alias("explained"))
    return Whitening(every, n, sums, error)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, with its exact
    squared distance from the mean in whole units."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    usable = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    result = whiten(usable.select("vec_id", whole.alias("x")), "x")
    # n * x - sum, squared and added up; null where that is beyond a long.
    total = F.lit([int(s) for s in result.sums]).cast("array<long>")
    away = F.zip_with("x", total, lambda x, s: x * F.lit(result.count) - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda done, d: F.try_add(done, F.try_multiply(d, d)))
    return result.rows.select(
        "vec_id", "component", F.lit(result.count).cast("long").alias("n"), deviation.alias("deviation"),
        "whitened", "explained", F.lit(result.identity_error).alias("identity_error"),
    )
