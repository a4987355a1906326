"""Whitening of embeddings with distributed block matrices.

Entries are put on a grid of whole numbers, so that sums and centring are exact. The centred
rows become a block matrix; its transpose times itself is the scatter matrix, whose size is that
of one embedding squared and whose eigenvectors are found locally. A second block product
projects all rows.

Every distinct vector counts once in the fit, however often it is repeated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import materialised
from churnwise.sources.tables import read_table

#: Steps of the grid per unit, and the whole number that zero becomes.
GRID_STEPS, GRID_ZERO = 64, 1_000_000
COMPONENTS = 16
#: Rows of a block. Columns are not divided: a block is as wide as an embedding.
BLOCK_ROWS = 1_024
#: Directions with less than this share of the largest variance hold rounding errors only.
_FLAT = 1e-10


class Whitening(NamedTuple):
    """Unit directions as columns, their variances, and the variance over all directions."""

    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def on_grid(embedding: Column | str) -> Column:
    """Each entry, as a double, rounded down to the grid."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ZERO)


def numbered(vectors: DataFrame) -> DataFrame:
    """Write ``vectors`` and number their rows from 0 without a gap, in column ``row``."""
    within = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    written = materialised(vectors.withColumns({"part": F.spark_partition_id(), "row": within}), "distinct-vectors")
    sizes = sorted(written.groupBy("part").count().collect())  # one row per task of that write
    first = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = vectors.sparkSession.createDataFrame([(p, f) for (p, _), f in zip(sizes, first)], "part int, first long")
    return written.join(F.broadcast(starts), "part").withColumn("row", F.col("row") + F.col("first")).drop("part", "first")


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The vectors ``values`` at their places ``row`` as a matrix of blocks, kept for later products."""
    dense = rows.select("row", array_to_vector("values").alias("values"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(dense, "values")).toBlockMatrix(BLOCK_ROWS, width)
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)  # Spark drops it with the last reference


def product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, the dimension that they share divided among so many tasks."""
    # The Python method has no argument for the splits; one task would get all blocks.
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``, as large as one row squared."""
    splits = min(matrix.numRowBlocks, tasks)
    return product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()


def fit_whitening(covariance: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The directions of most variance, largest first, flat ones left out."""
    variances, directions = np.linalg.eigh(covariance)
    keep = [k for k in range(len(variances))[::-1][:components] if variances[k] > _FLAT * variances[-1]]
    return Whitening(directions[:, keep], variances[keep], float(np.trace(covariance)))


def whitened_vectors(
    vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    ``n`` is the number of distinct vectors fitted on, ``deviation`` the squared distance of the
    row from their sum, scaled by ``n`` (null beyond 64 bits), ``whitened`` its coordinate,
    ``explained`` the component's share of all variance and ``identity_error`` how far the
    covariance of the coordinates is from the identity at most.

    Rows whose vector is null, empty or holds null or non-finite numbers are left out, as are
    components without variance; fewer than two distinct vectors give an empty result. Vectors
    shorter than the longest are projected as if zeros followed. Repeated rows all stay.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{embedding}`").alias("embedding")).where(
        (F.size("embedding") > 0) & F.forall("embedding", finite))
    rows = usable.select("id", on_grid("embedding").alias("x"))
    distinct = numbered(rows.select("x").distinct())
    sums = distinct.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(
        F.sum(F.col("entry") - GRID_ZERO).alias("sum"), F.count("*").alias("rows")).orderBy("at").collect()
    n = sums[0]["rows"] if sums else 0
    empty = rows.select(
        "id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
        *(F.lit(0.0).alias(name) for name in ("whitened", "explained", "identity_error"))).withColumnRenamed("id", id).limit(0)
    if n < 2:
        return empty
    # n times each row's difference from the mean, which is a whole number.
    apart = F.transform(
        F.sequence(F.lit(0), F.lit(len(sums) - 1)),
        lambda k: (F.coalesce(F.get("x", k), F.lit(GRID_ZERO)) - GRID_ZERO) * n - F.element_at(F.lit([row["sum"] for row in sums]), k + 1))
    squares = F.aggregate("apart", F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    centred = distinct.withColumn("apart", apart).select(
        "row", "x", squares.alias("deviation"), F.transform("apart", lambda a: a / n).alias("values"))
    centred = materialised(centred, "centred-vectors")
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    matrix = block_matrix(centred, len(sums))
    fitted = fit_whitening(scatter(matrix, tasks) / n, components)
    found = len(fitted.variances)
    if not found:
        return empty
    weights = fitted.directions / np.sqrt(fitted.variances)
    local = Matrices.dense(*weights.shape, weights.ravel(order="F"))
    block = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), len(sums), found)
    projected = callMLlibFunc("getIndexedRows", product(matrix, block, 1).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = MLUtils.convertVectorColumnsToML(projected.toDF("row", "values"), "values")
    projected = materialised(projected.select("row", vector_to_array("values").alias("values")), "whitened-vectors")
    error = float(np.abs(scatter(block_matrix(projected, found), tasks) / n - np.eye(found)).max())
    shares = F.lit((fitted.variances / fitted.total_variance).tolist())
    coordinates = centred.select("row", "x", "deviation").join(projected, "row").select("x", "deviation", "values")
    # A vector that many rows repeat is divided between tasks by the skewed-join handling.
    return rows.join(coordinates, "x").select("id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("id").alias(id), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened coordinates of all ``embeddings`` whose numbers are finite."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
