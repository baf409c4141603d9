"""Compute the top singular vectors of a sparse matrix using joins and aggregations.

A matrix is a materialized table with one ``weight`` per (row key, column key) pair. Neither its
rows nor its columns need to fit on one machine.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.vectors import matvec, vector_sum_sql
from trendspark.operators.banded import BandedMatrix
from trendspark.operators.grouping import aggregate
from trendspark.operators.skew import lookup_join
from trendspark.scratch import Scratch


def top_singular_vectors(
    matrix: DataFrame,
    row_key: str,
    column_key: str,
    dimensions: int,
    num_iterations: int,
    spare: int = 0,
) -> DataFrame:
    """Return the top left singular vectors as a materialized table with one ``vector`` per row key.

    Components are ordered by descending singular value. The singular vectors are orthonormal, or
    zero beyond the matrix's rank. They are computed by subspace iteration with deterministic
    initialization; oversampling by ``spare`` extra dimensions speeds up convergence.
    """
    scratch = Scratch()
    vector_size = dimensions + spare
    matrix = matrix.select(row_key, column_key, "weight").toDF(
        "row", "column", "weight"
    )
    signs_sql = ", ".join(
        f"IF(xxhash64(column, {index}) < 0, -1D, 1D)" for index in range(vector_size)
    )
    initialized_df = matrix.withColumn("vector", F.expr(f"array({signs_sql})"))
    row_vectors = aggregate(
        initialized_df, ["row"], vector=vector_sum_sql(vector_size, "weight")
    )

    # Iterations chained into one query reuse a single shuffle of the matrix.
    banded = BandedMatrix.of(matrix.dropna(subset=["row", "column"]), scratch)
    for _ in range(num_iterations):
        if banded.rest is None:
            terms = banded.round_trip(row_vectors)
        else:
            row_vectors = scratch.write(row_vectors)
            column_vectors = scratch.write(
                multiply(banded.rest, row_vectors, "row", "column", vector_size)
            )
            remainder_terms = multiply(
                banded.rest, column_vectors, "column", "row", vector_size
            )
            terms = banded.round_trip(row_vectors).unionByName(remainder_terms)
        row_vectors = aggregate(terms, ["row"], vector=vector_sum_sql(vector_size))
    row_vectors = scratch.write(row_vectors.toDF(row_key, "vector"))

    whitening = _whitening_matrix(row_vectors, vector_size)[:dimensions]
    singular_vectors = scratch.write(
        row_vectors.withColumn("vector", matvec(whitening, F.col("vector")))
    )
    scratch.keep_last()
    return singular_vectors


def multiply(
    matrix: DataFrame,
    vectors: DataFrame,
    join_key: str,
    group_key: str,
    vector_size: int,
) -> DataFrame:
    """Join materialized vectors on ``join_key`` and return their weighted sum per ``group_key``."""
    return aggregate(
        lookup_join(matrix, vectors, join_key),
        [group_key],
        vector=vector_sum_sql(vector_size, "weight"),
    )


def _whitening_matrix(vectors: DataFrame, vector_size: int) -> np.ndarray:
    """Return the matrix that decorrelates the vectors' components and gives them equal scale."""
    components_df = vectors.select(
        "vector", F.posexplode("vector").alias("index", "value")
    )
    gram = np.zeros((vector_size, vector_size))
    for index, sums in aggregate(
        components_df, ["index"], sums=vector_sum_sql(vector_size, "value")
    ).collect():
        gram[index] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = [
        value**-0.5 if value > 1e-14 * eigenvalues[-1] else 0.0 for value in eigenvalues
    ]
    return (eigenvectors * scales).T[::-1]
