"""Vector arithmetic on ``array<double>`` columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.functions.evaluation import nested_literal


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length vectors."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def matvec(matrix: np.ndarray, vector: Column) -> Column:
    """Multiply a small constant matrix by a vector column."""
    rows = nested_literal(matrix.tolist(), "array<array<double>>")
    return F.transform(rows, lambda row: dot(row, vector))


def vector_sum_sql(dimensions: int, weight: str = "1") -> str:
    """Return the SQL aggregate for the weighted element-wise sum of the ``vector`` column."""
    sums = ", ".join(f"sum({weight} * vector[{index}])" for index in range(dimensions))
    return f"array({sums})"
