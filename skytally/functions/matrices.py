"""Operations on small symmetric matrices, stored as one flat row-major array per DataFrame row."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def gram_matrix(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the Gram matrix (sums of pairwise products) of ``columns``."""
    # Order each pair consistently so that Spark computes symmetric entries only once.
    sum_exprs = (f"sum({min(a, b)} * {max(a, b)})" for a in columns for b in columns)
    return F.expr(f"array({', '.join(sum_exprs)})")


def ridge_inverse(matrix: Column, ridge: Sequence[float]) -> Column:
    """Invert ``matrix`` after adding ``ridge`` to its diagonal to keep it non-singular."""
    dim = len(ridge)

    @arrow_udf("array<double>")
    def invert(matrices: pa.Array) -> pa.Array:
        stacked = (
            matrices.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim, dim)
        )
        inverses = np.linalg.inv(stacked + np.diag(ridge))
        return pa.ListArray.from_arrays(
            np.arange(len(matrices) + 1) * dim * dim, inverses.ravel()
        )

    return invert(matrix)


def mahalanobis_contributions(
    vector: Column, covariance: Column, ridge: Sequence[float]
) -> Column:
    """Return each element's contribution to the squared Mahalanobis distance, with ``ridge`` added to the variances.

    Null elements contribute 0, and their rows and columns are excluded from the covariance matrix.
    """
    dim = len(ridge)

    @arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array, matrices: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim, 1)
        stacked = (
            matrices.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim, dim)
        )
        valid_mask = ~np.isnan(values)
        values = np.where(valid_mask, values, 0)
        weighted = np.linalg.solve(
            stacked * valid_mask * valid_mask.transpose(0, 2, 1) + np.diag(ridge),
            values,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * dim, (values * weighted).ravel()
        )

    return compute_contributions(vector, covariance)


def matrix_vector_product_sql(matrix: str, vector: Sequence[str]) -> list[str]:
    """Build the SQL for each element of the product of a matrix column and a vector of SQL expressions."""
    dim = len(vector)
    return [
        "("
        + " + ".join(
            f"{matrix}[{row * dim + col}] * {expr}" for col, expr in enumerate(vector)
        )
        + ")"
        for row in range(dim)
    ]
