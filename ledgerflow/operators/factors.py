"""Low-rank factorisation of a sparse matrix in coordinate format (``row``, ``column``, ``value``)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.runtime import materialize


def compute_column_factors(
    matrix: DataFrame, rank: int, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Compute ``factors`` per ``column``: an orthonormal basis approximating the leading right singular vectors.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
    Both matrix products in an iteration are partially aggregated before the shuffle, so dense columns don't
    cause skew. Only a rank-by-rank matrix is collected to the driver.
    """
    random_factors = (
        F.xxhash64("column", F.lit(seed), F.lit(i)) / 2.0**63 for i in range(rank)
    )
    entries = matrix.withColumn("factors", F.array(*random_factors))
    for _ in range(iterations):
        row_factors = entries.groupBy("row").agg(sum_weighted_factors(rank))
        column_factors = (
            matrix.join(row_factors, "row")
            .groupBy("column")
            .agg(sum_weighted_factors(rank))
        )
        basis = _orthonormalize(materialize(column_factors, "factors"), rank)
        entries = matrix.join(basis, "column")
    return basis


def sum_weighted_factors(rank: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``factors`` weighted by ``value``."""
    sums = ", ".join(f"sum(value * factors[{i}])" for i in range(rank))
    return F.expr(f"array({sums}) AS factors")


def _orthonormalize(column_factors: DataFrame, rank: int) -> DataFrame:
    """Whiten the factors using their Gram matrix. Components with negligible eigenvalues are set to zero."""
    gram = np.zeros((rank, rank))
    elements = column_factors.select(
        "factors", F.posexplode("factors").alias("place", "value")
    )
    for i, products in (
        elements.groupBy("place").agg(sum_weighted_factors(rank)).collect()
    ):
        gram[i] = products

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > eigenvalues.max() * 1e-12, eigenvalues, np.inf)
    )
    whitening_sql = ", ".join(
        "array(" + ", ".join(f"{weight}d" for weight in weights) + ")"
        for weights in whitening.T
    )
    dot_product = (
        "aggregate(zip_with(factors, mix, (a, b) -> a * b), 0d, (a, b) -> a + b)"
    )
    return column_factors.withColumn(
        "factors", F.expr(f"transform(array({whitening_sql}), mix -> {dot_product})")
    )
