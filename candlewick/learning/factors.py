"""Extract common factors from the daily price changes of all coins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from candlewick.analytics.returns import VECTOR_WINDOW_DAYS, build_change_vectors
from candlewick.operators.similarity import dot_product
from candlewick.session import materialize

NUM_FACTORS = 3
# A factor that explains less than this fraction is rounding noise from a rank-deficient matrix.
EPSILON = 1e-13


def _compute_gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the date-by-date Gram matrix of the change vectors. Its size is independent of the
    number of coins, and its eigenvectors are the right singular vectors of the input matrix.
    """
    entries = vectors.select("vector", posexplode("vector").alias("day", "change"))
    products = [
        F.sum(col("change") * col("vector")[other_day])
        for other_day in range(VECTOR_WINDOW_DAYS)
    ]
    gram = np.zeros((VECTOR_WINDOW_DAYS, VECTOR_WINDOW_DAYS))
    for day, *row in entries.groupBy("day").agg(*products).collect():
        gram[day] = row
    return gram


def compute_factor_exposures(
    snapshot: DataFrame, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Compute each coin's exposure to the leading factors of the last month's price changes.

    Each factor has unit norm and is signed so that its largest-magnitude entry is positive.
    """
    vectors = materialize(build_change_vectors(snapshot))
    gram = _compute_gram_matrix(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    explained_fractions = eigenvalues / (np.trace(gram) or 1.0)
    exposures = []
    for factor in range(1, num_factors + 1):
        eigenvector = eigenvectors[:, -factor]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        exposures.append(
            struct(
                lit(factor).alias("factor"),
                dot_product(col("vector"), lit(eigenvector.tolist())).alias("exposure"),
                lit(float(explained_fractions[-factor])).alias("explained_fraction"),
            )
        )
    return vectors.select("coin_id", inline(array(*exposures))).filter(
        col("explained_fraction") > EPSILON
    )
