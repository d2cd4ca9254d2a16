"""Shared k-means setup for the clustering jobs."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

# Features are standardised or unit-length, so a centroid that moves less than this has converged.
_TOLERANCE = 0.02


def fit_kmeans(
    df: DataFrame, k: int, prediction_col: str, restarts: int = 1
) -> KMeansModel:
    """Fit k-means ``restarts`` times and return the model with the lowest training cost.

    The model has fewer than ``k`` clusters if there are fewer distinct ``features`` vectors.
    """
    # The block solver, which Spark picks for sparse vectors, fails with under k distinct points.
    models = (
        KMeans(
            k=k, seed=seed, tol=_TOLERANCE, solver="row", predictionCol=prediction_col
        ).fit(df)
        for seed in range(restarts)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
