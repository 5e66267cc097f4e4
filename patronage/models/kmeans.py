"""Spark ML k-means with restarts, fitted concurrently from several seeds."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import add

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError
from patronage.models.training_rows import balanced_task_count
from patronage.operators.moments import fit_scales
from patronage.session import checkpoint, run_concurrently
from patronage.vocabulary import DEFAULT_SEED

N_STARTS = 10

_BREAK_EVEN_POINTS = 50_000
# A fit converges when no centre moves by more than this fraction of the RMS distance from points to their centre.
_TOLERANCE = 0.005
# Rerun all restarts with a smaller tolerance if the cluster radius is this many times smaller than assumed.
_TIGHTER_RATIO = 8


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 0-based index of the centre nearest to each row."""
    distances = F.array(
        *[
            reduce(
                add,
                [
                    (F.col(name) - coord) ** 2
                    for name, coord in zip(feature_cols, centre, strict=True)
                ],
            )
            for centre in centres.tolist()
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


class WeightedPoints:
    """Deduplicated finite points, weighted by row count and checkpointed for reuse across fits.

    Partitioning and sort order depend only on the points, so a seed gives the same initialization for any input order.
    """

    def __init__(self, df: DataFrame, feature_cols: Sequence[str]):
        scales = list(fit_scales(df, feature_cols).values())
        self._n_rows = scales[0].n
        self._mean = np.array([[scale.mean or 0.0 for scale in scales]])
        self._radius = math.hypot(*[scale.std or 0.0 for scale in scales])
        point_counts = df.groupBy(
            [F.col(name).cast("double").alias(name) for name in feature_cols]
        ).count()
        partitioned_df = point_counts.repartition(
            balanced_task_count(self._n_rows, _BREAK_EVEN_POINTS), *feature_cols
        )
        vectors = array_to_vector(F.array(*feature_cols)).alias("features")
        self._weighted = checkpoint(
            partitioned_df.sortWithinPartitions(*feature_cols).select(vectors, "count")
        )

    def fit_centres(
        self, k: int, seed: int = DEFAULT_SEED, n_starts: int = N_STARTS
    ) -> np.ndarray:
        """Return the `k` cluster centres from the lowest-cost restart, sorted by first coordinate descending.

        Returns fewer centres if there are fewer than `k` distinct points. Empty input gives one centre at the origin.
        """
        if k < 1:
            raise InvalidSettingsError("The number of clusters must be at least 1")
        centres, radius, prev_radius = self._mean, self._radius, math.inf
        while k > 1 and 0 < radius < prev_radius / _TIGHTER_RATIO:
            restarts = [
                partial(self._one_start, k, seed + i, _TOLERANCE * radius)
                for i in range(n_starts)
            ]
            results = run_concurrently(
                self._weighted.sparkSession, restarts, max_workers=n_starts
            )
            cost, centres = min(results, key=lambda result: result[0])
            prev_radius, radius = radius, math.sqrt(cost / self._n_rows)
        return np.array(sorted(centres.tolist(), reverse=True))

    def _one_start(
        self, k: int, seed: int, tolerance: float
    ) -> tuple[float, np.ndarray]:
        # A single outlier can dominate the sampling in an initialization step, so use one step per cluster.
        estimator = KMeans(
            k=k, weightCol="count", seed=seed, initSteps=k, maxIter=300, tol=tolerance
        )
        model = estimator.fit(self._weighted)
        return model.summary.trainingCost, np.array(model.clusterCenters())
