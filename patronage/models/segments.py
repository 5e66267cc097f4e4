"""k-means customer segments, ranked by descending value and named to match the tiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError
from patronage.functions.numeric import is_finite
from patronage.models.kmeans import WeightedPoints, nearest_centre
from patronage.operators.moments import standardize
from patronage.session import run_concurrently, create_literal_df
from patronage.vocabulary import DEFAULT_SEED, TIERS

BEHAVIOUR_FEATURES = ("recency", "number_of_orders", "total_purchase_amount")


def segment_name(rank: Column) -> Column:
    """Map ranks 1 to 3 to the tier names, and later ranks to Segment_4, Segment_5 and so on."""
    return F.coalesce(
        F.try_element_at(F.lit(list(TIERS)), rank), F.concat(F.lit("Segment_"), rank)
    )


def score_points(scores: DataFrame, score_col: str = "predicted_clv") -> WeightedPoints:
    return WeightedPoints(scores.filter(is_finite(score_col)), [score_col])


def with_score_clusters(
    scores: DataFrame, k: int = len(TIERS), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the valid scores and add the columns from `with_nearest_cluster`."""
    return with_nearest_cluster(scores, score_points(scores).fit_centres(k, seed))


def with_nearest_cluster(
    scores: DataFrame, centres: np.ndarray, score_col: str = "predicted_clv"
) -> DataFrame:
    """Add `cluster_rank` (1 for the highest scores) and its name `kmeans_segment`; both are null for invalid scores."""
    ranked = scores.withColumn(
        "cluster_rank",
        F.when(is_finite(score_col), nearest_centre([score_col], centres) + 1),
    )
    return ranked.withColumn("kmeans_segment", segment_name(F.col("cluster_rank")))


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Summarize `with_score_clusters` output: size, centre, range and sum of squared distances per cluster."""
    return (
        clustered_df.filter(is_finite("predicted_clv"))
        .groupBy("cluster_rank")
        .agg(
            segment_name(F.col("cluster_rank")).alias("segment_name"),
            F.count("*").alias("n_customers"),
            F.avg("predicted_clv").alias("mean_clv"),
            F.min("predicted_clv").alias("min_clv"),
            F.max("predicted_clv").alias("max_clv"),
            (F.var_pop("predicted_clv") * F.count("*")).alias("sum_squares"),
        )
    )


def profiles_for_each_k(
    scores: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the union of `cluster_profiles` for each cluster count in `ks`, identified by the column `k`."""
    points = score_points(scores)

    def build_profiles(k: int) -> DataFrame:
        clustered_df = with_nearest_cluster(scores, points.fit_centres(k, seed))
        return cluster_profiles(clustered_df).select(F.lit(k).alias("k"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(scores.sparkSession, [partial(build_profiles, k) for k in ks]),
    )


@dataclass(frozen=True)
class Clustering:
    """k-means result for one column: centres, lower bounds and sizes by descending mean, plus quality metrics."""

    centres: np.ndarray
    lower_bounds: list[float]
    sizes: list[int]
    sum_squares: float
    silhouette: float


def clusterings(
    df: DataFrame, column: str, ks: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, Clustering]:
    """Cluster a column's finite values for each k in `ks`, skipping any k above the number of distinct values."""
    if not ks or min(ks) < 2:
        raise InvalidSettingsError(
            "Give one or more numbers of clusters, each at least 2"
        )
    finite_df = df.filter(is_finite(column)).select(column)
    n_distinct = finite_df.distinct().limit(max(ks)).count()
    points = WeightedPoints(finite_df, [column])
    valid_ks = sorted(k for k in set(ks) if k <= n_distinct)

    def fit_and_evaluate(k: int) -> Clustering:
        return _evaluate_clustering(finite_df, column, points.fit_centres(k, seed))

    results = run_concurrently(
        df.sparkSession, [partial(fit_and_evaluate, k) for k in valid_ks]
    )
    return dict(zip(valid_ks, results, strict=True))


def _evaluate_clustering(df: DataFrame, column: str, centres: np.ndarray) -> Clustering:
    """Compute per-cluster statistics and the silhouette score.

    The silhouette needs one pass and no pairwise distances, because the mean squared distance to a cluster can be
    derived from its mean and variance.
    """
    clustered_df = with_nearest_cluster(df, centres, column)
    aggs = (
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.var_pop(column).alias("var"),
        F.min(column),
    )
    cluster_stats = sorted(clustered_df.groupBy("cluster_rank").agg(*aggs).collect())
    distances = {
        row: (F.col(column) - row.mean) ** 2 + row.var for row in cluster_stats
    }

    def compute_silhouette(cluster: Row) -> Column:
        within = distances[cluster] * (cluster.n / (cluster.n - 1))
        nearest = F.array_min(
            F.array(
                *[distance for other, distance in distances.items() if other != cluster]
            )
        )
        return F.when(
            F.col("cluster_rank") == cluster.cluster_rank,
            (nearest - within) / F.greatest(nearest, within),
        )

    mean_silhouette = F.avg(
        F.coalesce(
            *[compute_silhouette(row) for row in cluster_stats if row.n > 1], F.lit(0.0)
        )
    )
    return Clustering(
        centres,
        lower_bounds=[row[-1] for row in cluster_stats],
        sizes=[row.n for row in cluster_stats],
        sum_squares=sum(row.n * row.var for row in cluster_stats),
        silhouette=clustered_df.agg(mean_silhouette).first()[0],
    )


def method_agreement(segmented_df: DataFrame) -> DataFrame:
    """Return the count and range of valid scores per (`clv_segment`, `kmeans_segment`) pair, including empty pairs."""
    keys = ["clv_segment", "kmeans_segment"]
    all_pairs = create_literal_df(
        segmented_df.sparkSession,
        product(TIERS, TIERS),
        "clv_segment string, kmeans_segment string",
    )
    return (
        segmented_df.filter(is_finite("predicted_clv"))
        .select(*keys, "predicted_clv")
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.count("predicted_clv").alias("n_customers"),
            F.min("predicted_clv").alias("min_clv"),
            F.max("predicted_clv").alias("max_clv"),
        )
    )


def with_behaviour_segments(
    customers: DataFrame, k: int = len(TIERS), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster trainable customers on standardized `BEHAVIOUR_FEATURES` and add `kmeans_segment`, ranked by mean `clv`."""
    feature_cols = [f"{name}_z" for name in BEHAVIOUR_FEATURES]
    standardized_df = standardize(customers, BEHAVIOUR_FEATURES, suffix="_z")
    centres = WeightedPoints(standardized_df, feature_cols).fit_centres(k, seed)
    clustered_df = standardized_df.withColumn(
        "cluster", nearest_centre(feature_cols, centres)
    )
    cluster_means = (
        clustered_df.groupBy("cluster").agg(F.avg("clv").alias("mean_clv")).collect()
    )
    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (-row.mean_clv, row.cluster))
    ]
    rank = F.array_position(
        F.lit(ranked_clusters).cast("array<int>"), F.col("cluster")
    ).cast("int")
    return clustered_df.select(
        *customers.columns, segment_name(rank).alias("kmeans_segment")
    )
