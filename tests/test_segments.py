"""Compare k-means with the optimal one-dimensional clustering, computed by dynamic programming."""

from math import nan

import numpy as np
import pandas as pd
import pytest

from patronage.models import kmeans, segments
from patronage.queries import tiering
from patronage.vocabulary import TIERS
from tests.builders import make_df
from tests.comparing import assert_same_rows, run_sql


def min_sum_of_squares(values, k):
    sorted_values = np.sort(values)
    cum_count, cum_sum, cum_squares = (
        np.r_[0, np.cumsum(sorted_values**power)] for power in range(3)
    )
    sizes = cum_count - cum_count[:, None]
    cost = (
        cum_squares
        - cum_squares[:, None]
        - (cum_sum - cum_sum[:, None]) ** 2 / np.maximum(sizes, 1)
    )
    cost[sizes < 0] = np.inf
    min_cost = cost[0]
    for _ in range(k - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return min_cost[-1]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tiered(data_dir):
    return run_sql(tiering.VALUE_TIERS_SQL, data_dir)


def test_cluster_profiles_describe_near_optimal_clusters(spark, data_dir, tiered):
    scores = tiered["predicted_clv"].drop_null().to_numpy()
    profiles = (
        tiering.kmeans_cluster_profiles(spark, data_dir)
        .toPandas()
        .sort_values("cluster_rank")
    )
    for k, max_cost_ratio in ((3, 1.05), (5, 1.1)):
        profiles_for_k = profiles[profiles.k == k]
        assert (
            profiles_for_k.segment_name.tolist()
            == [*TIERS, "Segment_4", "Segment_5"][:k]
        )
        assert profiles_for_k.mean_clv.is_monotonic_decreasing
        assert profiles_for_k.n_customers.sum() == len(scores)
        assert profiles_for_k.sum_squares.sum() <= max_cost_ratio * min_sum_of_squares(
            scores, k
        )
        for row in profiles_for_k.itertuples():
            members = scores[(scores >= row.min_clv) & (scores <= row.max_clv)]
            expected = (len(members), members.mean(), members.var() * len(members))
            assert (row.n_customers, row.mean_clv, row.sum_squares) == pytest.approx(
                expected
            )


def test_segmentation_preserves_rows_and_matches_crosstab(spark, data_dir, tiered):
    segmented_df = tiering.segmentation_job(spark, data_dir)
    assert_same_rows(segmented_df.drop("kmeans_segment"), tiered)
    segmented_pdf = segmented_df.toPandas()
    assert (
        segmented_pdf.kmeans_segment.isna() == segmented_pdf.predicted_clv.isna()
    ).all()

    crosstab = tiering.tier_method_agreement(spark, data_dir).collect()
    counts = segmented_pdf.groupby(["clv_segment", "kmeans_segment"]).size().to_dict()
    assert len(crosstab) == 9
    assert {
        cell[:2]: cell.n_customers for cell in crosstab if cell.min_clv is not None
    } == counts


@pytest.mark.parametrize(
    ("scores", "ranks"),
    [
        ([0.1, 0.1, 0.1], [1, 1, 1]),
        ([0.1, 0.7, 0.1, None, nan], [2, 1, 2, None, None]),
        ([1.0, 2.0, 101.0, 102.0, 1e15], [3, 3, 2, 2, 1]),
        ([1e12, 1e12 + 1, 1e12 + 50, 1e12 + 51, 1e12 + 99], [3, 3, 2, 2, 1]),
    ],
    ids=["one value", "two values", "one huge outlier", "far from zero"],
)
def test_degenerate_scores(spark, scores, ranks):
    clustered_df = segments.with_score_clusters(
        make_df(spark, zip(scores), "predicted_clv double")
    )
    assert [row.cluster_rank for row in clustered_df.collect()] == ranks


def test_centroids_are_unchanged_by_repartitioning(spark, sample_dir):
    scores_df = spark.read.parquet(f"{sample_dir}/customer_scores.parquet")
    first, second = (
        segments.score_points(df).fit_centres(4)
        for df in (scores_df, scores_df.repartition(7))
    )
    assert first.tolist() == second.tolist()


def test_centroids_equal_cluster_means_including_duplicates(spark):
    rng = np.random.default_rng(3)
    blobs = [rng.normal(centre, 1, (200, 2)) for centre in ((20, 0), (0, 20), (-20, 0))]
    blobs[0] = np.vstack([blobs[0], *[blobs[0][:1]] * 300])
    centroids = kmeans.WeightedPoints(
        make_df(spark, np.vstack(blobs).tolist(), "x double, y double"), ["x", "y"]
    ).fit_centres(3)
    assert centroids == pytest.approx(np.array([blob.mean(axis=0) for blob in blobs]))


def test_behaviour_segments_converge_and_are_labelled_by_mean_clv(spark, data_dir):
    segmented_pdf = tiering.behaviour_kmeans_segments(spark, data_dir).toPandas()
    customers = segmented_pdf.merge(
        pd.read_parquet(f"{data_dir}/customer_metrics.parquet")
    )
    points = customers[list(segments.BEHAVIOUR_FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    means = points.groupby(customers.kmeans_segment).mean()
    distances = pd.DataFrame(
        {name: ((points - mean) ** 2).sum(axis=1) for name, mean in means.iterrows()}
    )

    assert (distances.idxmin(axis=1) == customers.kmeans_segment).mean() >= 0.98
    assert distances.min(axis=1).sum() < 0.6 * (points**2).to_numpy().sum()
    assert (
        tuple(
            customers.groupby("kmeans_segment")
            .clv.mean()
            .sort_values(ascending=False)
            .index
        )
        == TIERS
    )


def test_clustering_is_near_optimal_for_each_segment_count(spark, sample_dir):
    spend = pd.read_parquet(
        f"{sample_dir}/customer_metrics.parquet"
    ).total_purchase_amount
    spend = spend[np.isfinite(spend)]
    candidates = tiering.choose_segment_count_job(spark, sample_dir).collect()
    assert [(row.k, len(row.sizes), sum(row.sizes)) for row in candidates] == [
        (k, k, len(spend)) for k in range(2, 7)
    ]
    assert all(
        row.sum_squares <= 1.1 * min_sum_of_squares(spend, row.k) for row in candidates
    )
    assert [row for row in candidates if row.is_best] == [
        max(candidates, key=lambda row: row.silhouette)
    ]
