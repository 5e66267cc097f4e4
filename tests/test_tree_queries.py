"""Tests for holdout accuracy and consistency across the queries that train tree ensembles.

Every test runs twice: on synthetic tables with the ensembles limited to three trees, and under `-m full_size` on the
sample data with the full 100 or 200 trees.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cache
from math import sqrt

import numpy as np
import pandas as pd
import pytest

from patronage import queries
from patronage.models.learners import BoostedTrees, RandomForest
from tests.comparing import assert_tiered_by_quantiles, assert_tiered_by_thresholds

TRAINING_QUERIES = (
    "retrain_and_promote_job",
    "staged_run_with_restart",
    "train_save_predict_job",
    "end_to_end_value_job",
    "end_to_end_run_summary",
)


def with_three_trees(fit):
    return lambda learner, *args: fit(
        replace(learner, n_trees=min(learner.n_trees, 3)), *args
    )


@pytest.fixture(
    scope="module",
    params=["learnable", pytest.param("medium", marks=pytest.mark.full_size)],
)
def data_dir(request):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "learnable":
            for learner_cls in (RandomForest, BoostedTrees):
                patch.setattr(learner_cls, "fit", with_three_trees(learner_cls.fit))
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Return a result lookup by query name. Training queries run concurrently, since each leaves most cores idle."""
    run_query = cache(
        lambda name: queries.get_query_catalogue()[name](spark, data_dir).toPandas()
    )
    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in TRAINING_QUERIES}
    return lambda name: futures[name].result() if name in futures else run_query(name)


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


def rank_correlation(predicted, actual):
    is_finite = np.isfinite(actual)
    return predicted[is_finite].rank().corr(actual[is_finite].rank())


def compute_expected_clv(pdf):
    return (
        pdf.avg_order_value
        * pdf.number_of_orders
        * pdf.tenure
        / pdf.recency.replace(0, 1)
    )


def assert_scores_correlate_with_clv(scores, customers, min_correlation):
    assert sorted(scores.customer_id.fillna(-1)) == sorted(
        customers.customer_id.fillna(-1)
    )
    assert np.isfinite(scores.predicted_clv).all()
    joined_pdf = scores.drop_duplicates("customer_id", keep=False).merge(customers)
    assert (
        rank_correlation(joined_pdf.predicted_clv, compute_expected_clv(joined_pdf))
        >= min_correlation
    )


@pytest.mark.parametrize("model", ["forest", "boosted"])
def test_tree_models_outperform_mean_baseline_on_test_set(result, model):
    predictions = result(f"{model}_holdout_predictions")
    test_pdf = predictions[predictions.is_test]
    train_pdf = predictions[~predictions.is_test]
    assert rank_correlation(test_pdf.predicted_clv, test_pdf.clv) >= 0.6
    assert (test_pdf.predicted_clv - test_pdf.clv).abs().mean() < (
        train_pdf.clv.mean() - test_pdf.clv
    ).abs().mean()
    assert (
        model == "boosted"
        or predictions.predicted_clv.between(
            train_pdf.clv.min(), train_pdf.clv.max()
        ).all()
    )


def test_saved_model_serves_batch_stream_and_anonymous_scoring(result, table):
    batch_scores = result("train_save_predict_job")
    stream_scores = result("stream_score_customers")
    assert_scores_correlate_with_clv(batch_scores, table("new_customers"), 0.6)
    assert_scores_correlate_with_clv(
        result("batch_scoring_job"), table("customer_metrics"), 0.6
    )
    assert sorted(stream_scores.predicted_clv) == sorted(batch_scores.predicted_clv)
    assert_tiered_by_thresholds(stream_scores, *result("tier_thresholds").iloc[0, 1:])
    assert result("validate_saved_model").set_index("subset").r2["train"] > 0.5

    pdf = result("score_without_ids").merge(table("anonymous_customers"))
    expected_clv = (
        pdf.avg_order_value
        * pdf.number_of_orders**2
        / pdf.frequency
        / pdf.recency.clip(lower=1)
    )
    assert rank_correlation(pdf.predicted_clv, expected_clv) >= 0.6


def test_end_to_end_run(result, table):
    tiered_pdf, (summary,) = (
        result("end_to_end_value_job"),
        result("end_to_end_run_summary").itertuples(),
    )
    assert_scores_correlate_with_clv(tiered_pdf, table("new_customers"), 0.25)
    assert_tiered_by_quantiles(tiered_pdf)
    assert (
        summary.n_high + summary.n_medium + summary.n_low
        == summary.n_predicted
        == len(tiered_pdf)
    )
    assert summary.n_high >= 0.2 * len(tiered_pdf) - 1
    assert summary.n_low <= 0.3 * len(tiered_pdf) + 1


def test_staged_run(result, table):
    segmented_pdf = result("staged_run_with_restart")
    assert_scores_correlate_with_clv(segmented_pdf, table("new_customers"), 0.5)
    assert_tiered_by_quantiles(segmented_pdf)
    assert segmented_pdf.kmeans_segment.nunique() == 3


def test_saved_model_scores_outlet_customers(result):
    scores = result("score_outlet_customers_job")
    assert scores.customer_id.is_unique and np.isfinite(scores.predicted_clv).all()
    assert (
        len(scores) < 100 or rank_correlation(scores.predicted_clv, scores.clv) >= 0.4
    )
    assert_tiered_by_quantiles(scores)


def test_retraining_serves_model_with_lower_test_error(result):
    predictions = result("retrain_and_promote_job")
    test_pdf = predictions[predictions.is_test]
    errors = {
        name: ((test_pdf[name] - test_pdf.clv) ** 2).sum()
        for name in ("incumbent_clv", "challenger_clv")
    }
    assert predictions.predicted_clv.equals(predictions[min(errors, key=errors.get)])
    assert set(predictions.promoted) == {
        errors["challenger_clv"] < errors["incumbent_clv"]
    }
    assert all(rank_correlation(test_pdf[name], test_pdf.clv) >= 0.5 for name in errors)
