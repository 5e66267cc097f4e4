"""Tests for splitting, training, selection and comparison on small ensembles. Full size: `test_tree_queries.py`."""

from math import inf, sqrt

import numpy as np
import pandas as pd
import pytest
from patronage.models import splits, training_rows
from patronage.models.forecast import forecast_spend
from patronage.models.intervals import with_intervals
from patronage.models.learners import BoostedTrees
from patronage.queries import inputs, tiering
from patronage.settings import RunSettings
from patronage.sources.schemas import CUSTOMER_METRICS, RUN_CONFIGS
from patronage.vocabulary import MODEL_INPUTS
from tests.comparing import run_sql

INPUTS = list(MODEL_INPUTS)


def build_design_matrix(pdf):
    return np.c_[np.ones(len(pdf)), pdf[INPUTS].to_numpy(float)]


def fit_least_squares(pdf):
    return np.linalg.lstsq(build_design_matrix(pdf), pdf.clv, rcond=None)[0]


@pytest.fixture(scope="module")
def split(spark, learnable_dir):
    return splits.labelled_split(inputs.table(spark, learnable_dir, CUSTOMER_METRICS))


@pytest.fixture(scope="module")
def rows(split):
    return split.toPandas().set_index("customer_id").sort_index()


@pytest.fixture
def layouts(monkeypatch):
    """Record the partition count of each training DataFrame that is shuffled and checkpointed."""
    partition_counts = []
    original_checkpoint = training_rows.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(training_rows, "checkpoint", spy_checkpoint)
    return partition_counts


def test_boosting_settings_are_passed_to_estimator(split):
    settings = RunSettings(
        n_estimators=1,
        max_depth=2,
        subsample=0.5,
        feature_share=0.4,
        min_leaf_size=7,
        max_bins=9,
    )
    ensemble = BoostedTrees.of(settings).fit(split, INPUTS).ensemble
    assert (ensemble.getSubsamplingRate(), ensemble.getFeatureSubsetStrategy()) == (
        0.5,
        "0.4",
    )
    assert (ensemble.getMinInstancesPerNode(), ensemble.getMaxBins()) == (7, 9)


def test_intervals_have_90_percent_coverage_on_test_set(split):
    intervals_pdf = with_intervals(split, BoostedTrees(n_trees=2)).toPandas()
    test_pdf = intervals_pdf[intervals_pdf.is_test]
    assert intervals_pdf.predicted_clv.between(
        intervals_pdf.lower_clv, intervals_pdf.upper_clv
    ).all()
    assert test_pdf.clv.between(
        test_pdf.lower_clv, test_pdf.upper_clv
    ).mean() == pytest.approx(0.9, abs=0.04)


def test_forecast_target_matches_backtest_revenue(spark, awkward_dir):
    valid_df = inputs.kept_lines(spark, awkward_dir)
    forecast = forecast_spend(
        valid_df, RunSettings(n_estimators=2, max_depth=2)
    ).toPandas()
    backtest = run_sql(tiering.TIER_BACKTEST_SQL, awkward_dir).to_pandas()
    assert (len(forecast), forecast.future_spend.sum()) == (
        backtest.n_customers.sum(),
        backtest.future_revenue.sum(),
    )
    assert np.isfinite(forecast.predicted_spend).all()
