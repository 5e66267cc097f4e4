"""Tests for training on large tables. The large-table threshold is lowered to suit the synthetic data."""

import time
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from patronage.models import cells, intervals, splits, training_rows
from patronage.models.cells import WEIGHT, Cells, boosting_task_count, with_bins
from patronage.models.intervals import with_intervals
from patronage.models.learners import BoostedTrees, RandomForest
from patronage.models.training_rows import TrainingRows

INPUTS = ["spend", "orders", "fixed"]
BOOSTED = BoostedTrees(n_trees=3, max_depth=3, max_bins=8)
# Five distinct `orders` values times the number of `spend` bins. Spark adds one bin if its sample is oversized.
MAX_CELLS = 5 * (8 + 1)


@pytest.fixture(scope="module")
def split(spark):
    """Return a dataset large enough that Spark samples it to find split thresholds."""
    customers_df = spark.range(20_000).selectExpr(
        "id AS customer_id",
        "hash(id) / 1e7D AS spend",
        "id % 5 AS orders",
        "0D AS fixed",
    )
    return splits.with_split(
        customers_df.withColumn(
            "clv", F.expr("spend * (orders + 1) + hash(customer_id, 1) % 50")
        )
    )


@pytest.fixture
def as_large(monkeypatch):
    """Return a function that forces large-table mode and returns a log of (row count, total weight) per GBT fit."""
    fit_stats, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, df):
        fit_stats.append(
            tuple(
                df.agg(
                    F.count("*"), F.sum(WEIGHT if WEIGHT in df.columns else F.lit(1))
                ).first()
            )
        )
        return original_fit(estimator, df)

    def enable_large_table_mode():
        monkeypatch.setattr(training_rows, "LARGE_TABLE_ROWS", 1)
        monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
        return fit_stats

    return enable_large_table_mode


@pytest.fixture
def histogram_sizes(monkeypatch):
    """Record the per-pass histogram memory limit, in MB, of each random forest fit."""
    sizes = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        sizes.append(estimator.getMaxMemoryInMB())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return sizes


def with_timing(func, spans):
    def wrapper(*args):
        start = time.monotonic()
        result = func(*args)
        spans.append((start, time.monotonic()))
        return result

    return wrapper


def has_overlap(spans):
    return any(start < end for (_, end), (start, _) in pairwise(sorted(spans)))


def get_predictions(model, df):
    return (
        model.predict(df).toPandas().sort_values("customer_id").predicted_clv.to_numpy()
    )


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    df = spark.range(1).selectExpr(
        "explode(array(-1e300D, -0D, 0D, 1e-300D, 2.5D, 2.5000001D)) AS x"
    )
    binned_df, (bin_col,) = with_bins(df, ["x"], [[0.0, 2.5]])
    assert [row[bin_col] for row in binned_df.collect()] == [1, 1, 1, 2, 2, 3]


@pytest.mark.parametrize("setting", [{"subsample": 0.5}, {"min_leaf_size": 3_000}])
def test_subsample_and_min_leaf_size_disable_row_aggregation(split, as_large, setting):
    learner = replace(BOOSTED, n_trees=1, **setting)
    expected = get_predictions(learner.fit(split, INPUTS), split)
    as_large()
    np.testing.assert_array_equal(
        get_predictions(learner.fit(split, INPUTS), split), expected
    )


def test_row_aggregation_preserves_feature_importances(split, as_large):
    expected = BOOSTED.fit(split, INPUTS).importances()
    fit_stats = as_large()
    assert BOOSTED.fit(split, INPUTS).importances() == pytest.approx(expected, rel=1e-9)
    ((n_cells, total_weight),) = fit_stats
    assert n_cells <= MAX_CELLS and total_weight == 20_000


def test_row_aggregation_preserves_prediction_intervals(split, as_large):
    def compute_intervals():
        return (
            with_intervals(split, BOOSTED, inputs=INPUTS)
            .orderBy("customer_id")
            .toPandas()
            .astype(float)
        )

    expected = compute_intervals()
    fit_stats = as_large()
    np.testing.assert_allclose(compute_intervals(), expected, rtol=1e-9)
    ((n_cells, total_weight),) = fit_stats
    assert n_cells <= MAX_CELLS and total_weight == split.where("fold_no > 1").count()


def test_row_aggregation_preserves_predictions_and_columns(split, as_large):
    learner = replace(BOOSTED, max_bins=32, max_depth=5)
    expected = get_predictions(learner.fit(splits.training_rows(split), INPUTS), split)
    fit_stats = as_large()
    model = learner.fit(splits.training_rows(split).repartition(7), INPUTS)
    np.testing.assert_allclose(get_predictions(model, split), expected, rtol=1e-9)
    assert model.predict(split).columns == [*split.columns, "predicted_clv"]
    ((n_cells, total_weight),) = fit_stats
    assert (
        n_cells <= 5 * (32 + 1) and total_weight == splits.training_rows(split).count()
    )


def test_large_table_forest_limits_histogram_memory_and_preserves_predictions(
    split, as_large, histogram_sizes
):
    forest = RandomForest(n_trees=40)
    expected = get_predictions(forest.fit(split, INPUTS), split)
    as_large()
    np.testing.assert_allclose(
        get_predictions(forest.fit(split, INPUTS), split), expected, rtol=1e-9
    )
    assert histogram_sizes == [256, 12]


@pytest.mark.parametrize(
    ("n_cells", "n_cores", "n_tasks"),
    [
        (200_000, 8, 8),
        (1_000_000, 12, 12),
        (6_000_000, 12, 12),
        (30_000_000, 12, 24),
        (2_000_000, 1_000, 32),
    ],
)
def test_boosting_task_count_targets_one_wave_with_bounded_task_size(
    n_cells, n_cores, n_tasks
):
    assert boosting_task_count(n_cells, n_cores) == n_tasks


def test_large_cell_table_has_one_partition_per_core(spark, split, monkeypatch):
    monkeypatch.setattr(cells, "BOOSTING_BREAK_EVEN_ROWS", 1e-4)
    cells_df = Cells.of(
        TrainingRows.of(split, ["clv", *INPUTS]), INPUTS, "clv", 8, 42
    ).table
    assert cells_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert cells_df.agg(F.sum(WEIGHT)).first()[0] == 20_000


def test_very_large_table_bins_features_sequentially_with_same_edges(
    split, monkeypatch
):
    spans = []
    training_data = TrainingRows.of(split, ["clv", *INPUTS])
    expected = Cells.of(training_data, INPUTS, "clv", 8, 42)
    monkeypatch.setattr(cells, "ROWS_PER_LARGE_TASK", 50)
    monkeypatch.setattr(cells, "_edges", with_timing(cells._edges, spans))
    actual = Cells.of(training_data, INPUTS, "clv", 8, 42)
    assert (actual.edges, actual.n_cells) == (expected.edges, expected.n_cells)
    assert len(spans) == len(INPUTS) and not has_overlap(spans)


def test_intervals_select_calibration_rows_in_one_pass(spark, split, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_checkpoint = intervals.checkpoint

    def spy_checkpoint(df):
        return spark.createDataFrame(
            original_checkpoint(df).rdd.map(lambda row: rows_read.add(1) or row),
            df.schema,
        )

    monkeypatch.setattr(intervals, "checkpoint", spy_checkpoint)
    with_intervals(split, BOOSTED, inputs=INPUTS)
    assert rows_read.value == 20_000
