"""Three regressors with a common interface: `learner.fit(data, inputs, label).predict(df)`.

`data` is a DataFrame, or a `TrainingRows` instance when several fits share the same training data.
"""

import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import EmptyInputError
from patronage.models.cells import VECTOR, WEIGHT, Cells, BinEdges, cell_id, with_bins
from patronage.models.training_rows import (
    BOOSTING_BREAK_EVEN_ROWS,
    FOREST_BREAK_EVEN_ROWS,
    TrainingRows,
)
from patronage.operators.moments import ColumnScale, correlations, fit_scales
from patronage.settings import DEFAULTS, RunSettings

PREDICTION = "predicted_clv"

_CELL = "_cell"
_EMPTY_TRAINING_MESSAGE = "There are no usable customers to learn from"

# Each row updates a histogram for every tree in a pass. Fewer histograms per pass keeps them in the CPU cache.
_LARGE_FOREST_HISTOGRAMS_MB = 12

# Forest fits and cell aggregation cache per-row objects. Concurrent large jobs evict each other and gain no cores.
_large_step_lock = threading.Lock()


@dataclass(frozen=True)
class LinearModel:
    """A linear model over standardized features."""

    mean_label: float
    weights: dict[ColumnScale, float]

    def predict(
        self, df: DataFrame, output_col: str = PREDICTION, stored: bool = False
    ) -> DataFrame:
        """Add the prediction as a plain column expression. `stored` has no effect."""
        terms = (
            scale.standardized() * weight for scale, weight in self.weights.items()
        )
        return df.withColumn(output_col, sum(terms, F.lit(self.mean_label)))

    def coefficients(self) -> list[tuple[str, float, float]]:
        """Return each term's name, coefficient in original units, and coefficient for the standardized feature."""
        raw_coefs = {
            scale: weight / (scale.std or 1.0) for scale, weight in self.weights.items()
        }
        intercept = self.mean_label - sum(
            scale.mean * coefficient for scale, coefficient in raw_coefs.items()
        )
        slopes = [
            (scale.name, raw_coefs[scale], weight)
            for scale, weight in self.weights.items()
        ]
        return [("intercept", intercept, self.mean_label), *slopes]


@dataclass(frozen=True)
class TreeModel:
    """A fitted Spark ML ensemble with its feature names, plus their bin `edges` if it was trained on `Cells`."""

    ensemble: RandomForestRegressionModel | GBTRegressionModel
    inputs: tuple[str, ...]
    edges: BinEdges | None = None

    def predict(
        self, df: DataFrame, output_col: str = PREDICTION, stored: bool = False
    ) -> DataFrame:
        """Add the prediction column. Features must be finite; use `ValueModel` to score arbitrary rows.

        Set `stored` if `df` may be read twice and shuffled. A model with `edges` then scores each cell only once.
        """
        if stored and self.edges is not None:
            binned_df, bin_cols = with_bins(df, self.inputs, self.edges)
            if (join_key := cell_id(bin_cols, self.edges)) is not None:
                cell_scores = self._apply(
                    _assemble_features(
                        binned_df.select(*bin_cols).distinct(), bin_cols
                    ),
                    output_col,
                )
                # A new join key shuffles both sides, which lets adaptive query execution split skewed partitions.
                left, right = (
                    side.withColumn(_CELL, join_key).drop(*bin_cols)
                    for side in (binned_df, cell_scores)
                )
                return left.join(right, _CELL, "left").drop(_CELL)
        return self._apply(_assemble_features(df, self.inputs, self.edges), output_col)

    def _apply(self, assembled_df: DataFrame, output_col: str) -> DataFrame:
        predictions = self.ensemble.transform(assembled_df)
        return predictions.drop(VECTOR).withColumnRenamed(
            self.ensemble.getPredictionCol(), output_col
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error."""
        return dict(
            zip(
                self.inputs,
                self.ensemble.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def error_after_each_tree(self, df: DataFrame) -> list[float]:
        """Return the mean squared error on `df` after each boosting iteration. Boosted trees only."""
        unit_weight_df = _assemble_features(df, self.inputs, self.edges).withColumn(
            WEIGHT, F.lit(1)
        )
        return list(self.ensemble.evaluateEachIteration(unit_weight_df, "squared"))


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept, computed from two aggregations over the data.

    Spark ML's solver falls back to an approximate method when a feature is constant or collinear. Solving the small
    correlation system by pseudo-inverse stays exact in both cases.
    """

    n_tasks = 0

    def fit(
        self, data: DataFrame | TrainingRows, inputs: Sequence[str], label: str = "clv"
    ) -> LinearModel:
        data = data.rows if isinstance(data, TrainingRows) else data
        columns = [*inputs, label]
        scales = fit_scales(data, columns)
        if scales[label].n == 0:
            raise EmptyInputError(_EMPTY_TRAINING_MESSAGE)
        corr_matrix = np.eye(len(columns))
        for pair, correlation in correlations(
            data, scales, list(combinations(columns, 2))
        ).items():
            i, j = map(columns.index, pair)
            corr_matrix[i, j] = corr_matrix[j, i] = correlation or 0.0
        solution = (
            np.linalg.lstsq(corr_matrix[:-1, :-1], corr_matrix[:-1, -1], rcond=1e-12)[0]
            * scales[label].std
        )
        weights = {
            scales[name]: float(weight) if scales[name].varies else 0.0
            for name, weight in zip(inputs, solution, strict=True)
        }
        return LinearModel(scales[label].mean, weights)


@dataclass(frozen=True)
class RandomForest:
    """Bagged trees that consider every feature at every split."""

    n_trees: int = DEFAULTS.trial_trees
    seed: int = DEFAULTS.random_state
    max_depth: int = 8
    max_bins: int = 128
    n_tasks: int = DEFAULTS.training_tasks

    @classmethod
    def of(cls, settings: RunSettings) -> "RandomForest":
        """Create the forest used for feature elimination and model comparison from `settings`."""
        return cls(
            settings.trial_trees, settings.random_state, n_tasks=settings.training_tasks
        )

    def fit(
        self, data: DataFrame | TrainingRows, inputs: Sequence[str], label: str = "clv"
    ) -> TreeModel:
        estimator = RandomForestRegressor(
            featuresCol=VECTOR,
            labelCol=label,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="all",
            seed=self.seed,
        )
        training = _prepare_training_rows(data, [label, *inputs], self.n_tasks)
        partitioned_df = training.in_tasks(FOREST_BREAK_EVEN_ROWS)
        if training.is_large:
            estimator.setMaxMemoryInMB(_LARGE_FOREST_HISTOGRAMS_MB)
        with _lock_if_large(training):
            return TreeModel(
                estimator.fit(_assemble_features(partitioned_df, inputs)), tuple(inputs)
            )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with squared error loss.

    Spark gives the first tree full weight. With fine bins it overfits the highest-value customers and predicts their
    value for any similar customer, so the default bins are coarse.

    Large datasets are pre-aggregated into `Cells`, unless `subsample` or `min_leaf_size` requires individual rows.
    """

    n_trees: int = DEFAULTS.n_estimators
    seed: int = DEFAULTS.random_state
    max_depth: int = DEFAULTS.max_depth
    learning_rate: float = DEFAULTS.learning_rate
    subsample: float = DEFAULTS.subsample
    feature_share: float = DEFAULTS.feature_share
    min_leaf_size: int = DEFAULTS.min_leaf_size
    max_bins: int = DEFAULTS.max_bins
    n_tasks: int = DEFAULTS.training_tasks

    @classmethod
    def of(cls, settings: RunSettings) -> "BoostedTrees":
        """Create the value model's learner from `settings`."""
        return cls(
            n_trees=settings.n_estimators,
            seed=settings.random_state,
            max_depth=settings.max_depth,
            learning_rate=settings.learning_rate,
            subsample=settings.subsample,
            feature_share=settings.feature_share,
            min_leaf_size=settings.min_leaf_size,
            max_bins=settings.max_bins,
            n_tasks=settings.training_tasks,
        )

    def fit(
        self, data: DataFrame | TrainingRows, inputs: Sequence[str], label: str = "clv"
    ) -> TreeModel:
        estimator = GBTRegressor(
            featuresCol=VECTOR,
            labelCol=label,
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_size,
            # Spark fits each tree to twice the residual, so halve the step for an effective rate of `learning_rate`.
            stepSize=self.learning_rate / 2,
            seed=self.seed,
        )
        training = _prepare_training_rows(data, [label, *inputs], self.n_tasks)
        partitioned_df = training.in_tasks(BOOSTING_BREAK_EVEN_ROWS)
        if not training.is_large or self.subsample < 1 or self.min_leaf_size > 1:
            return TreeModel(
                estimator.fit(_assemble_features(partitioned_df, inputs)), tuple(inputs)
            )
        cell_params = (tuple(inputs), label, self.max_bins, self.seed)
        cells = training.once(
            cell_params, lambda: _aggregate_into_cells(training, *cell_params)
        )
        estimator.setParams(weightCol=WEIGHT, maxBins=cells.max_bins)
        return TreeModel(estimator.fit(cells.table), tuple(inputs), cells.edges)


Learner = LeastSquares | RandomForest | BoostedTrees


def _assemble_features(
    df: DataFrame, inputs: Sequence[str], edges: BinEdges | None = None
) -> DataFrame:
    if edges is None:
        return VectorAssembler(inputCols=list(inputs), outputCol=VECTOR).transform(df)
    binned_df, bin_cols = with_bins(df, inputs, edges)
    return _assemble_features(binned_df, bin_cols).drop(*bin_cols)


def _aggregate_into_cells(
    training: TrainingRows, inputs: Sequence[str], label: str, max_bins: int, seed: int
) -> Cells:
    with _lock_if_large(training):
        return Cells.of(training, inputs, label, max_bins, seed)


def _lock_if_large(training: TrainingRows) -> AbstractContextManager:
    return _large_step_lock if training.fills_all_cores else nullcontext()


def _prepare_training_rows(
    data: DataFrame | TrainingRows, columns: Sequence[str], n_tasks: int
) -> TrainingRows:
    training = (
        data
        if isinstance(data, TrainingRows)
        else TrainingRows.of(data, columns, n_tasks)
    )
    if training.n_rows == 0:
        raise EmptyInputError(_EMPTY_TRAINING_MESSAGE)
    return training
