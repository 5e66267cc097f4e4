"""Prediction intervals by split conformal prediction (Lei et al., 2018)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import EmptyInputError
from patronage.models import splits
from patronage.models.learners import PREDICTION, Learner
from patronage.operators.quantiles import exact_quantiles
from patronage.session import checkpoint
from patronage.vocabulary import MODEL_INPUTS

_CALIBRATION_FOLD = 1


def with_intervals(
    split_df: DataFrame,
    learner: Learner,
    coverage: float = 0.9,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Score every row of a labelled split and add `lower_clv` and `upper_clv` bounds at the given `coverage`.

    The model is trained on all training folds but one, whose residuals calibrate the width. Errors grow with customer
    value, so residuals are scaled by the prediction and low-value customers get narrower intervals.
    """
    train_df, _ = splits.split_by_fold(split_df, _CALIBRATION_FOLD)
    predictions = learner.fit(train_df, inputs).predict(split_df, stored=True)
    predictions = checkpoint(
        predictions.select("customer_id", "is_test", "fold_no", "clv", PREDICTION)
    )
    _, calibration_df = splits.split_by_fold(predictions, _CALIBRATION_FOLD)
    calibration_df = calibration_df.select("clv", PREDICTION).persist()
    try:
        margin = _interval_half_width(calibration_df, coverage)
    finally:
        calibration_df.unpersist()
    prediction = F.col(PREDICTION)
    return predictions.drop("fold_no").withColumns(
        {"lower_clv": prediction - margin, "upper_clv": prediction + margin}
    )


def _interval_half_width(calibration_df: DataFrame, coverage: float) -> Column:
    """Return each row's interval half-width. Computing the two quantiles takes several passes over `calibration_df`."""
    prediction = F.col(PREDICTION)
    abs_error = F.abs(F.col("clv") - prediction)
    n, (median_error,) = exact_quantiles(calibration_df, abs_error, [0.5])
    if n == 0:
        raise EmptyInputError("There are too few customers to calibrate intervals")
    error_scale = F.abs(prediction) + (median_error or 1.0)
    # The k-th smallest of n errors bounds a new error with probability k / (n + 1).
    quantile_level = min(1.0, max(0.0, (coverage * (n + 1) - 1) / max(n - 1, 1)))
    (factor,) = exact_quantiles(
        calibration_df, abs_error / error_scale, [quantile_level]
    ).values
    return error_scale * factor
