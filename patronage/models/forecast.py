"""Forecast actual future spend, as opposed to the formula-based `clv`."""

from pyspark.sql import DataFrame

from patronage.functions.numeric import all_finite
from patronage.models import splits
from patronage.models.learners import BoostedTrees
from patronage.models.value_model import ValueModel
from patronage.operators.features import with_stable_sums
from patronage.operators.history import HORIZON_DAYS, split_at_cutoff
from patronage.settings import DEFAULTS, RunSettings
from patronage.vocabulary import MODEL_INPUTS


def forecast_spend(
    lines: DataFrame, settings: RunSettings = DEFAULTS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's actual spend in the last `horizon_days` and the spend predicted from earlier purchases.

    Features exclude transaction lines after the cutoff, and training excludes customers flagged `is_test`.
    """
    customers = splits.with_split(split_at_cutoff(lines, horizon_days), settings)
    train_df = splits.training_rows(customers).filter(
        all_finite([*MODEL_INPUTS, "future_spend"])
    )
    model = ValueModel.fit(
        with_stable_sums(train_df),
        MODEL_INPUTS,
        BoostedTrees.of(settings),
        label="future_spend",
    )
    predictions = model.predict(customers, "predicted_spend")
    return predictions.select(
        "customer_id", "is_test", "future_spend", "predicted_spend"
    )
