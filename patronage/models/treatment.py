"""Impute missing features and clip outliers using statistics fitted on the training table. No rows are dropped."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError, MissingInputError, require_columns
from patronage.functions.numeric import double, nan_to_null
from patronage.operators.profiling import aggregate_per_name
from patronage.operators.quantiles import column_quantiles
from patronage.sources import files


class Limits(NamedTuple):
    """Clipping limits and median of one feature; all None if it had no finite values."""

    name: str
    low: float | None
    median: float | None
    high: float | None

    def is_filled(self) -> Column:
        return self._value().isNull() & F.lit(self.median is not None)

    def is_clipped(self) -> Column:
        return F.coalesce(
            ~self._value().between(double(self.low), double(self.high)), F.lit(False)
        )

    def treated(self) -> Column:
        if self.median is None:
            return double(None)
        return F.least(
            F.greatest(
                F.coalesce(self._value(), double(self.median)), double(self.low)
            ),
            double(self.high),
        )

    def _value(self) -> Column:
        return nan_to_null(F.col(self.name).cast("double"))


@dataclass(frozen=True)
class Treatment:
    """Idempotent transform that imputes null and NaN with the median and clips values to the fitted limits."""

    inputs: Sequence[Limits]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], low: float, high: float
    ) -> "Treatment":
        """Fit each feature's median and limits (the exact `low` and `high` quantiles) on its finite values."""
        if not 0 <= low <= 0.5 <= high <= 1:
            raise InvalidSettingsError(
                "The quantiles must satisfy 0 <= low <= 0.5 <= high <= 1"
            )
        require_columns(train_df, columns, "the training customers")
        quantiles_by_column = column_quantiles(train_df, columns, [low, 0.5, high])
        return cls(
            [
                Limits(name, *quantiles.values)
                for name, quantiles in quantiles_by_column.items()
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, [limits._asdict() for limits in self.inputs])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Treatment":
        if (stored_limits := files.read_json(spark, path)) is None:
            raise MissingInputError(f"There are no stored limits at {path}")
        return cls([Limits(**limits) for limits in stored_limits])

    def apply(self, customers: DataFrame) -> DataFrame:
        """Impute and clip the features, adding per-row `n_filled` and `n_clipped` counts. Requires no shuffle."""
        require_columns(
            customers, [limits.name for limits in self.inputs], "the customers to treat"
        )
        counts = {
            "n_filled": sum(limits.is_filled().cast("int") for limits in self.inputs),
            "n_clipped": sum(limits.is_clipped().cast("int") for limits in self.inputs),
        }
        return customers.withColumns(counts).withColumns(
            {limits.name: limits.treated() for limits in self.inputs}
        )

    def effects(self, customers: DataFrame) -> DataFrame:
        """Count the values that `apply` would impute and clip for each feature."""
        counts = {
            limits.name: {
                "n_filled": F.count_if(limits.is_filled()),
                "n_clipped": F.count_if(limits.is_clipped()),
            }
            for limits in self.inputs
        }
        return aggregate_per_name(customers, "feature", counts, counts.get)
