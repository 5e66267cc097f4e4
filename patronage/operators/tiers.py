"""Split scored customers into three value tiers by quantile thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import double, finite_or_null
from patronage.operators.joins import broadcast_if_small
from patronage.operators.quantiles import exact_quantiles, quantiles_by_group
from patronage.session import checkpoint
from patronage.settings import DEFAULTS, RunSettings
from patronage.vocabulary import HIGH_TIER, LOW_TIER, MEDIUM_TIER

# Leaves a 5x margin on the documented 0.1% rank error bound.
_SKETCH_RANK_ERROR = 0.0002


@dataclass(frozen=True)
class TierThresholds:
    """Minimum scores for the high and medium tiers; None if there are no valid scores."""

    high: float | None
    low: float | None

    def tier_of(self, score: Column | str) -> Column:
        return tier_of(score, double(self.high), double(self.low))


def tier_of(score: Column | str, high: Column, low: Column) -> Column:
    """Map a score to its tier using inclusive lower bounds. Null, NaN and infinite scores map to the low tier."""
    finite_score = finite_or_null(score)
    return (
        F.when(finite_score >= high, HIGH_TIER)
        .when(finite_score >= low, MEDIUM_TIER)
        .otherwise(LOW_TIER)
    )


def get_tier_quantiles(settings: RunSettings) -> list[float]:
    """Return the configured quantile probabilities in `TierThresholds` field order."""
    return [settings.high_percentile, settings.low_percentile]


def compute_exact_thresholds(
    scores: DataFrame,
    score_col: str = "predicted_clv",
    settings: RunSettings = DEFAULTS,
) -> TierThresholds:
    """Compute exact thresholds at the configured quantiles of the finite scores."""
    return TierThresholds(
        *exact_quantiles(
            scores, finite_or_null(score_col), get_tier_quantiles(settings)
        ).values
    )


def compute_approx_thresholds(
    scores: DataFrame,
    score_col: str = "predicted_clv",
    settings: RunSettings = DEFAULTS,
) -> TierThresholds:
    """Compute approximate thresholds in a single pass, with a rank error of at most 0.1%."""
    cleaned_scores = scores.select(finite_or_null(score_col).alias(score_col))
    return TierThresholds(
        *(
            cleaned_scores.approxQuantile(
                score_col, get_tier_quantiles(settings), _SKETCH_RANK_ERROR
            )
            or (None, None)
        )
    )


def with_tiers(
    scores: DataFrame,
    score_col: str = "predicted_clv",
    thresholds: TierThresholds | None = None,
) -> DataFrame:
    """Add `clv_segment` and replace invalid scores with null. By default, thresholds are computed from `scores`."""
    thresholds = thresholds or compute_exact_thresholds(scores, score_col)
    return scores.withColumns(
        {
            score_col: finite_or_null(score_col),
            "clv_segment": thresholds.tier_of(score_col),
        }
    )


def with_tiers_per_group(
    customers: DataFrame, key: str, score_col: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Add `clv_segment` using exact per-group thresholds. Null keys form their own group."""
    probabilities = {
        "high_threshold": settings.high_percentile,
        "low_threshold": settings.low_percentile,
    }
    thresholds = checkpoint(
        quantiles_by_group(customers, key, score_col, probabilities).withColumnRenamed(
            key, "tier_group"
        )
    )
    thresholds = broadcast_if_small(thresholds, thresholds.count())
    tier = tier_of(score_col, F.col("high_threshold"), F.col("low_threshold"))
    joined = customers.join(
        thresholds, F.col(key).eqNullSafe(F.col("tier_group")), "left"
    )
    return joined.select(*customers.columns, tier.alias("clv_segment"))
