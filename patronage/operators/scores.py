"""Summaries of predicted CLV scores and the merge rules for score updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import double, finite_or_null, is_finite, percent
from patronage.operators import tiers
from patronage.operators.joins import lookup_join
from patronage.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from patronage.operators.target import get_trainable_customers
from patronage.session import checkpoint
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources.versioned import Rollup
from patronage.vocabulary import NEW_CUSTOMER

CURRENT_SCORES_DDL = (
    "customer_id bigint, baseline_clv double, predicted_clv double, scored_at timestamp"
)

# Keep each customer's highest baseline score and latest score, breaking ties by highest score. Both are max aggregates,
# so the result is unaffected by record order, batching or duplicates.
CUSTOMER_SCORE_ROLLUP = Rollup(
    ["customer_id"],
    {
        "baseline_clv": "max(baseline_clv)",
        "predicted_clv": "max(struct(scored_at, predicted_clv)).predicted_clv",
        "scored_at": "max(scored_at)",
    },
)


def summary(scores: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, max and exact quartiles of the finite scores."""
    cleaned_scores = scores.select(finite_or_null("predicted_clv").alias("score"))
    q25, median, q75 = map(
        double, exact_quantiles(cleaned_scores, "score", QUARTILES).values
    )
    return cleaned_scores.agg(
        F.count("*").alias("n_rows"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_clv"),
        F.stddev_samp("score").alias("std_clv"),
        F.min("score").alias("min_clv"),
        q25.alias("q25_clv"),
        median.alias("median_clv"),
        q75.alias("q75_clv"),
        F.max("score").alias("max_clv"),
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer ID and a finite score."""
    return scores.filter(F.col("customer_id").isNotNull() & is_finite("predicted_clv"))


def join_scores_with_target(scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join valid scores to the `clv` target of trainable customers."""
    return lookup_join(
        filter_valid_scores(scores),
        get_trainable_customers(metrics).select("customer_id", "clv"),
        "customer_id",
    )


def get_top_customers(scores: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` customers by maximum score, with their cumulative share of the total across all customers."""
    max_scores = (
        filter_valid_scores(scores)
        .groupBy("customer_id")
        .agg(F.max("predicted_clv").alias("predicted_clv"))
    )
    total_clv = max_scores.agg(F.sum("predicted_clv")).scalar()
    sort_order = [F.desc("predicted_clv"), F.asc("customer_id")]
    rank_window = Window.orderBy(*sort_order)
    top_customers = max_scores.orderBy(*sort_order).limit(n)
    return top_customers.select(
        F.row_number().over(rank_window).alias("value_rank"),
        "customer_id",
        "predicted_clv",
        percent(F.sum("predicted_clv").over(rank_window), total_clv).alias(
            "cumulative_pct"
        ),
    )


def to_baseline_records(scores: DataFrame) -> DataFrame:
    """Convert valid baseline scores to the `CURRENT_SCORES_DDL` schema, with a null `scored_at`."""
    return filter_valid_scores(scores).select(
        "customer_id",
        F.col("predicted_clv").alias("baseline_clv"),
        "predicted_clv",
        F.lit(None).cast("timestamp").alias("scored_at"),
    )


def to_update_records(updates: DataFrame) -> DataFrame:
    """Convert valid, timestamped score updates to the `CURRENT_SCORES_DDL` schema."""
    valid_updates = filter_valid_scores(updates).filter(F.col("scored_at").isNotNull())
    return valid_updates.select(
        "customer_id", double(None).alias("baseline_clv"), "predicted_clv", "scored_at"
    )


def compute_tier_migration(
    scores: DataFrame, updates: DataFrame, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Count customers per (old tier, new tier) pair. Thresholds are computed separately for old and new scores."""
    customers = checkpoint(
        CUSTOMER_SCORE_ROLLUP(
            to_baseline_records(scores).unionByName(to_update_records(updates))
        )
    )
    cutoffs = column_quantiles(
        customers, ["baseline_clv", "predicted_clv"], tiers.get_tier_quantiles(settings)
    )
    old_tier, new_tier = (
        tiers.TierThresholds(*quantiles.values).tier_of(name)
        for name, quantiles in cutoffs.items()
    )
    return customers.groupBy(
        F.when(F.col("baseline_clv").isNull(), NEW_CUSTOMER)
        .otherwise(old_tier)
        .alias("from_segment"),
        new_tier.alias("to_segment"),
    ).agg(
        F.count("*").alias("n_customers"),
        F.sum("baseline_clv").alias("total_old"),
        F.sum("predicted_clv").alias("total_new"),
    )
