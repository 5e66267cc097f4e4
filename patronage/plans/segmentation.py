"""Jobs that build tiers, segments and their reports from stored scores."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from patronage.models import segments
from patronage.operators import tier_reports, tiers
from patronage.plans.report import JobResult, finalize_job
from patronage.session import checkpoint, run_concurrently, create_literal_df
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources.schemas import TIER_PLAYBOOK, customer_values_spec
from patronage.sources.tables import read_table, table_path, write_table
from patronage.vocabulary import TIERS

RUN_TIME_FORMAT = "%Y%m%d_%H%M%S"

_SEGMENT_COUNTS_DDL = "k int, lower_bounds array<double>, sizes array<bigint>, sum_squares double, silhouette double, is_best boolean"


def segment_customers(
    spark: SparkSession,
    scores: str,
    playbook: str,
    output: str,
    settings: RunSettings = DEFAULTS,
    file_format: str = "parquet",
    n_clusters: int = len(TIERS),
    score_column: str = "predicted_clv",
) -> JobResult:
    """Assign each scored customer a percentile tier and one of `n_clusters` k-means segments.

    Scores are read from `score_column`, which is renamed to `predicted_clv` in the output.

    Writes `customer_segments` and the per-tier tables `tier_statistics`, `tier_profiles` and `tier_strategies`.
    """
    scores_df = read_table(spark, scores, customer_values_spec(score_column)).toDF(
        "customer_id", "predicted_clv"
    )
    playbook_df = read_table(spark, playbook, TIER_PLAYBOOK)
    thresholds = tiers.compute_exact_thresholds(scores_df, settings=settings)
    tiered_df = tiers.with_tiers(scores_df, thresholds=thresholds)
    clustered_df, tier_stats_df = run_concurrently(
        spark,
        [
            lambda: segments.with_score_clusters(
                tiered_df, n_clusters, settings.random_state
            ),
            lambda: checkpoint(tier_reports.score_figures(tiered_df)),
        ],
    )
    tables = {
        "customer_segments": clustered_df.drop("cluster_rank"),
        "tier_statistics": tier_reports.to_cents(
            tier_reports.statistics(tier_stats_df)
        ),
        "tier_profiles": tier_reports.profiles(tier_stats_df),
        "tier_strategies": tier_reports.strategies(tier_stats_df, playbook_df),
    }
    write_tasks = [
        partial(write_table, df, output, name, file_format)
        for name, df in tables.items()
    ]
    output_dfs = dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))
    return finalize_job(
        "segment_customers",
        output,
        output_dfs["customer_segments"],
        thresholds=asdict(thresholds),
        distribution=tier_reports.distribution(output_dfs["customer_segments"]),
        clusters=segments.cluster_profiles(clustered_df).orderBy("cluster_rank"),
        actions={
            "table": table_path(output, "tier_strategies", file_format),
            "per_tier": output_dfs["tier_strategies"]
            .groupBy("clv_segment")
            .count()
            .orderBy("clv_segment"),
        },
    )


def choose_segment_count(
    spark: SparkSession,
    customers: str,
    output: str,
    value_column: str = "total_purchase_amount",
    cluster_counts: Sequence[int] = (2, 3, 4, 5, 6),
    settings: RunSettings = DEFAULTS,
) -> JobResult:
    """Cluster customers on one column with k-means, choosing the k with the highest silhouette score.

    Ties go to the smaller k. Writes `customer_segments` and the comparison table `segment_counts`.
    """
    values_df = read_table(spark, customers, customer_values_spec(value_column))
    fits_by_k = segments.clusterings(
        values_df, value_column, cluster_counts, settings.random_state
    )
    best_k = max(fits_by_k, key=lambda k: fits_by_k[k].silhouette, default=None)
    # Fall back to a single segment if there are too few distinct values for any candidate k.
    centroids = fits_by_k[best_k].centres if fits_by_k else np.zeros((1, 1))
    segmented_df = segments.with_nearest_cluster(
        values_df, centroids, value_column
    ).drop("cluster_rank")
    write_table(segmented_df, output, "customer_segments")

    rows = [
        (k, fit.lower_bounds, fit.sizes, fit.sum_squares, fit.silhouette, k == best_k)
        for k, fit in fits_by_k.items()
    ]
    comparison_df = write_table(
        create_literal_df(spark, rows, _SEGMENT_COUNTS_DDL), output, "segment_counts"
    )
    return finalize_job(
        "choose_segment_count",
        output,
        comparison_df,
        value_column=value_column,
        counts=comparison_df,
    )


def export_tier_report(
    spark: SparkSession,
    scores: str,
    output: str,
    settings: RunSettings = DEFAULTS,
    run_time: datetime | None = None,
) -> JobResult:
    """Assign tiers to stored scores and export them with `export_run`. Returns the unrounded per-tier statistics."""
    scores_df = read_table(spark, scores, customer_values_spec("predicted_clv"))
    tiered_df = tiers.with_tiers(
        scores_df,
        thresholds=tiers.compute_exact_thresholds(scores_df, settings=settings),
    )
    timestamp = format_run_timestamp(run_time)
    stats_df = export_run(tiered_df, output, timestamp)
    return finalize_job(
        f"export_{timestamp}",
        output,
        stats_df,
        files=get_export_paths(output, timestamp),
    )


def format_run_timestamp(run_time: datetime | None = None) -> str:
    """Format the timestamp used in a run's output names. Defaults to the current UTC time."""
    return (run_time or datetime.now(timezone.utc)).strftime(RUN_TIME_FORMAT)


def get_export_paths(output: str, timestamp: str) -> dict[str, str]:
    """Return the paths of the detail and summary tables written by `export_run`."""
    return {
        kind: table_path(output, f"tier_{kind}_{timestamp}", "csv")
        for kind in ("detail", "summary")
    }


def export_run(tiered_df: DataFrame, output: str, timestamp: str) -> DataFrame:
    """Write the tiered rows and their per-tier statistics as two CSV tables suffixed with `timestamp`.

    Existing exports are never overwritten: reusing a timestamp raises an error.
    """
    detail_df = tiered_df.select("customer_id", "predicted_clv", "clv_segment")
    write_table(detail_df, output, f"tier_detail_{timestamp}", "csv", replace=False)
    stats_df = checkpoint(
        tier_reports.statistics(tier_reports.score_figures(tiered_df))
    )
    summary_df = (
        tier_reports.to_cents(stats_df).coalesce(1).sortWithinPartitions("clv_segment")
    )
    write_table(summary_df, output, f"tier_summary_{timestamp}", "csv", replace=False)
    return stats_df
