"""End-to-end pipeline runs, from raw invoice lines to tier assignments for new customers."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.utc import format_utc
from patronage.operators.history import HORIZON_DAYS
from patronage.plans.end_to_end import run_end_to_end, build_summary_table
from patronage.plans.report import JobResult
from patronage.plans.service import retrain_and_promote, score_exports
from patronage.plans.staged import StagedRun
from patronage.queries.inputs import kept_lines, get_input_path, ensure_saved_model
from patronage.session import get_unique_folder, in_background
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources.schemas import (
    INVOICE_FILES,
    INVOICE_LINES,
    SCORING_INPUT,
    TIER_PLAYBOOK,
)


def end_to_end_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate invoice lines, select features and train, then score, tier and export new customers."""
    return _run_end_to_end_job(spark, data_dir, DEFAULTS).table


def end_to_end_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline with 100 trees and return a one-row summary.

    The summary covers customers, model metrics, top features, predictions and tier sizes.
    """
    return build_summary_table(
        _run_end_to_end_job(spark, data_dir, RunSettings(n_estimators=100))
    )


def staged_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing, feature selection, model comparison, training and segmentation as resumable stages."""
    input_paths = [
        get_input_path(data_dir, spec)
        for spec in (INVOICE_LINES, SCORING_INPUT, TIER_PLAYBOOK)
    ]
    return StagedRun(
        spark, *input_paths, get_unique_folder(spark, "staged_run")
    ).run_all()


def score_outlet_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and tier outlet customers directly from the CSV exports, regardless of customer ID format."""
    model_path = ensure_saved_model(spark, data_dir)
    output_dir = get_unique_folder(spark, "outlet_scores")
    return score_exports(
        spark, get_input_path(data_dir, INVOICE_FILES), model_path, output_dir
    ).table


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two models and promote the one with the better test score.

    The first is trained as of 90 days before the latest purchase, and the second on all lines.
    """
    lines_path = get_input_path(data_dir, INVOICE_LINES)
    model_store_dir = get_unique_folder(spark, "model_store")
    (max_invoice_date,) = (
        kept_lines(spark, data_dir).agg(format_utc(F.max("invoice_date"))).first()
    )
    cutoff = max_invoice_date and datetime.fromisoformat(max_invoice_date) - timedelta(
        days=HORIZON_DAYS
    )
    retrain = partial(retrain_and_promote, spark, lines_path, model_store_dir)
    with in_background(
        spark, partial(retrain, get_unique_folder(spark, "first_scores"), as_of=cutoff)
    ) as first_run:
        return retrain(
            get_unique_folder(spark, "second_scores"),
            wait_for_earlier_run=first_run.result,
        ).table


def _run_end_to_end_job(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> JobResult:
    lines_path = get_input_path(data_dir, INVOICE_LINES)
    scoring_path = get_input_path(data_dir, SCORING_INPUT)
    return run_end_to_end(
        spark, lines_path, get_unique_folder(spark, "run"), scoring_path, settings
    )
