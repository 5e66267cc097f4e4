"""End-to-end pipeline from raw invoice lines to value tiers for new customers."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import require_columns
from patronage.functions.parsing import DATE_FORMATS
from patronage.models import splits
from patronage.models.evaluation import errors_by_subset
from patronage.models.learners import BoostedTrees
from patronage.models.selection import rank_by_f_score
from patronage.models.value_model import ValueModel
from patronage.operators import cleaning, features, tiers
from patronage.operators.quantiles import exact_quantiles
from patronage.plans.preprocess import require_valid_lines
from patronage.plans.report import JobResult, finalize_job
from patronage.plans.segmentation import (
    get_export_paths,
    export_run,
    format_run_timestamp,
)
from patronage.session import checkpoint, run_concurrently, create_literal_df
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources import files
from patronage.sources.schemas import SCORING_INPUT, invoice_lines
from patronage.sources.tables import read_table
from patronage.vocabulary import FEATURES, HIGH_TIER, LOW_TIER, MEDIUM_TIER

N_TOP_FEATURES = 3

_SUMMARY_TYPES = {
    "n_customers": "bigint",
    "top_features": "array<string>",
    **dict.fromkeys(("train_r2", "test_r2", "test_rmse"), "double"),
    "n_predicted": "bigint",
    **dict.fromkeys(("mean_clv", "median_clv", "min_clv", "max_clv"), "double"),
    **dict.fromkeys(("n_high", "n_medium", "n_low"), "bigint"),
}


def run_end_to_end(
    spark: SparkSession,
    lines: str,
    output: str,
    new_customers: str | None = None,
    settings: RunSettings = DEFAULTS,
    strict: bool = False,
    run_time: datetime | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    text_ids: bool = False,
) -> JobResult:
    """Clean, aggregate, select features, train, score, assign tiers and export. Any failed step aborts the run.

    The model is saved to `<output>/model`, and the tiered customers and their summary are exported under the
    run timestamp. If `new_customers` is omitted, the customers in `lines` are scored. With `strict`, an
    unparsable date or number raises an error instead of dropping the line.
    """
    run_timestamp = format_run_timestamp(run_time)
    raw_lines = read_table(spark, lines, invoice_lines(text_ids))
    new_customers_df = (
        read_table(spark, new_customers, SCORING_INPUT) if new_customers else None
    )
    if strict:
        cleaning.require_parsable(raw_lines, date_formats)

    customers = features.training_table(cleaning.clean_lines(raw_lines, date_formats))
    require_valid_lines(customers, lines)
    split = splits.labelled_split(customers, settings)
    ranking = rank_by_f_score(split, FEATURES, settings.n_features)
    scoring_input = customers if new_customers_df is None else new_customers_df
    require_columns(scoring_input, ranking.selected, "the customers to score")

    training_data = features.with_stable_sums(splits.training_rows(split))
    model = ValueModel.fit(training_data, ranking.selected, BoostedTrees.of(settings))
    model_path = files.join(output, "model")
    model.save(spark, model_path)

    predictions = checkpoint(model.score(scoring_input, stored=True))
    thresholds = tiers.compute_exact_thresholds(predictions, settings=settings)
    tiered = tiers.with_tiers(predictions, thresholds=thresholds)
    tier_stats, model_metrics, clv_summary = run_concurrently(
        spark,
        [
            lambda: export_run(tiered, output, run_timestamp),
            lambda: _compute_model_metrics(model.predict(split, stored=True)),
            lambda: _compute_clv_summary(tiered),
        ],
    )
    top_features = ranking.best_first[:N_TOP_FEATURES]
    return finalize_job(
        f"run_{run_timestamp}",
        output,
        tiered,
        summary={
            "n_customers": customers.count(),
            "top_features": top_features,
            **model_metrics,
            **clv_summary,
        },
        settings=asdict(settings),
        features={"selected": ranking.selected, "f_scores": ranking.scores},
        thresholds=asdict(thresholds),
        tiers=tier_stats,
        files={"model": model_path, **get_export_paths(output, run_timestamp)},
    )


def build_summary_table(result: JobResult) -> DataFrame:
    """Return the summary of an end-to-end run as a single-row DataFrame."""
    row = [result.report["summary"][name] for name in _SUMMARY_TYPES]
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_TYPES.items())
    return create_literal_df(result.table.sparkSession, [row], ddl)


def _compute_model_metrics(predictions: DataFrame) -> dict[str, float | None]:
    metrics = {row.subset: row for row in errors_by_subset(predictions).collect()}
    return {
        "train_r2": metrics["train"].r2,
        "test_r2": metrics["test"].r2,
        "test_rmse": metrics["test"].rmse,
    }


def _compute_clv_summary(tiered: DataFrame) -> dict[str, float | None]:
    tier_by_alias = {"n_high": HIGH_TIER, "n_medium": MEDIUM_TIER, "n_low": LOW_TIER}
    stats = tiered.agg(
        F.count("*").alias("n_predicted"),
        F.avg("predicted_clv").alias("mean_clv"),
        F.min("predicted_clv").alias("min_clv"),
        F.max("predicted_clv").alias("max_clv"),
        *[
            F.count_if(F.col("clv_segment") == tier).alias(name)
            for name, tier in tier_by_alias.items()
        ],
    ).first()
    return {
        **stats.asDict(),
        "median_clv": exact_quantiles(tiered, "predicted_clv", [0.5]).values[0],
    }
