"""Jobs that score CSV exports with the champion model and promote a challenger that outperforms it."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numeric import double
from patronage.functions.parsing import DATE_FORMATS
from patronage.models import splits
from patronage.models.evaluation import error_figures
from patronage.models.learners import PREDICTION, BoostedTrees
from patronage.models.value_model import ValueModel
from patronage.operators import cleaning, features, tier_reports, tiers
from patronage.operators.digest import LineDigest
from patronage.operators.profiling import aggregate_per_name
from patronage.operators.target import get_trainable_customers, with_target
from patronage.plans.ingest import ingest_files
from patronage.plans.report import JobResult, finalize_job
from patronage.session import checkpoint, create_literal_df
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources import files
from patronage.sources.schemas import INVOICE_LINES
from patronage.sources.tables import read_table, write_table
from patronage.sources.versioned import VersionedTable
from patronage.vocabulary import MODEL_INPUTS

_DECISIONS_DDL = "run_no bigint, role string, n_rows bigint, rmse double, mae double, r2 double, model string, promoted boolean"


def score_exports(
    spark: SparkSession,
    deliveries: str,
    model: str,
    output: str,
    settings: RunSettings = DEFAULTS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> JobResult:
    """Score and tier the customers in CSV exports with a saved model, keeping their IDs as strings.

    The exports are ingested into `output` with `ingest_files`, so later runs read only new files. Each run overwrites
    `scored_customers` with the result over all files ingested so far.
    """
    value_model = ValueModel.load(spark, model)
    ingest_result = ingest_files(spark, deliveries, output, text_ids=True)
    digest = LineDigest.of(ingest_result.table, date_formats)
    customers_df = with_target(
        features.with_derived_features(
            features.metrics_from_invoices(digest.invoices())
        )
    )
    scores_df = checkpoint(
        value_model.predict(customers_df, stored=True).select(
            "customer_id", "clv", PREDICTION
        )
    )
    tiered_df = tiers.with_tiers(
        scores_df,
        thresholds=tiers.compute_exact_thresholds(scores_df, settings=settings),
    )
    output_df = write_table(tiered_df, output, "scored_customers")
    sections = {
        "rejections": cleaning.waterfall(digest.outcomes()),
        "tiers": tier_reports.distribution(output_df),
    }
    return finalize_job(
        "score_exports", output, output_df, **ingest_result.report, **sections
    )


def decisions(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of both models' test metrics per retraining. Commit metadata names the resulting champion."""
    return VersionedTable(spark, files.join(store, "decisions"), _DECISIONS_DDL)


def get_champion_model_path(spark: SparkSession, store: str) -> str | None:
    """Return the champion model's path for scoring jobs, or None if no model has been promoted yet."""
    model_name = decisions(spark, store).note()
    return model_name and files.join(store, model_name)


def retrain_and_promote(
    spark: SparkSession,
    lines: str,
    store: str,
    output: str,
    settings: RunSettings = DEFAULTS,
    as_of: datetime | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    wait_for_earlier_run: Callable[[], object] | None = None,
) -> JobResult:
    """Train a challenger, promote it if its holdout RMSE is lower than the champion's, and rescore all customers.

    Only lines up to `as_of` are used; a naive datetime is treated as UTC. The split hashes the customer ID, so no run
    with the same settings has trained on holdout customers. Each model gets its own directory in `store`, and a single
    commit records the decision and switches models, so an interrupted run leaves the current champion in place.

    Training does not read the store, so it may overlap with an earlier run. In that case `wait_for_earlier_run` is
    called before the store is read. It must block until that run has finished, and raise if it failed.
    """
    valid_df = cleaning.clean_lines(
        read_table(spark, lines, INVOICE_LINES), date_formats
    )
    if as_of is not None:
        valid_df = valid_df.filter(
            F.col("invoice_date") <= as_of.replace(tzinfo=as_of.tzinfo or timezone.utc)
        )
    customers_df = splits.with_split(features.training_table(valid_df), settings)
    challenger_name = _train_challenger(customers_df, store, settings)
    if wait_for_earlier_run is not None:
        wait_for_earlier_run()
    decisions_table = decisions(spark, store)
    model_names = {"incumbent": decisions_table.note(), "challenger": challenger_name}
    for role, model_name in model_names.items():
        if model_name is None:
            customers_df = customers_df.withColumn(f"{role}_clv", double(None))
        else:
            customers_df = ValueModel.load(
                spark, files.join(store, model_name)
            ).predict(customers_df, f"{role}_clv")
    scores_df = checkpoint(
        customers_df.select(
            "customer_id", "is_test", "clv", "incumbent_clv", "challenger_clv"
        )
    )

    incumbent, challenger = test_metrics = aggregate_per_name(
        splits.held_out_rows(scores_df),
        "role",
        model_names,
        lambda role: error_figures(F.col("clv"), F.col(f"{role}_clv")),
    ).collect()
    promoted = model_names["incumbent"] is None or (
        challenger.rmse is not None and challenger.rmse < incumbent.rmse
    )
    champion_role = "challenger" if promoted else "incumbent"
    run_no = decisions_table.next_version()
    decision_df = create_literal_df(
        spark,
        [(run_no, *row, model_names[row.role], promoted) for row in test_metrics],
        _DECISIONS_DDL,
    )
    decisions_table.commit(run_no, decision_df, note=model_names[champion_role])

    predictions_df = scores_df.withColumns(
        {"promoted": F.lit(promoted), PREDICTION: F.col(f"{champion_role}_clv")}
    )
    output_df = write_table(predictions_df, output, "predictions")
    return finalize_job(
        "retrain",
        output,
        output_df,
        decision=decision_df,
        in_service=get_champion_model_path(spark, store),
    )


def _train_challenger(
    customers_df: DataFrame, store: str, settings: RunSettings
) -> str | None:
    """Train and save a model. Return its name in the store, or None if the training set is empty."""
    train_df = features.with_stable_sums(
        splits.training_rows(get_trainable_customers(customers_df))
    )
    if train_df.isEmpty():
        return None
    model_name = f"models/{uuid.uuid4().hex}"
    model = ValueModel.fit(train_df, MODEL_INPUTS, BoostedTrees.of(settings))
    model.save(customers_df.sparkSession, files.join(store, model_name))
    return model_name
