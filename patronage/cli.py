"""Command-line interface for running jobs. Options are generated from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from patronage import queries
from patronage.errors import InvalidSettingsError, PatronageError
from patronage.plans import (
    end_to_end,
    incremental,
    ingest,
    modelling,
    preprocess,
    replay,
    segmentation,
    service,
    staged,
)
from patronage.plans.report import JobResult
from patronage.session import build_session
from patronage.settings import RunSettings
from patronage.sources.tables import FILE_FORMATS, read_config, write_table
from patronage.streaming import lines, scores, totals
from patronage.streaming.job import StreamJob

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a predefined query on a data folder, and write the result if an output folder is given."""
    catalogue = queries.get_query_catalogue()
    if name not in catalogue:
        raise InvalidSettingsError(
            f"The query must be one of {', '.join(sorted(catalogue))}"
        )
    result = catalogue[name](spark, data_dir)
    return write_table(result, output, name, file_format) if output else result


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "preprocess": preprocess.preprocess,
    "quarantine": preprocess.quarantine,
    "split-lines": replay.split_lines,
    "replay-quarantine": replay.replay_quarantine,
    "snapshots": preprocess.backfill_snapshots,
    "treat-inputs": modelling.treat_inputs,
    "select-features": modelling.select_features,
    "compare-models": modelling.compare_models,
    "tune": modelling.tune_model,
    "train": modelling.train_and_predict,
    "validate": modelling.validate_model,
    "score": modelling.score_customers,
    "score-exports": service.score_exports,
    "retrain": service.retrain_and_promote,
    "segment": segmentation.segment_customers,
    "choose-segments": segmentation.choose_segment_count,
    "export": segmentation.export_tier_report,
    "run": end_to_end.run_end_to_end,
    "run-staged": staged.run_staged,
    "update-features": incremental.update_features,
    "update-scores": incremental.update_scores,
    "stream-files": lines.FileLoader,
    "stream-lines": lines.LineCleaner,
    "stream-rejections": totals.RejectionMonitor,
    "stream-features": totals.CustomerFeatures,
    "stream-days": totals.DailyOverview,
    "stream-scores": scores.CustomerScorer,
    "stream-tier-changes": scores.TierHistory,
    "query": run_query,
}

_HELP = {
    "as_of": "use only the lines up to this time, in UTC",
    "baseline": "undated scores that the job starts from",
    "cluster_counts": "numbers of k-means segments to compare",
    "configs": "table of the settings to try",
    "customers": "table with one row of metrics per customer",
    "data_dir": "folder that holds one <table>.parquet per table",
    "date_formats": "forms in which invoice dates are written, such as yyyy-MM-dd; the first that fits counts",
    "deliveries": "glob of CSV exports, or a table of their contents",
    "file_format": "format of the tables that are written",
    "high_quantile": "quantile of an input above which it is clipped",
    "kept": "the kept_lines table of split-lines",
    "lines": "raw invoice lines",
    "low_quantile": "quantile of an input below which it is clipped",
    "max_files_per_batch": "largest number of new files that one batch takes",
    "merge_every": "number of a table's folders that are merged into one",
    "model": "folder of the saved model",
    "months": "replace only the months in which these days fall",
    "n_clusters": "number of k-means segments",
    "name": "name of the query",
    "new_customers": "features of the customers to score",
    "output": "folder for the results",
    "playbook": "table of marketing actions per tier",
    "quarantined": "the quarantined_lines table of split-lines",
    "run_time": "time that names the exports; default: now, in UTC",
    "score_column": "column that holds the scores",
    "scores": "table of customer_id and predicted_clv",
    "source": "folder, glob or table in which new rows arrive",
    "stage": "run only this stage, even if it is finished",
    "steady_sums": "learn from amounts cut to single precision, for features that each run sums anew",
    "store": "folder that holds all models and the decisions between them",
    "strict": "fail on unparsable dates and numbers instead of dropping their lines",
    "text_ids": "keep customer ids as text, also those that are no whole numbers",
    "updates": "later scores with their scored_at",
    "value_column": "column by which customers are segmented",
}

_SPECIAL_OPTIONS = {
    "file_format": {"choices": FILE_FORMATS},
    "stage": {"choices": list(staged.STAGES)},
    "date_formats": {"nargs": "+", "metavar": "FORMAT"},
    **dict.fromkeys(("steady_sums", "strict", "text_ids"), {"action": "store_true"}),
    "months": {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"},
    "cluster_counts": {"type": int, "nargs": "+", "metavar": "K"},
    **dict.fromkeys(
        ("as_of", "run_time"),
        {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer value analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        if inspect.isclass(job):
            command.add_argument(
                "--interval",
                help='keep running and look for new files this often, e.g. "5 minutes"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and show the first rows of its result. Log an error and return 1 on invalid input or settings."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    interval = options.pop("interval", None)
    try:
        if "settings" in inspect.signature(job).parameters:
            options["settings"] = _pop_settings(options)
        match job(build_session(), **options):
            case StreamJob() as stream:
                stream.start(interval).awaitTermination()
                stream.read().show()
            case JobResult(table=table) | table:
                table.show()
    except PatronageError as error:
        log.error("%s", error)
        return 1
    except PySparkException as error:
        # Some invalid input is only detected when a task reads it.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.error("%s", error.getMessageParameters()["errorMessage"])
        return 1
    return 0


def _pop_settings(options: dict) -> RunSettings:
    """Pop the run settings from `options`. CLI flags override the stored config, which overrides the defaults."""
    overrides = {
        field.name: value
        for field in fields(RunSettings)
        if (value := options.pop(field.name)) is not None
    }
    config_table = options.pop("config_table")
    config_id = options.pop("config_id")
    if (config_table is None) != (config_id is None):
        raise InvalidSettingsError(
            "Give both --config-table and --config-id, or neither"
        )
    stored_config = (
        read_config(build_session(), config_table, config_id) if config_table else {}
    )
    return RunSettings.from_overrides(stored_config | overrides)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "settings":
        group = command.add_argument_group("settings")
        for field in fields(RunSettings):
            group.add_argument(
                _to_flag(field.name), type=field.type, help=f"default: {field.default}"
            )
        group.add_argument(
            "--config-table",
            help="a table of run configurations to take the other settings from",
        )
        group.add_argument("--config-id", type=int, help="the row of that table")
        return
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    option_kwargs = _SPECIAL_OPTIONS.get(parameter.name, {"type": arg_type})
    default_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    command.add_argument(
        _to_flag(parameter.name),
        help=_HELP.get(parameter.name),
        **option_kwargs,
        **default_kwargs,
    )


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
