"""Run the five jobs as stages of a resumable pipeline, passing data between them through stored tables."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import InvalidSettingsError, MissingInputError
from patronage.functions.parsing import DATE_FORMATS
from patronage.plans import modelling
from patronage.plans.preprocess import preprocess
from patronage.plans.report import JobResult
from patronage.plans.segmentation import segment_customers
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, RunSettings
from patronage.sources import files
from patronage.sources.tables import signature, table_path

# Maps each stage to the upstream stage whose output table it reads.
STAGES = {
    "preprocess": None,
    "select": "preprocess",
    "compare": "select",
    "train": "select",
    "segment": "train",
}

_STAGE_OUTPUT_TABLES = {
    "preprocess": "customer_features",
    "select": "customers_with_target",
    "compare": "model_comparison",
    "train": "predictions",
    "segment": "customer_segments",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A pipeline run in which each stage writes to its own subdirectory of `folder`.

    A stage's state file is reset before the stage starts and populated after all its output is written. It records
    the output's lineage: input file signature, settings and upstream attempt ID. Partial or stale output therefore
    never counts as finished, and rerunning a stage invalidates its downstream stages.
    """

    spark: SparkSession
    lines: str
    new_customers: str
    playbook: str
    folder: str
    settings: RunSettings = DEFAULTS
    date_formats: Sequence[str] = DATE_FORMATS

    def run_all(self) -> DataFrame:
        """Run all unfinished stages and return the segmented customers."""
        self._resume("preprocess", "select")
        run_concurrently(
            self.spark,
            [lambda: self._resume("compare"), lambda: self._resume("train", "segment")],
        )
        return self.table("segment")

    def run_stage(self, stage: str) -> DataFrame:
        """Run one stage, even if already finished, and return its output. Its upstream stage must be finished."""
        if stage not in STAGES:
            raise InvalidSettingsError(f"The stage must be one of {', '.join(STAGES)}")
        input_path = self._location(STAGES[stage]) if STAGES[stage] else self.lines
        lineage = self._origin(stage)
        files.write_json(self.spark, self._state_file(stage), {})
        self._job(stage, input_path, files.join(self.folder, stage))()
        files.write_json(
            self.spark,
            self._state_file(stage),
            {"attempt": uuid.uuid4().hex, "origin": lineage},
        )
        return self.table(stage)

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's output is complete and up to date with the current inputs and settings."""
        upstream = STAGES[stage]
        is_current = self._state(stage).get("origin") == self._origin(stage)
        return is_current and (upstream is None or self.is_finished(upstream))

    def table(self, stage: str) -> DataFrame:
        """Read the output table of a finished stage."""
        return self.spark.read.parquet(self._location(stage))

    def _resume(self, *stages: str) -> None:
        for stage in stages:
            if self.is_finished(stage):
                log.info("Stage %s is already finished", stage)
            else:
                self.run_stage(stage)

    def _job(self, stage: str, input_path: str, output: str) -> Callable[[], JobResult]:
        spark = self.spark
        settings = self.settings
        model_path = files.join(output, "model")
        return {
            "preprocess": lambda: preprocess(
                spark, input_path, output, date_formats=self.date_formats
            ),
            "select": lambda: modelling.select_features(
                spark, input_path, output, settings
            ),
            "compare": lambda: modelling.compare_models(
                spark, input_path, output, settings
            ),
            "train": lambda: modelling.train_and_predict(
                spark,
                input_path,
                self.new_customers,
                model_path,
                output,
                settings,
                steady_sums=True,
            ),
            "segment": lambda: segment_customers(
                spark, input_path, self.playbook, output, settings
            ),
        }[stage]

    def _location(self, stage: str) -> str:
        if not self.is_finished(stage):
            raise MissingInputError(
                f"Stage {stage} has not finished in {self.folder}; run it first"
            )
        return table_path(files.join(self.folder, stage), _STAGE_OUTPUT_TABLES[stage])

    def _origin(self, stage: str) -> dict[str, Any]:
        upstream = STAGES[stage]
        if upstream is None:
            return {
                "input": signature(self.spark, self.lines),
                "date_formats": list(self.date_formats),
            }
        external_input = {"train": self.new_customers, "segment": self.playbook}.get(
            stage
        )
        return {
            "input": external_input and signature(self.spark, external_input),
            "settings": asdict(self.settings),
            "upstream": self._state(upstream).get("attempt"),
        }

    def _state_file(self, stage: str) -> str:
        return files.join(self.folder, stage, "state.json")

    def _state(self, stage: str) -> dict[str, Any]:
        return files.read_json(self.spark, self._state_file(stage)) or {}


def run_staged(
    spark: SparkSession,
    lines: str,
    new_customers: str,
    playbook: str,
    output: str,
    settings: RunSettings = DEFAULTS,
    stage: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Run all unfinished stages in `output`, or only `stage` if it is given."""
    run = StagedRun(
        spark, lines, new_customers, playbook, output, settings, date_formats
    )
    return run.run_stage(stage) if stage else run.run_all()
