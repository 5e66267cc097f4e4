"""Job results and run reports."""

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from patronage.session import run_concurrently
from patronage.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its report, as JSON-compatible values keyed by section."""

    table: DataFrame
    report: dict[str, Any]


def finalize_job(
    job_name: str, output: str, table: DataFrame, **sections: Any
) -> JobResult:
    """Evaluate the report sections, log them and write them to `<job_name>_report.json` in `output`.

    Sections are plain values, DataFrames or callables returning either, and are evaluated concurrently. DataFrames are
    collected to the driver, so their size must be bounded. Write unbounded results out and report their count and path.
    """
    spark = table.sparkSession
    contents = run_concurrently(
        spark, [partial(_to_json_compatible, content) for content in sections.values()]
    )
    report = dict(zip(sections, contents, strict=True))
    for section_name, content in report.items():
        log.info("%s, %s: %s", job_name, section_name, json.dumps(content))
    files.write_json(spark, files.join(output, f"{job_name}_report.json"), report)
    return JobResult(table, report)


def _to_json_compatible(content: Any) -> Any:
    """Recursively convert `content` to values that can be serialized as strict JSON."""
    match content:
        case DataFrame():
            return [_to_json_compatible(row.asDict()) for row in content.collect()]
        case Callable():
            return _to_json_compatible(content())
        case dict():
            return {key: _to_json_compatible(value) for key, value in content.items()}
        case list() | tuple():
            return [_to_json_compatible(value) for value in content]
        case datetime():
            return content.astimezone(timezone.utc).isoformat()
        case date():
            return content.isoformat()
        case float() if not math.isfinite(content):
            return str(content)
    return content
