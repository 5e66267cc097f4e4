"""Spark session setup, with helpers for shared storage and concurrency."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from patronage.errors import InvalidSettingsError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("patronage").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable directory shared by all executors, setting it as the checkpoint directory if none is set.

    On a cluster it must be configured with `spark.checkpoint.dir`. Only local sessions fall back to a temporary
    directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise InvalidSettingsError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return configured_dir or sc.getCheckpointDir()


def get_session_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared directory, scoped to this Spark application."""
    return f"{get_shared_folder(spark).rstrip('/')}/patronage-{spark.sparkContext.applicationId}/{name}"


def get_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return get_session_folder(spark, f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that repeated reads do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, task: Callable[[], T]) -> Iterator[Future[T]]:
    """Run `task` in a background thread and yield its future. On exit, wait for it and re-raise any failure."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(task))
        yield future
        future.result()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal expression, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="patronage-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
