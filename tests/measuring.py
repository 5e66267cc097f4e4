"""Collect Spark task I/O metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def row_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the number of rows `read` from and `written` to files by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    io_metrics = {}
    sc.setJobGroup(job_group, "measured")
    try:
        yield io_metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    io_metrics["read"] = sum(stage.inputRecords() for stage in stages)
    io_metrics["written"] = sum(stage.outputRecords() for stage in stages)
