"""Test the corpus execution helpers: skew joins, materialization, repartitioning and worker setup."""

from patronage.llm.execution import (
    for_skewed_join,
    materialize,
    prepare_workers,
    repartition_if_small,
)
from patronage.session import get_shared_folder
from tests.test_execution import get_final_plan_text


def test_join_with_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    skewed_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    assert "skew=true" in get_final_plan_text(
        skewed_df.join(for_skewed_join(skewed_df.groupBy("key").count()), "key")
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:").strip("/") in path
        for path in materialized_df.inputFiles()
    )


def test_repartitions_only_small_inputs(spark, sample_dir, monkeypatch):
    small_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr("patronage.llm.execution.SMALL_FILE_BYTES", 1_000)
    assert repartition_if_small(small_df) is small_df


def test_prepare_workers_ships_package_once_and_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "123456")
    for _ in range(2):
        prepare_workers(session)
    assert sum(path.endswith(".zip") for path in spark.sparkContext.listFiles) == 1
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "123456"
