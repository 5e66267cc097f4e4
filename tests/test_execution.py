"""Test the physical plan properties that jobs need to scale to very large, skewed input."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import features
from patronage.operators.joins import lookup_join
from patronage.operators.ordering import with_previous_value
from patronage.queries import inputs, lines, scoring, tiering

N_ROWS = 60_000


def get_executed_plan(df: DataFrame):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def get_final_plan_text(df: DataFrame) -> str:
    return get_executed_plan(df).toString().split("== Initial Plan ==")[0]


def iter_shuffle_skew_ratios(node) -> Iterator[float]:
    """Yield the ratio of max to mean partition size, in bytes, for each shuffle under an executed plan node."""
    if node.nodeName() == "ShuffleQueryStage":
        partition_sizes = list(node.mapStats().get().bytesByPartitionId())
        yield max(partition_sizes) * len(partition_sizes) / sum(partition_sizes)
    if node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_skew_ratios(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_skew_ratios(node.children().apply(index))


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as they would at production scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_invoice_totals_prunes_columns_pushes_down_filters_and_parses_once(
    spark, sample_dir, capsys
):
    features.invoice_totals(inputs.kept_lines(spark, sample_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<invoice:string,quantity:string,invoice_date:string,price:string,customer_id:bigint>"
        in plan
    )
    assert re.search(
        r"PushedFilters: \[.*StringStartsWith\(invoice,C\).*IsNotNull\(customer_id\)",
        plan,
    )
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1


@pytest.mark.parametrize(
    "query", [lines.clean_invoice_lines, lines.check_file_columns, tiering.value_tiers]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan_text(query(spark, sample_dir))
    )


def test_top_customers_query_avoids_full_sort(spark, sample_dir):
    assert (
        "TakeOrderedAndProject(limit=100"
        in get_executed_plan(scoring.top_value_customers(spark, sample_dir)).toString()
    )


def test_sampling_uses_partial_window_group_limit(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan_text(scoring.sample_actual_vs_predicted(spark, sample_dir)),
    )


def test_customer_totals_avoids_partition_skew_on_hot_key(large_scale):
    valid_lines_df = large_scale.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS customer_id",
        "string(id) AS invoice",
        "1D AS total_amount",
        "timestamp_seconds(id) AS invoice_date",
    )
    totals_df = features.customer_totals(features.invoice_totals(valid_lines_df))
    assert (
        max(iter_shuffle_skew_ratios(get_executed_plan(totals_df).executedPlan())) < 1.3
    )


def test_with_previous_value_avoids_partition_skew_on_hot_key(large_scale):
    events_df = large_scale.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "timestamp_seconds(id * 60) AS t", "id"
    )
    lagged_df = with_previous_value(events_df, "k", "t", "id", "previous")
    assert (
        max(iter_shuffle_skew_ratios(get_executed_plan(lagged_df).executedPlan())) < 1.3
    )
    assert (
        lagged_df.filter(F.col("previous") == F.col("id") - 3).count()
        == N_ROWS // 3 - 1
    )


def test_lookup_join_distributes_hot_key_without_dropping_rows(large_scale):
    skewed_df = large_scale.range(0, N_ROWS, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS x"
    )
    joined_df = lookup_join(
        skewed_df,
        large_scale.range(N_ROWS).selectExpr("id AS k", "id + 1 AS found"),
        "k",
    )
    assert (
        max(iter_shuffle_skew_ratios(get_executed_plan(joined_df).executedPlan())) < 2
    )
    assert (
        joined_df.filter(F.col("found") == F.col("k") + 1).count()
        == joined_df.count()
        == N_ROWS
    )
