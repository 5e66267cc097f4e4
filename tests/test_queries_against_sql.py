"""Every query that has a SQL statement must return the same rows as DuckDB does for that statement."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from patronage import queries
from patronage.errors import EmptyInputError
from tests.comparing import assert_same_rows, run_sql

CATALOGUE = queries.get_query_catalogue()
STATEMENTS = {
    name: sql
    for name, query in CATALOGUE.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", ""))
}

# Reports with a fixed set of rows still return them on empty input. All other queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_dataset_overview": 1,
    "approx_metric_quartiles": 4,
    "customer_metric_summary": 1,
    "customer_null_profile": 8,
    "customer_quality_checks": 3,
    "dataset_overview": 1,
    "describe_customer_metrics": 8,
    "describe_web_customers": 8,
    "prediction_summary": 1,
    "rejection_waterfall": 6,
    "score_error_metrics": 1,
    "scoring_input_check": 20,
    "scoring_input_drift": 5,
    "tier_distribution": 3,
    "tier_method_agreement": 9,
    "tier_thresholds": 1,
    "tiers_by_configuration": 12,
}
QUERIES_ACCEPTING_EMPTY_INPUT = sorted(
    {*STATEMENTS, *EMPTY_INPUT_ROW_COUNTS} - {"preprocess_transactions_job"}
    | {
        "approx_value_tiers",
        "behaviour_kmeans_segments",
        "kmeans_cluster_profiles",
        "segmentation_job",
    }
    | {
        "check_file_columns",
        "ingest_invoice_files_job",
        "stream_invoice_files",
        "sample_actual_vs_predicted",
    }
    | {"choose_segment_count_job", "replay_quarantine_job"}
)


def run_queries_concurrently(spark, names, data_dir) -> dict[str, Future]:
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: CATALOGUE[name](spark, data_dir).toArrow(), name
            )
            for name in names
        }


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(spark, STATEMENTS, data_dir)


@pytest.fixture(scope="module")
def results_without_input(spark, empty_dir):
    return run_queries_concurrently(spark, QUERIES_ACCEPTING_EMPTY_INPUT, empty_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], data_dir))


@pytest.mark.parametrize(
    "name", ["preprocess_transactions_job", "end_to_end_value_job", "batch_scoring_job"]
)
def test_jobs_requiring_data_raise_on_empty_input(spark, empty_dir, name):
    with pytest.raises(EmptyInputError):
        CATALOGUE[name](spark, empty_dir)
