"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import OUTCOMES
from patronage.queries.inputs import (
    VALID_LINES_CTE,
    TIER_TEMPLATE,
    TIERED_SCORES_CTE,
    WEB_CUSTOMERS_CTE,
    get_input_path,
)
from patronage.queries.scoring import STANDINGS_CTE, ensure_saved_model
from patronage.session import get_unique_folder
from patronage.sources.schemas import (
    CUSTOMER_SCORES,
    INVOICE_FILES,
    INVOICE_LINES,
    SCORE_UPDATES,
    SCORING_INPUT,
)
from patronage.streaming.lines import FileLoader, LineCleaner
from patronage.streaming.scores import CustomerScorer, TierHistory
from patronage.streaming.totals import CustomerFeatures, DailyOverview, RejectionMonitor


def stream_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return the per-file ingestion log."""
    return FileLoader(
        spark,
        get_input_path(data_dir, INVOICE_FILES),
        get_unique_folder(spark, "file_loader"),
    ).catch_up()


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines as they arrive, quarantine the rejected ones, and return the table of valid purchases."""
    return LineCleaner(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "line_cleaner"),
    ).catch_up()


STREAM_CLEAN_LINES_SQL = f"WITH {VALID_LINES_CTE} SELECT * FROM kept"


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's purchase metrics as lines arrive."""
    return CustomerFeatures(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "live_features"),
    ).catch_up()


STREAM_CUSTOMER_FEATURES_SQL = (
    f"WITH {WEB_CUSTOMERS_CTE} SELECT * EXCLUDE (clv) FROM customers"
)


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rejection counts per cleaning rule and the percentage of lines retained, by load date."""
    return RejectionMonitor(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "rejections"),
    ).catch_up()


STREAM_REJECTION_MONITOR_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT loaded_at::DATE AS load_date, count(*) AS n_lines,
    {", ".join(f"count(*) FILTER (reason = '{outcome}') AS n_{outcome}" for outcome in OUTCOMES)},
    100 * n_kept / n_lines AS retention_pct
FROM classified GROUP BY load_date
"""


def stream_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue and line, customer and invoice counts per invoice day, updating past days for late data."""
    return DailyOverview(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "daily_overview"),
    ).catch_up()


STREAM_DAILY_OVERVIEW_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT invoice_date::DATE AS invoice_day, count(*) AS n_lines, sum(total_amount) AS revenue,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_invoices,
    count(*) FILTER (loaded_at > invoice_date + INTERVAL 24 HOUR) AS n_late
FROM kept GROUP BY invoice_day
"""


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and tier new customers as they arrive, using the saved model and thresholds from the baseline scores."""
    scoring_path = get_input_path(data_dir, SCORING_INPUT)
    baseline_path = get_input_path(data_dir, CUSTOMER_SCORES)
    model_path = ensure_saved_model(spark, data_dir)
    output_dir = get_unique_folder(spark, "live_scores")
    return CustomerScorer(
        spark, scoring_path, output_dir, model_path, baseline_path
    ).catch_up()


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's tier change history as score updates arrive, correcting it for late data."""
    updates_path = get_input_path(data_dir, SCORE_UPDATES)
    baseline_path = get_input_path(data_dir, CUSTOMER_SCORES)
    return TierHistory(
        spark, updates_path, get_unique_folder(spark, "tier_history"), baseline_path
    ).catch_up()


STREAM_TIER_CHANGES_SQL = f"""
WITH {TIERED_SCORES_CTE}, {STANDINGS_CTE},
timeline AS (
    SELECT customer_id, scored_at, {TIER_TEMPLATE.format(score="predicted_clv")} AS to_segment, predicted_clv
    FROM (SELECT * FROM updates UNION ALL BY NAME SELECT * FROM best), thresholds)
SELECT customer_id, scored_at,
    lag(to_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY scored_at NULLS FIRST) AS from_segment,
    to_segment, predicted_clv
FROM timeline QUALIFY scored_at IS NOT NULL AND from_segment <> to_segment
"""
