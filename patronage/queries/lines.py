"""Queries on source files and raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cleaning, deliveries, overview
from patronage.plans.ingest import ingest_files
from patronage.plans.preprocess import quarantine
from patronage.plans.replay import replay_quarantine, split_lines
from patronage.queries.inputs import VALID_LINES_CTE, kept_lines, get_input_path, table
from patronage.session import get_unique_folder
from patronage.sources import files
from patronage.sources.schemas import INVOICE_FILES, INVOICE_LINES

FURTHER_DATE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm:ss",
    "d/M/yyyy H:mm",
)


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file's header for the required columns and report missing or extra ones."""
    return deliveries.check_headers(table(spark, data_dir, INVOICE_FILES))


def ingest_invoice_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid CSV exports into a single raw table and return it."""
    return ingest_files(
        spark,
        get_input_path(data_dir, INVOICE_FILES),
        get_unique_folder(spark, "ingest"),
    ).table


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, uncancelled purchase lines that have a customer ID, with typed columns and line amounts."""
    return kept_lines(spark, data_dir)


CLEAN_INVOICE_LINES_SQL = f"WITH {VALID_LINES_CTE} SELECT * FROM kept"


def rejection_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected by each cleaning rule in order, and report the percentage retained."""
    return cleaning.waterfall(
        cleaning.count_outcomes(table(spark, data_dir, INVOICE_LINES))
    )


REJECTION_WATERFALL_SQL = f"""
WITH {VALID_LINES_CTE},
steps(reason, step_no) AS (
    VALUES ('cancelled', 1), ('null_customer', 2), ('invalid_date', 3), ('invalid_numeric', 4),
        ('non_positive', 5), ('kept', 6)),
counted AS (
    SELECT steps.reason, step_no, count(classified.reason) AS n_lines
    FROM steps LEFT JOIN classified ON steps.reason = classified.reason GROUP BY ALL)
SELECT *,
    (sum(n_lines) OVER () - sum(if(reason = 'kept', 0, n_lines)) OVER (ORDER BY step_no))::BIGINT AS n_remaining,
    100 * n_lines / nullif(sum(n_lines) OVER (), 0) AS pct_of_input
FROM counted
"""


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines unchanged, with their rejection reason, so they can be fixed upstream."""
    return quarantine(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "quarantine"),
    ).table


QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT * EXCLUDE (t, q, p) FROM classified WHERE reason <> 'kept'
"""


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsable dates and numbers that would fail a strict run. An empty result means the check passed."""
    return cleaning.unparsable_values(table(spark, data_dir, INVOICE_LINES))


STRICT_INPUT_CHECK_SQL = f"""
WITH {VALID_LINES_CTE},
candidates AS (SELECT * FROM classified WHERE reason NOT IN ('cancelled', 'null_customer')),
offences(column_name, raw_value, loaded_at) AS (
    SELECT 'invoice_date', invoice_date, loaded_at FROM candidates WHERE t IS NULL
    UNION ALL SELECT 'quantity', quantity, loaded_at FROM candidates WHERE q IS NULL
    UNION ALL SELECT 'price', price, loaded_at FROM candidates WHERE p IS NULL)
SELECT column_name, raw_value, count(*) AS n_lines, min(loaded_at) AS first_loaded_at
FROM offences WHERE raw_value <> '' GROUP BY ALL
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid lines: date range, row count, revenue, distinct customers, invoices, products and countries."""
    return overview.summarize_lines(kept_lines(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT min(invoice_date) AS first_time, max(invoice_date) AS last_time,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_invoices,
    count(DISTINCT stock_code) AS n_products, count(DISTINCT country) AS n_countries,
    count(*) AS n_lines, coalesce(sum(total_amount), 0) AS revenue
FROM kept
"""


def country_month_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, revenue and distinct customers, invoices and products by country and invoice month."""
    return overview.summarize_by_country_and_month(kept_lines(spark, data_dir))


COUNTRY_MONTH_OVERVIEW_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT country, date_trunc('month', invoice_date)::DATE AS invoice_month,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_invoices,
    count(DISTINCT stock_code) AS n_products, count(*) AS n_lines, sum(total_amount) AS revenue
FROM kept GROUP BY ALL
"""


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, invoice and product counts per month and overall, without shuffling the values."""
    return overview.approx_summary_by_month(kept_lines(spark, data_dir))


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest valid lines as a deterministic spot check of the parsing."""
    return overview.earliest_lines(kept_lines(spark, data_dir))


PREVIEW_LINES_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT invoice, customer_id, quantity, price, total_amount, invoice_date
FROM kept ORDER BY invoice_date, invoice NULLS FIRST, customer_id, quantity, price LIMIT 3
"""


def replay_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined lines, retry invalid dates with four fallback formats, and return the outcomes."""
    output_dir = get_unique_folder(spark, "replay")
    split_lines(spark, get_input_path(data_dir, INVOICE_LINES), output_dir)
    valid_path = files.join(output_dir, "kept_lines")
    quarantine_path = files.join(output_dir, "quarantined_lines")
    return replay_quarantine(
        spark, valid_path, quarantine_path, output_dir, FURTHER_DATE_FORMATS
    ).table
