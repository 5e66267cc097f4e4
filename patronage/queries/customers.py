"""Queries that build, validate and profile customer tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import features, profiling
from patronage.operators.target import with_imputed_target, with_target
from patronage.plans.incremental import update_features
from patronage.plans.ingest import ingest_files, raw_lines
from patronage.plans.preprocess import backfill_snapshots, preprocess
from patronage.queries.inputs import (
    VALID_LINES_CTE,
    CUSTOMER_ROLLUP_TEMPLATE,
    TRAINABLE_CUSTOMERS_CTE,
    WEB_CUSTOMERS_CTE,
    kept_lines,
    get_input_path,
    table,
    load_web_customers,
)
from patronage.session import get_unique_folder
from patronage.sources.schemas import CUSTOMER_METRICS, INVOICE_FILES, INVOICE_LINES
from patronage.vocabulary import METRICS


def preprocess_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write per-customer recency, frequency and monetary (RFM) features from raw invoice lines."""
    return preprocess(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "preprocess"),
    ).table


PREPROCESS_TRANSACTIONS_JOB_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT * EXCLUDE (total_orders_per_tenure, recency_adjusted, clv) FROM featured
"""


def outlet_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write RFM features for outlet customers by ingesting and preprocessing the outlets' CSV exports."""
    output = get_unique_folder(spark, "outlets")
    ingest_files(spark, get_input_path(data_dir, INVOICE_FILES), output)
    return preprocess(spark, raw_lines(spark, output).path, output).table


def customer_features_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from raw lines, with ten features and the CLV target per customer."""
    return features.training_table(kept_lines(spark, data_dir))


CUSTOMER_FEATURES_WITH_TARGET_SQL = f"WITH {WEB_CUSTOMERS_CTE} SELECT * FROM featured"


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of the five customers with the lowest IDs, as a deterministic spot check."""
    return profiling.first_customers(load_web_customers(spark, data_dir))


PREVIEW_CUSTOMERS_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT * EXCLUDE (first_purchase, last_purchase, clv) FROM customers ORDER BY customer_id LIMIT 5
"""


def customer_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the customer base from raw lines."""
    return profiling.summarize_customers(load_web_customers(spark, data_dir))


CUSTOMER_METRIC_SUMMARY_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT count(*) AS n_customers, avg(total_purchase_amount) AS mean_total,
    median(total_purchase_amount) AS median_total, avg(avg_order_value) AS mean_order_value,
    avg(number_of_orders) AS mean_orders, avg(recency) AS mean_recency, avg(tenure) AS mean_tenure,
    avg(frequency) AS mean_frequency
FROM customers
"""


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of spend, orders, recency and tenure from raw lines, with a rank error of at most 0.1%."""
    return profiling.approx_quartiles(
        load_web_customers(spark, data_dir), profiling.KEY_METRICS
    )


DESCRIPTION_TEMPLATE = """
SELECT metric, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM (
    SELECT metric, if(isfinite(number), number, NULL) AS x
    FROM {customers} UNPIVOT INCLUDE NULLS (number FOR metric IN ({columns})))
GROUP BY metric
"""


def describe_web_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, with exact quartiles, for each metric and the CLV target from raw lines."""
    return profiling.describe(
        with_target(load_web_customers(spark, data_dir)), [*METRICS, "clv"]
    )


DESCRIBE_WEB_CUSTOMERS_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
{DESCRIPTION_TEMPLATE.format(customers="customers", columns=", ".join([*METRICS, "clv"]))}
"""


def describe_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, with exact quartiles, for each `customer_metrics` metric and the CLV target."""
    return profiling.describe(
        with_target(table(spark, data_dir, CUSTOMER_METRICS)), [*METRICS, "clv"]
    )


DESCRIBE_CUSTOMER_METRICS_SQL = f"""
WITH {TRAINABLE_CUSTOMERS_CTE}
{DESCRIPTION_TEMPLATE.format(customers="labelled", columns=", ".join([*METRICS, "clv"]))}
"""


def customer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values in each column of `customer_metrics`."""
    return profiling.null_profile(table(spark, data_dir, CUSTOMER_METRICS))


CUSTOMER_NULL_PROFILE_SQL = f"""
SELECT column_name, count(*) AS n_rows, count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing,
    count(*) FILTER (isinf(x)) AS n_infinite
FROM customer_metrics UNPIVOT INCLUDE NULLS (x FOR column_name IN (customer_id, {", ".join(METRICS)}))
GROUP BY column_name
"""


def customer_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of `customer_metrics` that fail the data quality checks on amount, orders and recency."""
    return profiling.quality_checks(table(spark, data_dir, CUSTOMER_METRICS))


CUSTOMER_QUALITY_CHECKS_SQL = """
WITH counted(check_name, n_customers) AS (
    SELECT 'non_positive_amount', count(*) FROM customer_metrics WHERE total_purchase_amount <= 0
    UNION ALL SELECT 'no_orders', count(*) FROM customer_metrics WHERE number_of_orders <= 0
    UNION ALL SELECT 'negative_recency', count(*) FROM customer_metrics WHERE recency < 0)
SELECT *, n_customers = 0 AS passed FROM counted
"""


def repair_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize non-finite and out-of-range values in `customer_metrics` and add the derived metrics."""
    return features.sanitize_metrics(table(spark, data_dir, CUSTOMER_METRICS))


REPAIR_CUSTOMER_METRICS_SQL = """
WITH repaired AS (
    SELECT * REPLACE (
        if(isfinite(total_purchase_amount), total_purchase_amount, NULL) AS total_purchase_amount,
        if(isfinite(avg_order_value), avg_order_value, NULL) AS avg_order_value,
        if(recency < 0, 0, recency) AS recency,
        if(tenure < 1, 1, tenure) AS tenure,
        if(isfinite(frequency), frequency, 0) AS frequency)
    FROM customer_metrics)
SELECT *, tenure / if(number_of_orders < 1, 1, number_of_orders) AS avg_days_between_orders,
    total_purchase_amount AS monetary_value
FROM repaired
"""


def clv_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CLV target for each row of `customer_metrics`, imputing infinite values with the median."""
    customers_df = with_imputed_target(table(spark, data_dir, CUSTOMER_METRICS))
    return customers_df.select("customer_id", "recency_adjusted", "clv")


CLV_TARGET_SQL = f"""
WITH {TRAINABLE_CUSTOMERS_CTE},
raw AS (SELECT customer_id, recency, if(isnan(clv), NULL, clv) AS x FROM labelled),
middle AS (SELECT median(x) AS m FROM raw)
SELECT customer_id, if(recency = 0, 1, recency) AS recency_adjusted,
    if(isinf(x), if(isfinite(m), m, NULL), x) AS clv
FROM raw, middle
"""


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of each customer's metrics and CLV target."""
    return backfill_snapshots(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "snapshots"),
    ).table


MONTHLY_FEATURE_SNAPSHOTS_SQL = f"""
WITH {VALID_LINES_CTE},
months AS (SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS snapshot_month FROM kept)
SELECT * EXCLUDE (first_purchase, last_purchase)
FROM months, LATERAL ({CUSTOMER_ROLLUP_TEMPLATE.format(lines="kept WHERE invoice_date < snapshot_month + INTERVAL 1 MONTH")})
"""


def incremental_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert customer features from lines batched by load quarter, and return the result."""
    return update_features(
        spark,
        get_input_path(data_dir, INVOICE_LINES),
        get_unique_folder(spark, "feature_store"),
    ).table


INCREMENTAL_FEATURE_UPSERT_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT * EXCLUDE (first_purchase, last_purchase, clv) FROM customers
"""
