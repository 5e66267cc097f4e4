"""Input table loaders and transformations shared by the queries, with their SQL equivalents."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patronage.models.value_model import MANIFEST
from patronage.operators import cleaning, features, tiers
from patronage.operators.target import get_trainable_customers
from patronage.plans.modelling import train_model
from patronage.session import get_session_folder
from patronage.sources import files
from patronage.sources.schemas import (
    CUSTOMER_METRICS,
    CUSTOMER_SCORES,
    INVOICE_LINES,
    TableSpec,
)
from patronage.sources.tables import read_table, signature, table_path
from patronage.vocabulary import METRICS


def get_input_path(data_dir: str, spec: TableSpec) -> str:
    return table_path(data_dir, spec.name)


def table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, get_input_path(data_dir, spec), spec)


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(table(spark, data_dir, INVOICE_LINES))


VALID_LINES_CTE = r"""
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d *')
               OR regexp_full_match(invoice_date, ' *\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d *')
             THEN try_strptime(trim(invoice_date, ' '), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M']) END AS t,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(quantity AS DOUBLE) END AS q,
        CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(price AS DOUBLE) END AS p
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM invoice_lines)),
parsed AS (
    SELECT * REPLACE (if(year(t) > 0, t, NULL) AS t, if(isfinite(q), q, NULL) AS q, if(isfinite(p), p, NULL) AS p)
    FROM numbers),
classified AS (
    SELECT *,
        CASE WHEN starts_with(invoice, 'C') THEN 'cancelled'
             WHEN customer_id IS NULL THEN 'null_customer'
             WHEN t IS NULL THEN 'invalid_date'
             WHEN q IS NULL OR p IS NULL THEN 'invalid_numeric'
             WHEN q <= 0 OR p <= 0 THEN 'non_positive'
             ELSE 'kept' END AS reason
    FROM parsed),
kept AS (
    SELECT invoice, stock_code, description, q AS quantity, t AS invoice_date, p AS price, customer_id, country,
        loaded_at, q * p AS total_amount
    FROM classified WHERE reason = 'kept')"""


def load_web_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven metrics for each customer in the valid invoice lines."""
    return features.customer_metrics(kept_lines(spark, data_dir))


CUSTOMER_ROLLUP_TEMPLATE = """
    SELECT *, avg_order_value * number_of_orders * (tenure / greatest(recency, 1)) AS clv
    FROM (
        SELECT customer_id,
            sum(total_amount) AS total_purchase_amount,
            avg(total_amount) AS avg_order_value,
            count(*) AS total_transactions,
            count(DISTINCT invoice) AS number_of_orders,
            date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
            date_sub('day', min(invoice_date), max(invoice_date)) + 1 AS tenure,
            number_of_orders / tenure AS frequency,
            min(invoice_date) AS first_purchase,
            max(invoice_date) AS last_purchase
        FROM {lines} GROUP BY customer_id)"""

WEB_CUSTOMERS_CTE = f"""{VALID_LINES_CTE},
customers AS ({CUSTOMER_ROLLUP_TEMPLATE.format(lines="kept")}),
featured AS (
    SELECT * EXCLUDE (first_purchase, last_purchase, clv),
        tenure / greatest(number_of_orders, 1) AS avg_days_between_orders,
        frequency * 365.25 AS total_orders_per_tenure,
        total_purchase_amount AS monetary_value,
        greatest(recency, 1) AS recency_adjusted,
        clv
    FROM customers)"""


def load_trainable_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of `customer_metrics` whose metrics and target are all finite."""
    return get_trainable_customers(table(spark, data_dir, CUSTOMER_METRICS))


TRAINABLE_CUSTOMERS_CTE = f"""
labelled AS (
    SELECT *, avg_order_value * number_of_orders * (tenure / if(recency = 0, 1, recency)) AS clv
    FROM customer_metrics),
usable AS (SELECT * FROM labelled WHERE {" AND ".join(f"isfinite({name})" for name in (*METRICS, "clv"))})"""


def load_tiered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.with_tiers(table(spark, data_dir, CUSTOMER_SCORES))


TIER_TEMPLATE = "CASE WHEN {score} >= high THEN 'High Value' WHEN {score} >= low THEN 'Medium Value' ELSE 'Low Value' END"

THRESHOLDS_TEMPLATE = (
    "quantile_cont({score}, 0.8) AS high, quantile_cont({score}, 0.3) AS low"
)

TIERED_SCORES_CTE = f"""
tier_names AS (SELECT unnest(['High Value', 'Medium Value', 'Low Value']) AS clv_segment),
scores AS (SELECT customer_id, if(isfinite(predicted_clv), predicted_clv, NULL) AS score FROM customer_scores),
thresholds AS (SELECT {THRESHOLDS_TEMPLATE.format(score="score")} FROM scores),
tiered AS (SELECT scores.*, {TIER_TEMPLATE.format(score="score")} AS clv_segment FROM scores, thresholds)"""


def ensure_saved_model(spark: SparkSession, data_dir: str) -> str:
    """Return the path where `train_save_predict_job` saves the model for `data_dir`, training it first if missing."""
    model_path = get_model_path(spark, data_dir)
    if not files.exists(spark, files.join(model_path, MANIFEST)):
        train_model(spark, get_input_path(data_dir, CUSTOMER_METRICS), model_path)
    return model_path


def get_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return a path keyed by Spark application and training table signature, so a stale model is never reused."""
    input_signature = signature(spark, get_input_path(data_dir, CUSTOMER_METRICS))
    return get_session_folder(
        spark, f"model-{hashlib.sha256(input_signature.encode()).hexdigest()[:32]}"
    )
