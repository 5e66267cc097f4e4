"""Retention analysis queries for web customers."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import retention, tiers
from patronage.operators.target import with_target
from patronage.queries.inputs import (
    THRESHOLDS_TEMPLATE,
    TIER_TEMPLATE,
    WEB_CUSTOMERS_CTE,
    kept_lines,
    load_web_customers,
)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web customer's recency, order count and spend from 1 to 5 for rule-based RFM segmentation."""
    return retention.rfm_scores(load_web_customers(spark, data_dir))


SCORE_TEMPLATE = """
(SELECT count(*) + 1
 FROM (SELECT unnest(quantile_cont(({merit})::DOUBLE, [0.2, 0.4, 0.6, 0.8])) AS cut FROM customers)
 WHERE cut < {merit})::INT"""

RFM_SCORES_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT customer_id, {SCORE_TEMPLATE.format(merit="-recency")} AS recency_score,
    {SCORE_TEMPLATE.format(merit="number_of_orders")} AS orders_score,
    {SCORE_TEMPLATE.format(merit="round(total_purchase_amount, 2)")} AS spend_score
FROM customers
"""


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back list: repeat customers inactive for over twice their mean order interval, with their tier."""
    overdue_df = retention.overdue_customers(
        tiers.with_tiers(with_target(load_web_customers(spark, data_dir)), "clv")
    )
    return overdue_df.select(
        "customer_id",
        "clv_segment",
        "total_purchase_amount",
        "usual_gap_days",
        "recency",
    )


OVERDUE_CUSTOMERS_SQL = f"""
WITH {WEB_CUSTOMERS_CTE}
SELECT customer_id, {TIER_TEMPLATE.format(score="clv")} AS clv_segment, total_purchase_amount,
    tenure / (number_of_orders - 1) AS usual_gap_days, recency
FROM customers, (SELECT {THRESHOLDS_TEMPLATE.format(score="clv")} FROM customers)
WHERE number_of_orders > 1 AND recency > 2 * usual_gap_days
"""


def cohort_value_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each monthly cohort, for comparison with predictions."""
    return retention.cohort_value_curves(kept_lines(spark, data_dir))


COHORT_VALUE_CURVES_SQL = f"""
WITH {WEB_CUSTOMERS_CTE},
members AS (
    SELECT customer_id, date_trunc('month', first_purchase)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
        count(DISTINCT customer_id) AS n_active, sum(total_amount) AS revenue, cohort_size
    FROM kept JOIN members USING (customer_id) GROUP BY ALL),
calendar AS (
    SELECT cohort_month, unnest(generate_series(0, date_diff('month', cohort_month, latest)))::INT AS months_since,
        cohort_size
    FROM (SELECT DISTINCT cohort_month, cohort_size FROM members), (SELECT max(invoice_date) AS latest FROM kept)),
curves AS (
    SELECT cohort_month, months_since, coalesce(n_active, 0) AS n_active, coalesce(revenue, 0) AS revenue, cohort_size
    FROM calendar LEFT JOIN activity USING (cohort_month, months_since, cohort_size))
SELECT *, 100 * n_active / cohort_size AS active_pct,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM curves
"""
