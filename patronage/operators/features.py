"""Aggregate valid invoice lines into recency, frequency and monetary (RFM) features per customer.

Lines are aggregated by customer and invoice, then by customer. Both stages use map-side partial aggregation,
so a skewed customer with a third of all lines is distributed by invoice and reaches its final task as one row
per upstream task. Totals can be re-aggregated, which the incremental and streaming jobs rely on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or_null
from patronage.functions.utc import whole_days_between
from patronage.operators.target import with_target
from patronage.session import checkpoint
from patronage.vocabulary import FEATURES, METRICS

DAYS_PER_YEAR = 365.25

# Columns whose low-order bits depend on the order in which line amounts are summed.
SUMMED_COLUMNS = (
    "total_purchase_amount",
    "avg_order_value",
    "monetary_value",
    "clv",
    "future_spend",
)

TOTALS = (
    "total_purchase_amount",
    "total_transactions",
    "first_purchase",
    "last_purchase",
)
TOTALS_DDL = "total_purchase_amount double, total_transactions bigint, first_purchase timestamp, last_purchase timestamp"
CUSTOMER_TOTALS_DDL = f"customer_id bigint, number_of_orders bigint, {TOTALS_DDL}"


def line_totals(counted: str = "*") -> list[Column]:
    """Return expressions that aggregate valid lines into totals. The line count skips rows where `counted` is null."""
    return [
        F.sum("total_amount").alias("total_purchase_amount"),
        F.count(counted).alias("total_transactions"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    ]


def merged_totals() -> list[Column]:
    """Return expressions that re-aggregate totals to a coarser grain."""
    return [
        F.sum("total_purchase_amount").alias("total_purchase_amount"),
        F.sum("total_transactions").alias("total_transactions"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]


def invoice_totals(valid_lines: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute the `TOTALS` per customer and invoice. A customer's lines with a null invoice form one row."""
    return valid_lines.groupBy("customer_id", "invoice", *extra_keys).agg(
        *line_totals()
    )


def customer_totals(invoices: DataFrame) -> DataFrame:
    """Compute totals and `number_of_orders` per customer. Expects one row per customer and invoice."""
    return invoices.groupBy("customer_id").agg(
        F.count("invoice").alias("number_of_orders"), *merged_totals()
    )


def latest_purchase(totals: DataFrame) -> Column:
    """Return the latest purchase timestamp as a literal. Recency is relative to this, not to the current time."""
    micros = totals.agg(F.max(F.unix_micros("last_purchase"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def with_metrics(totals: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add the remaining metrics to customer totals. Without `as_of`, `totals` is read twice and should be persisted.

    `avg_order_value` is the mean amount per line, not per invoice.
    """
    as_of = latest_purchase(totals) if as_of is None else as_of
    amount = finite_or_null("total_purchase_amount")
    tenure = whole_days_between("first_purchase", "last_purchase") + 1
    return totals.withColumns(
        {
            "total_purchase_amount": amount,
            "avg_order_value": amount / F.col("total_transactions"),
            "recency": whole_days_between("last_purchase", as_of),
            "tenure": tenure,
            "frequency": F.col("number_of_orders") / tenure,
        }
    )


def metrics_from_invoices(invoices: DataFrame) -> DataFrame:
    """Compute the seven metrics per customer. Totals are checkpointed so later passes do not rescan the lines."""
    return with_metrics(checkpoint(customer_totals(invoices))).select(
        "customer_id", *METRICS
    )


def customer_metrics(valid_lines: DataFrame) -> DataFrame:
    """Compute the seven metrics for every customer with at least one valid line."""
    return metrics_from_invoices(invoice_totals(valid_lines))


def customer_metrics_with_country(valid_lines: DataFrame) -> DataFrame:
    """Compute the metrics plus each customer's latest non-null `country`. Ties go to the value that sorts first."""
    sort_key = F.struct((-F.unix_micros("last_purchase")).alias("age"), "country")
    totals = (
        invoice_totals(valid_lines, "country")
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("country").isNotNull(), sort_key))["country"].alias(
                "country"
            ),
            F.count_distinct("invoice").alias("number_of_orders"),
            *merged_totals(),
        )
    )
    return with_metrics(checkpoint(totals)).select("customer_id", "country", *METRICS)


def with_derived_features(metrics: DataFrame) -> DataFrame:
    """Add days per order, orders per year and `monetary_value`, a copy of `total_purchase_amount`."""
    return metrics.withColumns(
        {
            "avg_days_between_orders": F.col("tenure")
            / _clip_lower("number_of_orders", 1),
            "total_orders_per_tenure": F.col("frequency") * DAYS_PER_YEAR,
            "monetary_value": F.col("total_purchase_amount"),
        }
    )


def training_table(valid_lines: DataFrame) -> DataFrame:
    """Build the training table with all ten features and the CLV target per customer."""
    customers = with_target(with_derived_features(customer_metrics(valid_lines)))
    return customers.select("customer_id", *FEATURES, "recency_adjusted", "clv")


def with_stable_sums(customers: DataFrame) -> DataFrame:
    """Round any `SUMMED_COLUMNS` in a freshly aggregated customer table to single precision.

    The low-order bits of a sum of doubles depend on row order, and a tree can split differently on those bits.
    Rounding makes the trained model independent of that order. Values that overflow a float are left unchanged.
    """
    columns = [name for name in SUMMED_COLUMNS if name in customers.columns]
    rounded = {
        name: finite_or_null(F.col(name).cast("float")).cast("double")
        for name in columns
    }
    return customers.withColumns(
        {name: F.coalesce(value, name) for name, value in rounded.items()}
    )


def sanitize_metrics(metrics: DataFrame) -> DataFrame:
    """Prepare metrics for storage: replace NaN and infinity, clip invalid day counts and add two derived features."""
    sanitized = metrics.withColumns(
        {
            "total_purchase_amount": finite_or_null("total_purchase_amount"),
            "avg_order_value": finite_or_null("avg_order_value"),
            "recency": _clip_lower("recency", 0),
            "tenure": _clip_lower("tenure", 1),
            "frequency": F.coalesce(finite_or_null("frequency"), F.lit(0.0)),
        }
    )
    return with_derived_features(sanitized).select(
        "customer_id", *METRICS, "avg_days_between_orders", "monetary_value"
    )


def _clip_lower(name: str, lower_bound: int) -> Column:
    """Clip a column to a lower bound. Unlike `greatest`, this preserves nulls."""
    return F.when(F.col(name) < lower_bound, lower_bound).otherwise(F.col(name))
