"""Point-in-time customer metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import sum_or_zero
from patronage.functions.utc import MICROS_PER_DAY, micros_between, utc_month
from patronage.operators import features
from patronage.operators.target import with_target
from patronage.session import checkpoint, create_literal_df
from patronage.vocabulary import METRICS

HORIZON_DAYS = 90


def split_at_cutoff(
    valid_lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each customer's metrics as of `horizon_days` before the latest purchase, plus post-cutoff totals.

    Later purchases appear only in `future_spend` and `future_lines`. Customers first seen after the cutoff are dropped.
    """
    purchases = checkpoint(features.invoice_totals(valid_lines, "invoice_date"))
    is_past = (
        micros_between("invoice_date", features.latest_purchase(purchases))
        >= horizon_days * MICROS_PER_DAY
    )
    totals = (
        purchases.select(
            "customer_id",
            *[
                F.when(is_past, F.col(name)).alias(name)
                for name in ("invoice", *features.TOTALS)
            ],
            F.when(~is_past, F.col("total_purchase_amount")).alias("future_spend"),
            F.when(~is_past, F.col("total_transactions")).alias("future_lines"),
        )
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice").alias("number_of_orders"),
            *features.merged_totals(),
            sum_or_zero("future_spend").alias("future_spend"),
            sum_or_zero("future_lines").alias("future_lines"),
        )
        .filter(F.col("total_transactions") > 0)
    )
    return features.with_metrics(checkpoint(totals)).select(
        "customer_id", *METRICS, "future_spend", "future_lines"
    )


def monthly_snapshots(valid_lines: DataFrame) -> DataFrame:
    """Compute the metrics and target of every customer to date, at the end of each month that has data.

    The lines are scanned once. Running totals are computed over each customer's active months and forward-filled
    through inactive months, so the cost scales with the output size rather than with lines * months.
    """
    activity = checkpoint(_monthly_activity(valid_lines))
    month_index = _build_month_index(activity)
    month_no = F.col("month_no")
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    running_totals = activity.join(month_index, "month").select(
        "customer_id",
        "month_no",
        "last_purchase",
        F.min("first_purchase").over(customer_window).alias("first_purchase"),
        *[
            F.sum(name).over(customer_window).alias(name)
            for name in (
                "total_purchase_amount",
                "total_transactions",
                "number_of_orders",
            )
        ],
        F.coalesce(F.lead(month_no).over(customer_window) - 1, "n_months").alias(
            "valid_through"
        ),
    )
    forward_filled = running_totals.withColumn(
        "month_no", F.explode(F.sequence(month_no, "valid_through"))
    )
    customers = with_target(
        features.with_metrics(
            forward_filled.join(month_index, "month_no"), as_of=F.col("as_of")
        )
    )
    return customers.select(
        F.col("month").alias("snapshot_month"), "customer_id", *METRICS, "clv"
    )


def _build_month_index(activity: DataFrame) -> DataFrame:
    """Number the months that have data consecutively, so an outlier date centuries away adds only one row.

    Years have four digits, which bounds this broadcast table at 120,000 rows.
    """
    month_ends = activity.groupBy("month").agg(
        F.max(F.unix_micros("last_purchase")).alias("end")
    )
    sorted_ends = sorted(row.end for row in month_ends.select("end").collect())
    rows = [
        (month_no, len(sorted_ends), end)
        for month_no, end in enumerate(sorted_ends, start=1)
    ]
    month_index = create_literal_df(
        activity.sparkSession, rows, "month_no int, n_months int, end bigint"
    )
    as_of = F.timestamp_micros("end")
    return F.broadcast(
        month_index.withColumns({"as_of": as_of, "month": utc_month(as_of)})
    )


def _monthly_activity(valid_lines: DataFrame) -> DataFrame:
    """Compute totals per customer and month. An invoice counts as an order only in the month of its first line."""
    totals = (
        valid_lines.withColumn("month", utc_month("invoice_date"))
        .groupingSets(
            [["customer_id", "month"], ["customer_id", "invoice"]],
            "customer_id",
            "month",
            "invoice",
        )
        .agg(*features.line_totals())
    )
    return (
        totals.select(
            "customer_id",
            "invoice",
            *[
                F.when(F.col("month").isNotNull(), F.col(name)).alias(name)
                for name in features.TOTALS
            ],
            F.coalesce("month", utc_month("first_purchase")).alias("month"),
        )
        .groupBy("customer_id", "month")
        .agg(F.count("invoice").alias("number_of_orders"), *features.merged_totals())
    )
