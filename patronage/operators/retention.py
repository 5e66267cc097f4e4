"""Customer retention analysis: RFM scores, overdue customers and cohort value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import bucket_index, percent
from patronage.functions.utc import utc_month
from patronage.operators.quantiles import column_quantiles
from patronage.session import checkpoint

QUINTILES = (0.2, 0.4, 0.6, 0.8)


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each customer's recency, orders and spend from 1 (worst) to 5 (best) by exact quintile.

    A value on a quintile boundary gets the lower score, so the many single-order customers all score 1. Spend is
    rounded to cents first, since equal totals can differ by floating-point error.
    """
    lower_is_better = metrics.select(
        "customer_id",
        "recency",
        F.negative("number_of_orders").alias("orders"),
        F.negative(F.round("total_purchase_amount", 2)).alias("spend"),
    )
    quintiles = column_quantiles(
        lower_is_better, ["recency", "orders", "spend"], QUINTILES
    )

    def score_metric(name: str) -> Column:
        quintile_index = bucket_index(F.col(name), quintiles[name].values)
        return F.when(
            F.col(name).isNotNull(), len(QUINTILES) + 1 - quintile_index
        ).alias(f"{name}_score")

    return lower_is_better.select("customer_id", *map(score_metric, quintiles))


def overdue_customers(customers: DataFrame, gap_factor: float = 2.0) -> DataFrame:
    """Return repeat customers inactive for more than `gap_factor` times their `usual_gap_days` between orders."""
    gap = F.when(
        F.col("number_of_orders") > 1,
        F.try_divide("tenure", F.col("number_of_orders") - 1),
    )
    return customers.withColumn("usual_gap_days", gap).filter(
        F.col("recency") > gap_factor * F.col("usual_gap_days")
    )


def cohort_value_curves(valid_lines: DataFrame) -> DataFrame:
    """Compute active customers and cumulative value per customer by first-purchase month and cohort age.

    Each curve has a row for every month up to the latest in the data. Months without purchases carry the value forward.
    """
    monthly_revenue = valid_lines.groupBy(
        "customer_id", utc_month("invoice_date").alias("month")
    ).agg(F.sum("total_amount").alias("revenue"))
    # Partitions of both windows hold one row per month, regardless of lines per customer or cohort size.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    activity = checkpoint(
        monthly_revenue.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
    )

    def get_cohort_age(month: Column) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    month_offsets = F.sequence(
        F.lit(0),
        get_cohort_age(F.lit(activity.agg(F.max("month")).first()[0]).cast("date")),
    )
    calendar = (
        activity.select("cohort_month")
        .distinct()
        .withColumn("months_since", F.explode(month_offsets))
    )
    cohort_size = F.first("n_active").over(cumulative_window)
    return (
        calendar.join(
            activity.withColumn("months_since", get_cohort_age(F.col("month"))),
            calendar.columns,
            "left",
        )
        .drop("month")
        .fillna(0, ["n_active", "revenue"])
        .withColumns(
            {
                "cohort_size": cohort_size,
                "active_pct": percent("n_active", cohort_size),
                "value_per_customer": F.sum("revenue").over(cumulative_window)
                / cohort_size,
            }
        )
    )
