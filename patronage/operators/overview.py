"""Summary statistics for valid invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import sum_or_zero
from patronage.functions.utc import utc_month
from patronage.operators import features

ALL_PERIODS = "all"

# A theta sketch keeps the 2^14 smallest hashes: it is exact up to that count and has a 0.8% standard error beyond.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice",
    "products": "stock_code",
}


def distinct_counts() -> list[Column]:
    """Return exact distinct-count expressions. Spark shuffles by the counted value, which spreads skewed groups."""
    return [
        F.count_distinct(column).alias(f"n_{name}")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]


def summarize_lines(valid_lines: DataFrame) -> DataFrame:
    """Return one row with the date range, distinct customers, invoices, products and countries, lines and revenue.

    Spark expands each row once per distinct count, so lines are pre-aggregated by invoice and by product and country.
    """
    grouping_sets = [["customer_id", "invoice"], ["stock_code", "country"]]
    totals = valid_lines.groupingSets(
        grouping_sets, *grouping_sets[0], *grouping_sets[1]
    ).agg((F.grouping("invoice") == 0).alias("is_invoice"), *features.line_totals())
    return summarize_totals(totals, counts=F.col("is_invoice"))


def summarize_totals(totals: DataFrame, counts: Column) -> DataFrame:
    """Compute the `summarize_lines` result from `features.line_totals` aggregated over several grouping sets.

    `counts` is a predicate selecting the grouping set that includes each line exactly once.
    """
    return totals.agg(
        F.min(F.when(counts, F.col("first_purchase"))).alias("first_time"),
        F.max(F.when(counts, F.col("last_purchase"))).alias("last_time"),
        *distinct_counts(),
        F.count_distinct("country").alias("n_countries"),
        sum_or_zero(F.when(counts, F.col("total_transactions"))).alias("n_lines"),
        sum_or_zero(F.when(counts, F.col("total_purchase_amount"))).alias("revenue"),
    )


def summarize_by_country_and_month(valid_lines: DataFrame) -> DataFrame:
    """Compute distinct counts, line count and revenue per country (including null) and invoice month."""
    month = utc_month("invoice_date").alias("invoice_month")
    return valid_lines.groupBy("country", month).agg(
        *distinct_counts(), *_volume_aggregates()
    )


def approx_summary_by_month(valid_lines: DataFrame) -> DataFrame:
    """Compute exact line count and revenue with approximate distinct counts, per month and overall.

    Only fixed-size sketches are shuffled, and the overall row is merged from the monthly ones. A merged theta
    sketch depends only on the set of values, so duplicates, order and partitioning do not affect the estimates.
    """
    sketches = [
        F.theta_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    monthly_df = valid_lines.groupBy(utc_month("invoice_date").alias("month")).agg(
        *_volume_aggregates(), *sketches
    )
    periods = F.array(
        F.substring(F.col("month").cast("string"), 1, len("yyyy-MM")),
        F.lit(ALL_PERIODS),
    )
    placeholder_df = valid_lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_PERIODS).alias("time_period")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        monthly_df.withColumn("time_period", F.explode(periods))
        .unionByName(
            placeholder_df, allowMissingColumns=True
        )  # Emit the overall row even for empty input.
        .groupBy("time_period")
        .agg(
            sum_or_zero("n_lines").alias("n_lines"),
            sum_or_zero("revenue").alias("revenue"),
            *estimates,
        )
    )


def earliest_lines(valid_lines: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` lines by invoice time as a deterministic spot check."""
    columns = ["invoice", "customer_id", "quantity", "price", "total_amount"]
    return (
        valid_lines.select(*columns, "invoice_date")
        .orderBy("invoice_date", *columns)
        .limit(n)
    )


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("n_lines"), sum_or_zero("total_amount").alias("revenue")]
