"""Build the customer features, monthly snapshots and quarantine tables from raw invoice lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import EmptyInputError
from patronage.functions.parsing import DATE_FORMATS
from patronage.functions.utc import utc_month
from patronage.operators import cleaning, features, history, profiling
from patronage.operators.digest import LineDigest
from patronage.plans.report import JobResult, finalize_job
from patronage.sources.schemas import INVOICE_LINES, invoice_lines
from patronage.sources.tables import read_table, table_path, write_table
from patronage.vocabulary import METRICS


def require_valid_lines(valid_df: DataFrame, lines: str) -> None:
    """Raise `EmptyInputError` if `valid_df`, any DataFrame derived from the valid lines, is empty."""
    if valid_df.isEmpty():
        raise EmptyInputError(f"No line of {lines} is a valid purchase")


def preprocess(
    spark: SparkSession,
    lines: str,
    output: str,
    file_format: str = "parquet",
    date_formats: Sequence[str] = DATE_FORMATS,
    text_ids: bool = False,
) -> JobResult:
    """Clean and aggregate the lines in a single scan, and write `customer_features`.

    The report includes rejection counts per rule, a summary of the valid lines and data quality checks on the features.
    """
    digest = LineDigest.of(
        read_table(spark, lines, invoice_lines(text_ids)), date_formats
    )
    require_valid_lines(digest.invoices(), lines)
    customers_df = features.sanitize_metrics(
        features.metrics_from_invoices(digest.invoices())
    )
    output_df = write_table(customers_df, output, "customer_features", file_format)
    return finalize_job(
        "preprocess",
        output,
        output_df,
        rejections=lambda: cleaning.waterfall(digest.outcomes()),
        kept_lines=digest.overview,
        missing_values=lambda: profiling.null_profile(output_df),
        rule_violations=lambda: profiling.quality_checks(output_df),
        metrics=lambda: profiling.describe(output_df, METRICS),
        first_customers=lambda: profiling.first_customers(output_df),
    )


def quarantine(
    spark: SparkSession,
    lines: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> JobResult:
    """Write the lines that fail validation to `quarantined_lines`, unchanged and with their rejection reason."""
    rejected_df = cleaning.rejected_lines(
        read_table(spark, lines, INVOICE_LINES), date_formats
    )
    output_df = write_table(rejected_df, output, "quarantined_lines")
    return finalize_job(
        "quarantine",
        output,
        output_df,
        reasons=output_df.groupBy("reason").agg(F.count("*").alias("n_lines")),
    )


def backfill_snapshots(
    spark: SparkSession,
    lines: str,
    output: str,
    months: Sequence[date] = (),
    date_formats: Sequence[str] = DATE_FORMATS,
) -> JobResult:
    """Write month-end features to `feature_snapshots`, partitioned by month.

    Dynamic partition overwrite replaces only the months written: all by default, or those of the dates in `months`.
    """
    valid_df = cleaning.clean_lines(
        read_table(spark, lines, INVOICE_LINES), date_formats
    )
    if target_months := [day.replace(day=1) for day in months]:
        lines_to_date_df = valid_df.filter(
            utc_month("invoice_date") <= max(target_months)
        )
        snapshots_df = history.monthly_snapshots(lines_to_date_df).filter(
            F.col("snapshot_month").isin(target_months)
        )
    else:
        snapshots_df = history.monthly_snapshots(valid_df)
    path = table_path(output, "feature_snapshots")
    writer = snapshots_df.hint("rebalance", "snapshot_month").write.partitionBy(
        "snapshot_month"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    output_df = (
        spark.read.schema(snapshots_df.schema)
        .parquet(path)
        .select(snapshots_df.columns)
    )
    return finalize_job("snapshots", output, output_df, months=list(months) or "all")
