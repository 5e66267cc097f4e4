"""Streaming jobs that maintain running totals of invoice lines.

Each job is a single streaming aggregation in update mode: lines are partially aggregated before the shuffle, and a
micro-batch updates state only for its own groups. Running totals never decrease, so the latest is the maximum stored.

Structured Streaming does not support exact distinct counts. Values are therefore deduplicated first, with only the
deduplication key held in state, so that each value reaches the aggregation once per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.functions.numeric import percent
from patronage.functions.utc import MICROS_PER_DAY, micros_between, utc_date
from patronage.operators import cleaning, features
from patronage.sources.schemas import INVOICE_LINES, LOADED_LINES
from patronage.sources.versioned import Rollup, VersionedTable
from patronage.streaming.job import LineStreamJob, build_update_sink
from patronage.vocabulary import METRICS

LATENESS_THRESHOLD_MICROS = MICROS_PER_DAY


class RejectionMonitor(LineStreamJob):
    """Track rejected lines per rule and the retention rate by load date. The state is one row per day."""

    _COUNTS = ("n_lines", *(f"n_{outcome}" for outcome in cleaning.OUTCOMES))

    @property
    def days(self) -> VersionedTable:
        ddl = ", ".join(
            ["load_date date", *(f"{name} bigint" for name in self._COUNTS)]
        )
        return self._table(
            "rejections_per_day",
            ddl,
            _build_latest_totals_rollup("load_date", self._COUNTS),
        )

    def read(self) -> DataFrame:
        return self.days.read().withColumn(
            "retention_pct", percent("n_kept", "n_lines")
        )

    def _writer(self) -> DataStreamWriter:
        counts = [
            F.count_if(F.col("reason") == outcome).alias(f"n_{outcome}")
            for outcome in cleaning.OUTCOMES
        ]
        classified_lines = cleaning.classify_lines(
            self._stream(LOADED_LINES), self.date_formats
        )
        by_load_date = classified_lines.groupBy(
            utc_date("loaded_at").alias("load_date")
        )
        return build_update_sink(
            by_load_date.agg(F.count("*").alias("n_lines"), *counts), self.days
        )


class CustomerFeatures(LineStreamJob):
    """Maintain purchase metrics for each customer. The state is one row per customer and one key per invoice."""

    has_large_state = True

    @property
    def totals(self) -> VersionedTable:
        max_columns = [
            "number_of_orders",
            "total_purchase_amount",
            "total_transactions",
            "last_purchase",
        ]
        rollup = _build_latest_totals_rollup(
            "customer_id", max_columns, falling=["first_purchase"]
        )
        return self._table("customer_totals", features.CUSTOMER_TOTALS_DDL, rollup)

    def read(self) -> DataFrame:
        """Derive metrics from the stored totals at read time, since any batch can change every customer's recency."""
        customers = features.with_metrics(self.totals.read())
        return customers.select(
            "customer_id", *METRICS, "first_purchase", "last_purchase"
        )

    def _writer(self) -> DataStreamWriter:
        lines = cleaning.clean_lines(self._stream(INVOICE_LINES), self.date_formats)
        totals = features.line_totals(counted="invoice_date")
        updates = _compute_running_totals(
            lines, "customer_id", totals, {"number_of_orders": "invoice"}
        )
        return build_update_sink(updates, self.totals)


class DailyOverview(LineStreamJob):
    """Maintain revenue and line, customer and invoice counts by invoice date. Late-arriving lines update past days."""

    has_large_state = True

    @property
    def days(self) -> VersionedTable:
        ddl = "invoice_day date, n_lines bigint, revenue double, n_customers bigint, n_invoices bigint, n_late bigint"
        max_columns = ["n_lines", "revenue", "n_customers", "n_invoices", "n_late"]
        return self._table(
            "daily_overview",
            ddl,
            _build_latest_totals_rollup("invoice_day", max_columns),
        )

    def read(self) -> DataFrame:
        return self.days.read()

    def _writer(self) -> DataStreamWriter:
        lines = cleaning.clean_lines(self._stream(LOADED_LINES), self.date_formats)
        lines = lines.withColumn("invoice_day", utc_date("invoice_date"))
        totals = [
            F.count("invoice_date").alias("n_lines"),
            F.sum("total_amount").alias("revenue"),
            F.count_if(
                micros_between("invoice_date", "loaded_at") > LATENESS_THRESHOLD_MICROS
            ).alias("n_late"),
        ]
        updates = _compute_running_totals(
            lines,
            "invoice_day",
            totals,
            {"n_customers": "customer_id", "n_invoices": "invoice"},
        )
        return build_update_sink(updates, self.days)


def _compute_running_totals(
    stream: DataFrame, key: str, totals: Sequence[Column], distinct: dict[str, str]
) -> DataFrame:
    """Compute running totals and distinct counts per `key`.

    The aggregates in `totals` must ignore nulls. `distinct` maps each output name to the column whose distinct
    values are counted.
    """
    pairs = [
        F.struct(F.lit(name), F.col(column).cast("string"))
        for name, column in distinct.items()
    ]
    deduplicated = (
        stream.select(
            key,
            F.inline(
                F.array(
                    *[
                        pair.cast("struct<name: string, value: string>")
                        for pair in pairs
                    ]
                )
            ),
        )
        .filter(F.col("value").isNotNull())
        .dropDuplicates()
    )
    distinct_counts = [
        F.count_if(F.col("name") == name).alias(name) for name in distinct
    ]
    return (
        stream.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(key)
        .agg(*totals, *distinct_counts)
    )


def _build_latest_totals_rollup(
    key: str, max_columns: Sequence[str], falling: Sequence[str] = ()
) -> Rollup:
    return Rollup(
        [key],
        {name: f"max({name})" for name in max_columns}
        | {name: f"min({name})" for name in falling},
    )
