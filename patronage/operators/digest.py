"""Compute all the aggregates that preprocessing needs in a single scan of the raw lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.parsing import DATE_FORMATS
from patronage.operators import cleaning, features, overview
from patronage.session import checkpoint


@dataclass(frozen=True)
class LineDigest:
    """Pre-aggregated totals per outcome and invoice, plus the distinct product and country combinations.

    Scanning and parsing the lines is the most expensive step of a run. The rejection counts, the overview and
    the customer aggregation would each repeat it; with the digest they read a small fraction of the rows.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
    ) -> "LineDigest":
        """Build the digest in one scan. Rejected lines get null keys, so they aggregate to one row per reason."""
        keys = ["customer_id", "invoice", "stock_code", "country"]
        classified = cleaning.classify_lines(lines, date_formats).select(
            "reason",
            *[
                F.when(F.col("reason") == cleaning.KEPT, F.col(key)).alias(key)
                for key in keys
            ],
            F.col("parsed_invoice_date").alias("invoice_date"),
            (F.col("parsed_quantity") * F.col("parsed_price")).alias("total_amount"),
        )
        grouping_sets = [
            ["reason", "customer_id", "invoice"],
            ["stock_code", "country"],
        ]
        return cls(
            checkpoint(
                classified.groupingSets(grouping_sets, "reason", *keys).agg(
                    *features.line_totals()
                )
            )
        )

    def outcomes(self) -> DataFrame:
        """Return line counts by `reason`, as input for `cleaning.waterfall`."""
        by_invoice = self.rows.filter(F.col("reason").isNotNull())
        return by_invoice.select("reason", F.col("total_transactions").alias("n_lines"))

    def invoices(self) -> DataFrame:
        """Return invoice totals, equivalent to `features.invoice_totals` on the valid lines."""
        return self.rows.filter(F.col("reason") == cleaning.KEPT).drop(
            "reason", "stock_code", "country"
        )

    def overview(self) -> DataFrame:
        """Return the summary row, equivalent to `overview.summarize_lines` on the valid lines."""
        return overview.summarize_totals(
            self.rows, counts=F.col("reason") == cleaning.KEPT
        )
