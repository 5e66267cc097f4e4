"""Clean raw invoice lines: keep valid purchases and assign a rejection reason to all other lines."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import UnparsableInputError, require_columns
from patronage.functions.numeric import percent, sum_or_zero
from patronage.functions.parsing import DATE_FORMATS, parse_decimal, parse_utc_time
from patronage.functions.utc import format_utc
from patronage.vocabulary import LINE_HEADERS

# Validation rules in evaluation order. A line is counted under the first rule it fails.
REJECTION_REASONS = (
    "cancelled",
    "null_customer",
    "invalid_date",
    "invalid_numeric",
    "non_positive",
)
KEPT = "kept"
OUTCOMES = (*REJECTION_REASONS, KEPT)

_PARSED_COLUMNS = ("invoice_date", "quantity", "price")
_MAX_ERROR_EXAMPLES = 5


def clean_lines(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return valid, uncancelled purchases by known customers with typed date, quantity, price and `total_amount`."""
    valid = _with_parsed_columns(_filter_customer_orders(lines), date_formats).filter(
        ~reduce(or_, _value_rules().values())
    )
    parsed_columns = {name: F.col(f"parsed_{name}") for name in _PARSED_COLUMNS}
    amount = parsed_columns["quantity"] * parsed_columns["price"]
    return valid.withColumns(parsed_columns).select(
        *lines.columns, amount.alias("total_amount")
    )


def classify_lines(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add a `reason` (one of `OUTCOMES`) and the `parsed_*` date, quantity and price columns to every line."""
    require_columns(lines, LINE_HEADERS, "the invoice lines")
    rules = _identity_rules() | _value_rules()
    reason = F.coalesce(
        *[F.when(rules[name], name) for name in REJECTION_REASONS], F.lit(KEPT)
    )
    return _with_parsed_columns(lines, date_formats).withColumn("reason", reason)


def rejected_lines(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the raw lines that `clean_lines` drops, with their `reason`. Typed dates are formatted as strings."""
    rejected = (
        classify_lines(lines, date_formats)
        .filter(F.col("reason") != KEPT)
        .select(*lines.columns, "reason")
    )
    return (
        rejected.withColumn("invoice_date", format_utc("invoice_date"))
        if _has_typed_dates(lines)
        else rejected
    )


def with_replay_outcome(lines: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add the first matching `date_format`, `invoice_time`, `outcome` and, if released, `total_amount` to raw lines."""
    format_matches = [
        F.when(parse_utc_time(F.col("invoice_date"), [fmt]).isNotNull(), fmt)
        for fmt in date_formats
    ]
    is_released = F.col("reason") == KEPT
    return classify_lines(lines, date_formats).select(
        *lines.columns,
        F.coalesce(*format_matches).alias("date_format"),
        F.col("parsed_invoice_date").alias("invoice_time"),
        F.when(is_released, "released").otherwise(F.col("reason")).alias("outcome"),
        F.when(is_released, F.col("parsed_quantity") * F.col("parsed_price")).alias(
            "total_amount"
        ),
    )


def count_outcomes(lines: DataFrame) -> DataFrame:
    """Count the lines (`n_lines`) for each `reason` that occurs."""
    return classify_lines(lines).groupBy("reason").agg(F.count("*").alias("n_lines"))


def waterfall(outcome_counts: DataFrame) -> DataFrame:
    """Compute the lines dropped and remaining at each step, and the retention rate, from counts per reason."""
    totals = outcome_counts.agg(
        *[
            sum_or_zero(F.when(F.col("reason") == name, F.col("n_lines"))).alias(name)
            for name in OUTCOMES
        ],
        sum_or_zero("n_lines").alias("n_input"),
    )
    steps, remaining = [], F.col("n_input")
    for step_no, name in enumerate(OUTCOMES, start=1):
        remaining = remaining if name == KEPT else remaining - F.col(name)
        steps.append(
            F.struct(
                F.lit(name).alias("reason"),
                F.lit(step_no).alias("step_no"),
                F.col(name).alias("n_lines"),
                remaining.alias("n_remaining"),
                percent(name, "n_input").alias("pct_of_input"),
            )
        )
    return totals.select(F.inline(F.array(*steps)))


def unparsable_values(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the distinct non-empty dates and numbers that fail to parse on uncancelled lines of known customers."""
    candidates = _with_parsed_columns(_filter_customer_orders(lines), date_formats)
    invalid = {
        name: (F.col(name).cast("string") != "") & F.col(f"parsed_{name}").isNull()
        for name in _PARSED_COLUMNS
    }
    loaded_at = (
        F.col("loaded_at")
        if "loaded_at" in lines.columns
        else F.lit(None).cast("timestamp")
    )
    return (
        candidates.filter(reduce(or_, invalid.values()))
        .withColumns(
            {
                name: F.when(invalid[name], F.col(name).cast("string"))
                for name in invalid
            }
        )
        .withColumn("loaded_at", loaded_at)
        .unpivot("loaded_at", list(invalid), "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_lines"), F.min("loaded_at").alias("first_loaded_at"))
    )


def require_parsable(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> None:
    """Raise `UnparsableInputError` if there are any `unparsable_values`, listing the most frequent ones."""
    failures = unparsable_values(lines, date_formats).orderBy(
        F.desc("n_lines"), "column_name", "raw_value"
    )
    if top_failures := failures.take(_MAX_ERROR_EXAMPLES):
        examples = ", ".join(
            f"{row.column_name}={row.raw_value!r} ({row.n_lines} lines)"
            for row in top_failures
        )
        raise UnparsableInputError(
            f"The invoice lines hold unparsable values, such as {examples}"
        )


def _identity_rules() -> dict[str, Column]:
    invoice = F.col("invoice")
    return {
        "cancelled": invoice.isNotNull() & invoice.startswith("C"),
        "null_customer": F.col("customer_id").isNull(),
    }


def _value_rules() -> dict[str, Column]:
    quantity = F.col("parsed_quantity")
    price = F.col("parsed_price")
    return {
        "invalid_date": F.col("parsed_invoice_date").isNull(),
        "invalid_numeric": quantity.isNull() | price.isNull(),
        "non_positive": (quantity <= 0) | (price <= 0),
    }


def _filter_customer_orders(lines: DataFrame) -> DataFrame:
    """Apply the rules that need no parsing. These predicates are pushed down to the scan."""
    require_columns(lines, LINE_HEADERS, "the invoice lines")
    return lines.filter(~reduce(or_, _identity_rules().values()))


def _has_typed_dates(lines: DataFrame) -> bool:
    return dict(lines.dtypes)["invoice_date"] == "timestamp"


def _with_parsed_columns(lines: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    date, quantity, price = map(F.col, _PARSED_COLUMNS)
    timestamp = date if _has_typed_dates(lines) else parse_utc_time(date, date_formats)
    values = zip(
        _PARSED_COLUMNS,
        (timestamp, parse_decimal(quantity), parse_decimal(price)),
        strict=True,
    )
    # Catalyst inlines a projected expression into every filter on it, but it cannot push a filter through a
    # generator. Passing the parsed values through a one-row generator ensures each string is parsed exactly once.
    parsed = F.struct(*[value.alias(f"parsed_{name}") for name, value in values])
    return lines.select("*", F.inline(F.array(parsed)))
