"""Schema definitions for input tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from patronage.vocabulary import DERIVED_FEATURES


@dataclass(frozen=True)
class TableSpec:
    """The expected schema and CSV options of a table.

    If `keeps_text_ids` is set, a string `customer_id` keeps its type. Otherwise it must parse as an integer.
    """

    name: str
    columns: dict[str, DataType]
    optional: tuple[str, ...] = ()
    csv_encoding: str = "UTF-8"
    csv_has_line_breaks: bool = False
    keeps_text_ids: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


INVOICE_LINES = TableSpec(
    "invoice_lines",
    {
        "invoice": StringType(),
        "stock_code": StringType(),
        "description": StringType(),
        "quantity": StringType(),
        "invoice_date": StringType(),
        "price": StringType(),
        "customer_id": LongType(),
        "country": StringType(),
        "loaded_at": TimestampType(),
    },
    optional=("loaded_at",),
    csv_encoding="ISO-8859-1",
    csv_has_line_breaks=True,
)

# Incremental and streaming jobs require each line's load timestamp.
LOADED_LINES = replace(INVOICE_LINES, optional=())

INVOICE_FILES = TableSpec(
    "invoice_files",
    {"file_id": LongType(), "file_name": StringType(), "content": BinaryType()},
)

CUSTOMER_METRICS = TableSpec(
    "customer_metrics",
    {
        "customer_id": LongType(),
        "total_purchase_amount": DoubleType(),
        "avg_order_value": DoubleType(),
        "total_transactions": LongType(),
        "number_of_orders": LongType(),
        "recency": LongType(),
        "tenure": LongType(),
        "frequency": DoubleType(),
    },
    keeps_text_ids=True,
)

# Customer metrics plus optional derived features.
CUSTOMER_FEATURES = replace(
    CUSTOMER_METRICS,
    columns={
        **CUSTOMER_METRICS.columns,
        **dict.fromkeys(DERIVED_FEATURES, DoubleType()),
    },
    optional=DERIVED_FEATURES,
)

# Customers to score. Recency and tenure may be fractional days, and the required features depend on the model.
SCORING_INPUT = TableSpec(
    "new_customers",
    {
        "byte_offset": LongType(),
        **CUSTOMER_FEATURES.columns,
        "recency": DoubleType(),
        "tenure": DoubleType(),
    },
    optional=("byte_offset", *CUSTOMER_FEATURES.columns),
    keeps_text_ids=True,
)

ANONYMOUS_INPUT = replace(SCORING_INPUT, name="anonymous_customers")

CUSTOMER_SCORES = TableSpec(
    "customer_scores", {"customer_id": LongType(), "predicted_clv": DoubleType()}
)

SCORE_UPDATES = TableSpec(
    "score_updates", {**CUSTOMER_SCORES.columns, "scored_at": TimestampType()}
)

TIER_PLAYBOOK = TableSpec(
    "tier_playbook",
    {"action_id": LongType(), "tier": StringType(), "action_text": StringType()},
    csv_has_line_breaks=True,
)

RUN_CONFIGS = TableSpec(
    "run_configs",
    {
        "config_id": LongType(),
        "test_size": DoubleType(),
        "random_state": IntegerType(),
        "n_features": IntegerType(),
        "n_estimators": IntegerType(),
        "max_depth": IntegerType(),
        "learning_rate": DoubleType(),
        "high_percentile": DoubleType(),
        "low_percentile": DoubleType(),
    },
)


def invoice_lines(text_ids: bool) -> TableSpec:
    return replace(INVOICE_LINES, keeps_text_ids=text_ids)


def customer_values_spec(column: str) -> TableSpec:
    """Return a spec with one numeric value per customer, for jobs that only pass customer IDs through."""
    return TableSpec(
        "customer_values",
        {"customer_id": LongType(), column: DoubleType()},
        keeps_text_ids=True,
    )
