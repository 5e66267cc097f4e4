"""Column and tier names shared across the library. Their order is used for tie-breaking."""

# Maps invoice line columns to their headers in a shop's CSV export.
LINE_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# Metrics aggregated per customer.
METRICS = (
    "total_purchase_amount",
    "avg_order_value",
    "total_transactions",
    "number_of_orders",
    "recency",
    "tenure",
    "frequency",
)

DERIVED_FEATURES = (
    "avg_days_between_orders",
    "total_orders_per_tenure",
    "monetary_value",
)

# Candidates for automatic feature selection.
FEATURES = (*METRICS, *DERIVED_FEATURES)

# Default input features for the value models, used unless features are selected automatically.
MODEL_INPUTS = (
    "total_purchase_amount",
    "avg_order_value",
    "number_of_orders",
    "recency",
    "frequency",
)

HIGH_TIER, MEDIUM_TIER, LOW_TIER = TIERS = ("High Value", "Medium Value", "Low Value")

# Placeholder tiers for customers with no previous score and with no score at all, respectively.
NEW_CUSTOMER = "New"
UNSCORED = "Unscored"

DEFAULT_SEED = 42
