"""Column names, types and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a purchase line, in the order every input must use.
PURCHASE_COLUMNS = ["user_id", "product_id", "timestamp", "quantity", "price"]

PURCHASE_TYPES = {
    "user_id": T.StringType(),
    "product_id": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "quantity": T.LongType(),
    "price": T.DoubleType(),
}

PURCHASE_SCHEMA = T.StructType(
    [T.StructField(name, PURCHASE_TYPES[name], True) for name in PURCHASE_COLUMNS]
)

# Header line every delivered CSV file must start with.
EXPECTED_HEADER = ",".join(PURCHASE_COLUMNS)

# Field texts read as a missing value (the NA spellings of common CSV readers).
MISSING_TOKENS = [
    "", "NA", "null", "NaN", "N/A", "None", "nan", "#N/A", "NULL", "<NA>", "n/a",
    "-NaN", "-nan", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# The twelve user-level features, in output order.
USER_FEATURE_COLUMNS = [
    "total_transactions",
    "user_total_spend",
    "user_avg_order_value",
    "unique_products",
    "user_avg_quantity",
    "days_since_last_purchase",
    "customer_lifetime_days",
    "avg_days_between_purchases",
    "purchases_last_30d",
    "spend_last_30d",
    "purchases_last_90d",
    "spend_last_90d",
]

# The five user-product features, in output order.
PAIR_FEATURE_COLUMNS = [
    "up_purchase_count",
    "up_total_spend",
    "up_avg_quantity",
    "up_days_since_last_purchase",
    "up_last_quantity",
]

# Per-row columns added to every split before the user and pair features.
TRANSACTION_FEATURE_COLUMNS = [
    "total_value",
    "day_of_week",
    "month",
    "is_weekend",
    "days_since_prev_purchase",
]

# The flat 27-column feature table written for each split.
FEATURE_TABLE_COLUMNS = (
    PURCHASE_COLUMNS + TRANSACTION_FEATURE_COLUMNS + USER_FEATURE_COLUMNS + PAIR_FEATURE_COLUMNS
)

MICROS_PER_DAY = 86_400_000_000
