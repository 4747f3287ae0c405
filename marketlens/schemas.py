"""Dataset names, column contracts and shared constants."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that a CSV export uses for "missing"; they count as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Business dataset name -> landed table name.
ORDER_DATASETS = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "items": "order_items",
    "payments": "order_payments",
}
SYNTHETIC = "synthetic_customers"
ALL_DATASETS = {**ORDER_DATASETS, SYNTHETIC: SYNTHETIC}

_S = T.StringType()
_I = T.IntegerType()
_MONEY = T.DecimalType(18, 2)

# Landed export schemas, in table order. Time columns stay text until a
# cleaning step parses them, because the order of parsing and dedupe matters.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("customer_unique_id", _S),
        T.StructField("customer_zip_code_prefix", _S),
        T.StructField("customer_city", _S),
        T.StructField("customer_state", _S),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", _S),
        T.StructField("customer_id", _S),
        T.StructField("order_status", _S),
        T.StructField("order_purchase_timestamp", _S),
        T.StructField("order_approved_at", _S),
        T.StructField("order_delivered_carrier_date", _S),
        T.StructField("order_delivered_customer_date", _S),
        T.StructField("order_estimated_delivery_date", _S),
    ]),
    "items": T.StructType([
        T.StructField("order_id", _S),
        T.StructField("order_item_id", _I),
        T.StructField("product_id", _S),
        T.StructField("seller_id", _S),
        T.StructField("shipping_limit_date", _S),
        T.StructField("price", _MONEY),
        T.StructField("freight_value", _MONEY),
    ]),
    "payments": T.StructType([
        T.StructField("order_id", _S),
        T.StructField("payment_sequential", _I),
        T.StructField("payment_type", _S),
        T.StructField("payment_installments", _I),
        T.StructField("payment_value", _MONEY),
    ]),
    SYNTHETIC: T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("name", _S),
        T.StructField("email", _S),
        T.StructField("city", _S),
    ]),
}

# Columns an upload must carry (case-sensitive), in the order they are reported.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "items": ["order_id", "order_item_id", "product_id", "seller_id", "price",
              "freight_value"],
    "payments": ["order_id", "payment_sequential", "payment_type",
                 "payment_installments", "payment_value"],
}

# Rows of an export that agree in these columns are copies of one row.
COPY_KEYS: dict[str, list[str]] = {
    "items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
    SYNTHETIC: ["customer_id"],
}

# The order lifecycle times parsed by the daily load, and the item time.
ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_TIME_COLUMNS = ["shipping_limit_date"]
BATCH_TIME_COLUMNS = {"orders": ORDER_TIME_COLUMNS, "items": ITEM_TIME_COLUMNS}

# Order statuses the marketplace knows about.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

# Weather-feed landing schemas.
FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", _S),
    T.StructField("ingested_at", T.TimestampType()),
])
