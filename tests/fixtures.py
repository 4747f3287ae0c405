"""Small landed tables built by the tests, with the awkward rows that matter.

All rows here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import SparkSession

CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
             "customer_city string, customer_state string")
ORDERS = ("order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp string, order_approved_at string, "
          "order_delivered_carrier_date string, order_delivered_customer_date string, "
          "order_estimated_delivery_date string")
ITEMS = ("order_id string, order_item_id int, product_id string, seller_id string, "
         "shipping_limit_date string, price decimal(18,2), freight_value decimal(18,2)")
PAYMENTS = ("order_id string, payment_sequential int, payment_type string, "
            "payment_installments int, payment_value decimal(18,2)")

customers = [
    ("c1", "u1", "01001", "sao paulo", "SP"),
    ("c2", "u1", "01001", "sao paulo", "SP"),
    ("c3", "u3", "20010", "rio de janeiro", "RJ"),
    ("c3", "u3", "20010", "rio de janeiro", "RJ"),
    ("c4", "u4", "30110", "belo horizonte", "NA"),
]


def _order(oid, cid, status, ts):
    return (oid, cid, status, ts, None, None, None, None)


orders = [
    _order("o1", "c1", "delivered", "2017-01-05 10:00:00"),
    _order("o2", "c2", "delivered", "2016-12-31 23:59:59"),
    _order("o3", "c3", "canceled", "2017-01-20 08:00:00"),
    _order("o4", "c3", "delivered", "2017-02-01 00:00:00"),
    _order("o5", "c4", "delivered", "junk"),
    _order("o5", "c4", "delivered", "2017-02-30 00:00:00"),
    _order("o6", "c1", "delivered", "2017-02-10 12:00:00"),
]

items = [
    ("o1", 1, "p1", "s1", "2017-01-06 10:00:00", D("60.00"), D("5.00")),
    ("o1", 2, "p1", "s1", "2017-01-06 10:00:00", D("50.00"), D("5.50")),
    ("o2", 1, "p2", "s2", "2017-01-02 10:00:00", D("45.00"), D("5.00")),
    ("o4", 1, "p3", "s3", "2017-02-02 10:00:00", D("110.00"), D("90.00")),
]

payments = [
    ("o1", 1, "credit_card", 2, D("100.00")),
    ("o1", 2, "voucher", 1, D("20.50")),
    ("o2", 1, "boleto", 1, D("50.00")),
    ("o3", 1, "credit_card", 1, D("70.00")),
    ("o4", 1, "credit_card", 3, D("200.00")),
    ("o5", 1, "boleto", 1, D("10.00")),
]


def write_tables(spark: SparkSession, folder: str, tables: dict[str, tuple[list, str]]) -> str:
    """Write each (rows, schema) as ``folder/<name>.parquet``; return ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            str(Path(folder) / f"{name}.parquet"))
    return folder


def hand_tables(spark: SparkSession, folder: str) -> str:
    return write_tables(spark, folder, {
        "shop_customers": (customers, CUSTOMERS),
        "shop_orders": (orders, ORDERS),
        "order_items": (items, ITEMS),
        "order_payments": (payments, PAYMENTS),
    })
