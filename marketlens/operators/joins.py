"""The order joins behind the revenue reports.

Both are inner equi-joins on id text. Null ids match nothing. Repeated rows
repeat matches, as the landed tables are reported as given. Spark picks a
broadcast join when adaptive execution measures one side as small, and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import time_of


def customer_order_payments(customers: DataFrame, orders: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """One row per (customer row, order row, payment row) that match."""
    c = customers.select("customer_id", "customer_state")
    o = orders.select("order_id", "customer_id", "order_status")
    p = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    return (c.join(o, "customer_id").join(p, "order_id")
            .select("customer_id", "customer_state", "order_id", "order_status",
                    "payment_sequential", "payment_type", "payment_value"))


def order_payment_rows(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order row once per payment row, purchase time parsed."""
    o = orders.select("order_id", "order_status",
                      time_of(orders, "order_purchase_timestamp").alias("order_purchase_timestamp"))
    p = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    return o.join(p, "order_id").select(
        "order_id", "order_status", "order_purchase_timestamp",
        "payment_sequential", "payment_type", "payment_value")
