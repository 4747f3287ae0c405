"""Dashboard and report queries over the landed order exports.

The exports are reported as given: repeated rows count, and CSV null tokens
are null. Each function returns a lazy DataFrame; nothing runs until the
caller collects or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.text import map_null_tokens
from marketlens.operators import joins, metrics
from marketlens.sources.exports import read_export


def _exports(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_export(spark, data_dir, name) for name in names]


def _delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with tokens mapped; the status test runs on the landed
    text first so that the Parquet reader can skip non-matching row groups."""
    raw = read_export(spark, data_dir, "orders", null_tokens=False)
    return map_null_tokens(metrics.filter_delivered(raw))


def _raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "orders", null_tokens=False)


def customer_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment of an order that has a customer, with the customer's state."""
    tables = _exports(spark, data_dir, "customers", "orders", "payments")
    return joins.customer_order_payments(*tables)


def order_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order once per payment, with the purchase time parsed."""
    return joins.order_payment_rows(*_exports(spark, data_dir, "orders", "payments"))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and payment revenue per customer state, ranked."""
    customers, payments = _exports(spark, data_dir, "customers", "payments")
    return metrics.revenue_by_state(customers, _delivered_orders(spark, data_dir), payments)


def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten states with the highest delivered-order payment revenue."""
    customers, payments = _exports(spark, data_dir, "customers", "payments")
    return metrics.top_states(customers, _delivered_orders(spark, data_dir), payments, n=n)


def filter_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with status exactly ``delivered``, all columns as landed."""
    return metrics.filter_delivered(read_export(spark, data_dir, "orders", null_tokens=False))


def filter_since_year(spark: SparkSession, data_dir: str, min_year: int = 2017) -> DataFrame:
    """Orders purchased on or after 1 January of ``min_year``."""
    return metrics.filter_since_year(read_export(spark, data_dir, "orders", null_tokens=False),
                                     min_year)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per status as stored, largest first."""
    return metrics.order_status_counts(read_export(spark, data_dir, "orders"))


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order status's share of all order rows."""
    return metrics.order_status_share(read_export(spark, data_dir, "orders"))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows and rounded value per payment type, all payments."""
    return metrics.payment_type_summary(read_export(spark, data_dir, "payments"))


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment type's share of total payment value."""
    return metrics.payment_type_share(read_export(spark, data_dir, "payments"))


def monthly_trend(spark: SparkSession, data_dir: str, min_year: int = 2017) -> DataFrame:
    """Payment rows, distinct orders and revenue per purchase month since ``min_year``."""
    return metrics.monthly_trend(_raw_orders(spark, data_dir),
                                 read_export(spark, data_dir, "payments"), min_year)


def approx_monthly_distinct_orders(spark: SparkSession, data_dir: str,
                                   min_year: int = 2017) -> DataFrame:
    """The monthly trend with the distinct-order count estimated."""
    return metrics.approx_monthly_distinct_orders(
        _raw_orders(spark, data_dir), read_export(spark, data_dir, "payments"), min_year)


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count of order rows, all statuses."""
    return metrics.kpi_total_orders(read_export(spark, data_dir, "orders"))


def kpi_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count of distinct customer ids (accounts, not persons)."""
    return metrics.kpi_unique_customers(
        read_export(spark, data_dir, "customers", null_tokens=False))


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline total of every payment value, rounded to cents."""
    return metrics.kpi_total_revenue(read_export(spark, data_dir, "payments"))


def kpi_unique_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count of distinct seller ids among order items."""
    return metrics.kpi_unique_sellers(
        read_export(spark, data_dir, "items", null_tokens=False))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline figures side by side in one row."""
    return metrics.kpi_overview(*[read_export(spark, data_dir, name, null_tokens=False)
                                  for name in ("orders", "customers", "payments", "items")])


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated count of distinct customer ids."""
    return metrics.approx_unique_customers(
        read_export(spark, data_dir, "customers", null_tokens=False))


def approx_unique_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated count of distinct seller ids among order items."""
    return metrics.approx_unique_sellers(
        read_export(spark, data_dir, "items", null_tokens=False))


def top_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten sellers with the highest item revenue, freight excluded."""
    return metrics.top_sellers(read_export(spark, data_dir, "items"), n)


def delivery_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, delivery days (mean and 90th percentile) and late share per state."""
    orders = metrics.filter_delivered(_raw_orders(spark, data_dir))
    return metrics.delivery_delay_by_state(read_export(spark, data_dir, "customers"), orders)


def seller_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and item revenue per seller and purchase month."""
    return metrics.seller_revenue_by_month(read_export(spark, data_dir, "items"),
                                           _raw_orders(spark, data_dir))


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a delivered order and the share with more than one, per state."""
    orders = metrics.filter_delivered(_raw_orders(spark, data_dir))
    return metrics.customer_repeat_rate(read_export(spark, data_dir, "customers"), orders)


def payment_installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, value and value per installment by payment type and installments."""
    return metrics.payment_installment_profile(read_export(spark, data_dir, "payments"))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered items, days to carrier hand-off and late hand-off share per seller."""
    orders = metrics.filter_delivered(_raw_orders(spark, data_dir))
    return metrics.seller_delivery_performance(read_export(spark, data_dir, "items"), orders)
