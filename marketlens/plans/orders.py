"""Order analysis over the landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.formats import EXPORT_FORMATS
from marketlens.functions.text import map_null_tokens
from marketlens.operators import cleaning, orders, places
from marketlens.session import run_dir
from marketlens.sources.exports import read_export, read_table
from marketlens.sources.store import read_stored, replace_tables


def order_facts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One wide row per order, written as the stored table ``order_facts``."""
    facts = orders.order_facts(*[read_export(spark, data_dir, name)
                                 for name in ("customers", "orders", "items", "payments")])
    store_dir = store_dir or run_dir(spark, "store")
    replace_tables({"order_facts": facts}, store_dir)
    return read_stored(spark, store_dir, "order_facts")


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their items, for follow-up."""
    return orders.payment_mismatches(read_export(spark, data_dir, "items", null_tokens=False),
                                     read_export(spark, data_dir, "payments", null_tokens=False))


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products ordered together, for recommendations."""
    return orders.products_bought_together(
        read_export(spark, data_dir, "items", null_tokens=False), min_orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of customers by the month of their first order."""
    return orders.customer_cohorts(read_export(spark, data_dir, "customers"),
                                   read_export(spark, data_dir, "orders"))


def state_seller_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered items and freight by customer state and seller state."""
    return orders.state_seller_flows(
        *[read_export(spark, data_dir, name) for name in ("customers", "orders", "items")],
        map_null_tokens(read_table(spark, data_dir, "sellers")))


def standard_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard name of every city spelling of customers and sellers."""
    buyers = read_export(spark, data_dir, "customers").selectExpr("customer_city as spelling")
    sellers = map_null_tokens(read_table(spark, data_dir, "sellers"), ["seller_city"])
    return places.standard_city_names(buyers.union(sellers.select("seller_city")))


def mixed_format_orders(spark: SparkSession, data_dir: str,
                        formats: tuple[str, ...] = EXPORT_FORMATS) -> DataFrame:
    """Orders with times in several formats, unreadable ones named."""
    return cleaning.clean_mixed_orders(read_export(spark, data_dir, "orders"), formats)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person has spent, how recently, and who brings most of the revenue."""
    return orders.customer_value(*[read_export(spark, data_dir, name)
                                   for name in ("customers", "orders", "payments")])
