"""Every order report from the stored tables, and the daily run that fills them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import metrics
from marketlens.plans.ingest import batch_csv
from marketlens.session import run_dir
from marketlens.sources.store import CORE_TABLES, read_together


def _lines(df: DataFrame, report: str, label: str | Column, count: str | None,
           value: str | None) -> DataFrame:
    """A report as ``report, label, count, value``."""
    label = F.col(label) if isinstance(label, str) else label
    return df.select(
        F.lit(report).alias("report"), label.alias("label"),
        (F.col(count) if count else F.lit(None)).cast("long").alias("count"),
        (F.col(value) if value else F.lit(None)).cast("double").alias("value"))


def stored_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """The order reports over the stored tables, one row per report and label."""
    customers, orders, items, payments = read_together(spark, store_dir, CORE_TABLES).values()
    headline = metrics.kpi_overview(orders, customers, payments, items)
    figures = [_lines(headline, "kpi_overview", F.lit(name), None if money else name,
                      name if money else None)
               for name, money in [("total_orders", False), ("unique_customers", False),
                                   ("total_revenue", True), ("unique_sellers", False)]]
    return reduce(DataFrame.unionByName, [
        _lines(metrics.revenue_by_state(customers, orders, payments), "revenue_by_state",
               "customer_state", "total_orders", "total_revenue"),
        _lines(metrics.order_status_counts(orders), "order_status_counts",
               "order_status", "count", None),
        _lines(metrics.payment_type_summary(payments), "payment_type_summary",
               "payment_type", "count", "total_value"),
        _lines(metrics.monthly_trend(orders, payments), "monthly_trend",
               "month", "orders", "revenue"),
        _lines(metrics.top_sellers(items), "top_sellers", "seller_id", "items_sold", "revenue"),
        *figures])


def csv_load_report(spark: SparkSession, paths: dict[str, str],
                    store_dir: str | None = None) -> DataFrame:
    """Load CSV exports (``dataset -> path``), then report from the stored tables.

    Rows of report ``load`` give each dataset's stored rows and score. When a
    dataset fails the quality gate nothing is stored, and they are the only rows.
    """
    absent = [name for name in CORE_TABLES if name not in paths]
    if absent:
        raise ValueError(f"the reports need all four exports; missing: {', '.join(absent)}")
    store_dir = store_dir or run_dir(spark, "store")
    load = batch_csv(spark, paths, store_dir)
    lines = _lines(load, "load", "dataset", "rows_out", "score")
    if not load.where("status = 'FAILED'").isEmpty():
        return lines
    return lines.unionByName(stored_reports(spark, store_dir))
