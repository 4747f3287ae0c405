"""Bringing stored rows, and reports over them, up to date from an export of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import month_label, time_of
from marketlens.operators.orders import distinct_payments

REPORT = ("orders", "delivered", "revenue")


def merge_rows(stored: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """The stored rows after the merge, with ``change``.

    An exported row replaces the stored row with its ``key`` (``updated``) or is
    added (``inserted``); the others stay (``kept``). Both sides hold a key once.
    """
    old = stored.select(key, F.struct(*stored.columns).alias("old"))
    new = export.select(key, F.struct(*stored.columns).alias("new"))
    change = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted")
              .otherwise("updated"))
    return old.join(new, key, "full").select(
        F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that are null or occur more than once."""
    return rows.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())


def monthly_figures(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``month, orders, delivered, revenue`` by month of purchase.

    Revenue is the exact sum of the payments for delivered orders. Orders without a
    readable purchase time are left out.
    """
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"))
    bought = orders.select(
        "order_id", month_label(time_of(orders, "order_purchase_timestamp")).alias("month"),
        (F.col("order_status") == "delivered").alias("arrived")).where("month is not null")
    return (bought.join(paid, "order_id", "left").groupBy("month").agg(
        F.count("*").alias("orders"), F.count_if("arrived").alias("delivered"),
        F.coalesce(F.sum(F.when(F.col("arrived"), F.col("paid"))), F.lit(0))
        .cast("decimal(38,2)").alias("revenue")))


def update_monthly(report: DataFrame, before: DataFrame, after: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """The report with the orders ``before`` a merge taken out and those ``after`` it put in.

    ``change`` is ``new``, ``changed`` or ``same``. A month without orders left goes.
    Only payments of these orders are added up.
    """
    touched = after.select("order_id").union(before.select("order_id")).distinct()
    theirs = payments.join(touched, "order_id", "left_semi")
    out = monthly_figures(before, theirs).select("month", *[(-F.col(c)).alias(c) for c in REPORT])
    shift = monthly_figures(after, theirs).union(out).groupBy("month").agg(
        *[F.sum(c).alias(f"{c}_shift") for c in REPORT])
    stored = report.withColumn("stored", F.lit(True))
    figures = {c: (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_shift"), F.lit(0)))
               .cast(report.schema[c].dataType) for c in REPORT}
    changed = F.lit(False)
    for c in REPORT:
        changed |= F.coalesce(F.col(f"{c}_shift"), F.lit(0)) != 0
    change = F.when(F.col("stored").isNull(), "new").when(changed, "changed").otherwise("same")
    return (stored.join(shift, "month", "full")
            .select("month", *[value.alias(c) for c, value in figures.items()],
                    change.alias("change")).where("orders > 0"))
