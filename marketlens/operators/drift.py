"""How the quality of each column changes from load to load.

A load is a calendar month of purchases. Each is summed up once in a few rows;
later loads are judged by those summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import month_label, time_of
from marketlens.schemas import BATCH_TIME_COLUMNS, EXPORT_SCHEMAS

SUMMARY = "dataset string, column_name string, rows bigint, bad bigint, load string"


def order_loads(orders: DataFrame) -> DataFrame:
    """``key, load`` per order: the month of its smallest readable purchase time."""
    bought = F.min(time_of(orders, "order_purchase_timestamp"))
    return (orders.groupBy(F.col("order_id").alias("key"))
            .agg(month_label(bought).alias("load")).where("load is not null"))


def customer_loads(orders: DataFrame) -> DataFrame:
    """``key, load`` per customer: the earliest load with an order of theirs."""
    placed = orders.select(F.col("order_id").alias("key"), "customer_id").distinct()
    return (placed.join(order_loads(orders), "key")
            .groupBy(F.col("customer_id").alias("key")).agg(F.min("load").alias("load")))


def summarise_loads(dataset: str, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows and bad rows per load and column of ``dataset``.

    A value is bad when it is missing or, in a time column, unreadable. Rows
    whose order or customer has no load are left out; repeated rows count each time.
    """
    columns = EXPORT_SCHEMAS[dataset].names
    times = BATCH_TIME_COLUMNS.get(dataset, [])
    key = "customer_id" if dataset == "customers" else "order_id"
    # Only the key and one flag per column are shuffled, not the values.
    flags = rows.select(F.col(key).alias("key"), *[
        (time_of(rows, c) if c in times else F.col(c)).isNull().alias(c) for c in columns])
    return (flags.join(loads, "key").groupBy("load")
            .agg(F.count("*").alias("rows"), *[F.count_if(c).alias(c) for c in columns])
            .unpivot(["load", "rows"], columns, "column_name", "bad")
            .select(F.lit(dataset).alias("dataset"), "column_name", "rows", "bad", "load"))


def judge_loads(summaries: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Each load's bad share beside that of all earlier loads together.

    ``worse`` is true where it is higher by more than ``tolerance``, a decimal
    number as text; products are compared exactly, so a load just at the limit is
    not worse. The first load of a dataset is never worse.
    """
    earlier = (Window.partitionBy("dataset", "column_name").orderBy("load")
               .rowsBetween(Window.unboundedPreceding, -1))
    past = summaries.withColumns({"past_rows": F.sum("rows").over(earlier),
                                  "past_bad": F.sum("bad").over(earlier)})
    rows, bad, past_rows, past_bad = (F.col(c).cast("decimal(18,0)") for c in
                                      ("rows", "bad", "past_rows", "past_bad"))
    limit = F.lit(tolerance).cast("decimal(6,5)")
    worse = bad * past_rows - past_bad * rows > rows * past_rows * limit
    return past.select("dataset", "column_name", "load", "rows", "bad",
                       (F.col("past_bad") / F.col("past_rows")).alias("earlier_share"),
                       F.coalesce(worse, F.lit(False)).alias("worse"))
