"""Orders to expect, for planning stock and couriers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import forecast
from marketlens.session import run_dir
from marketlens.sources.exports import read_export
from marketlens.sources.store import read_stored, replace_tables

MODEL = "weekly_order_model"
START = date(2018, 7, 1)


def sales_forecast(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                   start: date = START) -> DataFrame:
    """Expected weekly orders per state for eight weeks from ``start``, beside those placed.

    Learns from the orders before ``start`` alone and keeps the model as a stored
    table, from which ``forecast_weekly_orders`` can forecast again.
    """
    store_dir = store_dir or run_dir(spark, "store")
    placed = forecast.state_orders(read_export(spark, data_dir, "customers"),
                                   read_export(spark, data_dir, "orders"), start)
    replace_tables({MODEL: forecast.learn_weekly_orders(placed)}, store_dir)
    expected = forecast.forecast_weekly_orders(read_stored(spark, store_dir, MODEL), start)
    happened = placed.where("week between 0 and 7").groupBy(
        "customer_state", F.date_add(F.lit(start), F.col("week") * 7).alias("week")).agg(
        F.count("*").alias("orders"))
    return expected.join(happened, ["customer_state", "week"], "left").withColumn(
        "orders", F.coalesce("orders", F.lit(0)))
