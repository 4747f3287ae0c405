"""Watching the quality of the order exports from load to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import drift
from marketlens.schemas import ORDER_DATASETS
from marketlens.session import run_dir
from marketlens.sources.exports import read_exports
from marketlens.sources.store import stored_path

SUMMARIES = "load_summaries"


def record_loads(exports: dict[str, DataFrame], store_dir: str) -> None:
    """Store the summary of every load in ``exports``.

    A load that was recorded before is replaced, others stay as they are; so a
    month can be recorded when it ends, from its own rows, and again if it is
    loaded again.
    """
    orders = exports["orders"]
    of_orders, of_customers = drift.order_loads(orders), drift.customer_loads(orders)
    found = [drift.summarise_loads(name, rows, of_customers if name == "customers" else of_orders)
             for name, rows in exports.items()]
    (reduce(DataFrame.union, found).repartition("load").write.partitionBy("load")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .parquet(stored_path(store_dir, SUMMARIES)))


def judge_recorded(spark: SparkSession, store_dir: str, tolerance: str = "0.05") -> DataFrame:
    """Every recorded load compared with those before it, from the summaries alone."""
    recorded = spark.read.schema(drift.SUMMARY).parquet(stored_path(store_dir, SUMMARIES))
    return drift.judge_loads(recorded, tolerance)


def quality_drift(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                  tolerance: str = "0.05") -> DataFrame:
    """Record the loads in the landed exports and name the columns that got worse."""
    store_dir = store_dir or run_dir(spark, "store")
    record_loads(read_exports(spark, data_dir, list(ORDER_DATASETS)), store_dir)
    return judge_recorded(spark, store_dir, tolerance)
