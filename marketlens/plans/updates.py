"""Loads that accept, merge or refuse single rows of a stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning, merging, quarantine
from marketlens.schemas import BATCH_TIME_COLUMNS, ORDER_DATASETS
from marketlens.session import run_dir
from marketlens.sources.exports import read_exports
from marketlens.sources.store import last_commit, read_stored, read_together, replace_tables

QUARANTINE = "quarantine"
MONTHLY = "monthly_report"


def quarantine_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the sound rows of the four order exports and set the others aside.

    A refused customer takes its orders along, and an order its items and payments,
    so every stored row has its parent. The refused rows lie in the stored table
    ``quarantine``, whole and with their reasons; what is returned names them. All
    five tables take force together.
    """
    store_dir = store_dir or run_dir(spark, "store")
    steps = run_dir(spark, "steps")
    judged: dict[str, DataFrame] = {}
    for name, rows in read_exports(spark, data_dir, list(ORDER_DATASETS)).items():
        parent = quarantine.PARENTS.get(name)
        found = quarantine.judge_rows(name, rows, judged[parent[0]] if parent else None)
        # Children and two tables read this; as Parquet they read only what they need.
        found.write.parquet(f"{steps}/{name}")
        judged[name] = spark.read.parquet(f"{steps}/{name}")
    sound = {name: cleaning.coerce_timestamps(rows.where("size(reasons) = 0").drop("reasons"),
                                              BATCH_TIME_COLUMNS.get(name, []))
             for name, rows in judged.items()}
    refused = reduce(DataFrame.union, [quarantine.set_aside(*pair) for pair in judged.items()])
    replace_tables({**sound, QUARANTINE: refused}, store_dir)
    return read_stored(spark, store_dir, QUARANTINE).drop("row")


def merge_order_export(spark: SparkSession, export: DataFrame, store_dir: str) -> DataFrame:
    """Merge an export of new and changed orders into the stored table ``orders``.

    Both hold the same columns and each ``order_id`` once; an export that repeats one
    is refused. Returns the merged rows with what happened to each (``change``). Until
    the merge is complete, and if it fails, the stored table stays as it was.
    """
    if not merging.repeated_keys(export, "order_id").isEmpty():
        raise ValueError("the export holds an order_id twice, or a row without one")
    read_at, _ = last_commit(spark, store_dir)
    merged = merging.merge_rows(read_stored(spark, store_dir, "orders"), export, "order_id")
    replace_tables({"orders": merged.drop("change")}, store_dir, read_at=read_at)
    return merged


def store_monthly_report(spark: SparkSession, payments: DataFrame, store_dir: str) -> None:
    """Store orders, delivered orders and revenue per month over the stored orders."""
    report = merging.monthly_figures(read_stored(spark, store_dir, "orders"), payments)
    replace_tables({MONTHLY: report}, store_dir)


def merge_and_report(spark: SparkSession, export: DataFrame, payments: DataFrame,
                     store_dir: str) -> DataFrame:
    """Merge an export and bring the stored monthly report up to date with it.

    The stored orders are not counted again: what the exported orders added before is
    taken out and what they add now put in. Orders and report take force together, so
    merging the same export again changes no figure. Returns the report with ``change``.
    """
    if not merging.repeated_keys(export, "order_id").isEmpty():
        raise ValueError("the export holds an order_id twice, or a row without one")
    read_at, _ = last_commit(spark, store_dir)
    stored = read_together(spark, store_dir, ["orders", MONTHLY])
    before = stored["orders"].join(export.select("order_id"), "order_id", "left_semi")
    report = merging.update_monthly(stored[MONTHLY], before, export, payments)
    merged = merging.merge_rows(stored["orders"], export, "order_id")
    replace_tables({"orders": merged.drop("change"), MONTHLY: report.drop("change")}, store_dir,
                   read_at=read_at)
    return report.withColumn("revenue", report["revenue"].cast("double"))
