"""Export cleaning jobs: dedupe, parse times and store the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning
from marketlens.session import run_dir
from marketlens.sources.exports import read_export
from marketlens.sources.store import read_stored, replace_tables


def _store(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or run_dir(spark, "store")


def _clean_and_store(spark: SparkSession, data_dir: str, dataset: str, cleaner,
                     store_dir: str | None) -> DataFrame:
    store = _store(spark, store_dir)
    replace_tables({dataset: cleaner(read_export(spark, data_dir, dataset))}, store)
    return read_stored(spark, store, dataset)


def clean_customers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Customers without exact copies, stored whole as ``customers``."""
    return _clean_and_store(spark, data_dir, "customers", cleaning.clean_customers, store_dir)


def clean_orders_batch(spark: SparkSession, data_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """Orders deduped then time-parsed, stored whole as ``orders``."""
    return _clean_and_store(spark, data_dir, "orders", cleaning.clean_orders_batch, store_dir)


def clean_orders_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders time-parsed (time-like names only) then deduped."""
    return cleaning.clean_orders_upload(read_export(spark, data_dir, "orders"))


def clean_items(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Items deduped, shipping limit parsed, stored whole as ``items``."""
    return _clean_and_store(spark, data_dir, "items", cleaning.clean_items, store_dir)


def clean_payments(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Payments deduped, stored whole as ``payments``."""
    return _clean_and_store(spark, data_dir, "payments", cleaning.clean_payments, store_dir)
