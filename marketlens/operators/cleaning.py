"""Export cleaning: exact-duplicate removal and time parsing.

The daily load removes duplicates first and parses times second; the upload
path parses first. The order matters: two rows of one order that differ only
in unparseable time text survive the daily load but collapse on upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.formats import EXPORT_FORMATS, parse_formats
from marketlens.functions.timestamps import time_of
from marketlens.schemas import EXPORT_SCHEMAS, ITEM_TIME_COLUMNS, ORDER_TIME_COLUMNS


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each fully identical row (nulls compare equal).

    Planned as a hash aggregate on every column with a map-side partial
    aggregate, so a row copied millions of times is collapsed inside each
    input partition before the shuffle.
    """
    return df.dropDuplicates()


def coerce_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the listed time columns that are present; bad text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: time_of(df, c) for c in present})


def time_like_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains ``timestamp`` or ``date`` (case-sensitive)."""
    return [c for c in df.columns if "timestamp" in c or "date" in c]


def clean_customers(customers: DataFrame) -> DataFrame:
    return drop_exact_duplicates(customers)


def clean_payments(payments: DataFrame) -> DataFrame:
    return drop_exact_duplicates(payments)


def clean_orders_batch(orders: DataFrame) -> DataFrame:
    """Daily-load order cleaning: dedupe, then parse the five lifecycle times."""
    return coerce_timestamps(drop_exact_duplicates(orders), ORDER_TIME_COLUMNS)


def clean_orders_upload(orders: DataFrame) -> DataFrame:
    """Upload order cleaning: parse every time-like column, then dedupe.

    ``order_approved_at`` has neither word in its name, so it stays text.
    """
    return drop_exact_duplicates(coerce_timestamps(orders, time_like_columns(orders)))


def clean_items(items: DataFrame) -> DataFrame:
    """Dedupe items, then parse the shipping limit."""
    return coerce_timestamps(drop_exact_duplicates(items), ITEM_TIME_COLUMNS)


BATCH_CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders_batch,
    "items": clean_items,
    "payments": clean_payments,
}


def clean_for_upload(dataset: str, df: DataFrame) -> DataFrame:
    """Upload cleaning: orders parse first; every dataset then dedupes."""
    if dataset == "orders":
        return clean_orders_upload(df)
    return drop_exact_duplicates(df)


def clean_mixed_orders(orders: DataFrame,
                       formats: tuple[str, ...] = EXPORT_FORMATS) -> DataFrame:
    """Distinct orders whose times come in several formats.

    ``unreadable`` names the time columns that hold text but no readable time,
    so that a new format is noticed instead of lost.
    """
    columns = EXPORT_SCHEMAS["orders"].names
    times = [c for c in columns if c in ORDER_TIME_COLUMNS]
    parsed = {c: parse_formats(F.col(c), formats) for c in times}
    failed = F.array(*[F.when(F.col(c).isNotNull() & parsed[c].isNull(), F.lit(c)) for c in times])
    return orders.select(*columns).distinct().select(
        *[parsed[c].alias(c) if c in parsed else F.col(c) for c in columns],
        F.array_compact(failed).alias("unreadable"))
