"""Money aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum rounded half up to cents, returned as double.

    Summing decimals keeps every report consistent with every other one; the
    cast to double happens once, at the end. Null when every value is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(c), 2).cast("double")


def round_money(c: Column) -> Column:
    """Round an already summed decimal to cents as a double."""
    return F.round(c, 2).cast("double")
