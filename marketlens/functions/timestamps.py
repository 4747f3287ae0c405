"""Strict parsing of export time text.

Exports carry times as ``YYYY-MM-DD HH:MM:SS`` text, or ``YYYY-MM-DD`` for
midnight. Anything else - junk, day-first dates, impossible calendar dates,
trailing text - becomes null rather than failing the job or being guessed.

Each rule exists as SQL text over a column reference (used where many
expressions are built at once) and as a Column function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import quoted

# Accepted shapes: a date, optionally followed by a time of day.
TIME_OR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
FULL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp_sql(ref: str) -> str:
    """SQL: parse time text to ``timestamp_ntz``; null unless well formed and real.

    The shape check comes first because a bare cast accepts looser forms
    (``T`` separators, fractions, a bare year). The cast then rejects dates
    such as 30 February.
    """
    return (f"CASE WHEN {ref} RLIKE r'{TIME_OR_DATE_PATTERN}' "
            f"THEN TRY_CAST({ref} AS TIMESTAMP_NTZ) END")


def bad_full_time_sql(ref: str) -> str:
    """SQL: true when non-null text is not a real ``YYYY-MM-DD HH:MM:SS`` time."""
    return (f"({ref} IS NOT NULL AND NOT ({ref} RLIKE r'{FULL_TIME_PATTERN}' "
            f"AND TRY_CAST({ref} AS TIMESTAMP_NTZ) IS NOT NULL))")


def parse_timestamp(c: Column | str) -> Column:
    """Parse time text (a column or a column name) to ``timestamp_ntz``."""
    if isinstance(c, str):
        return F.expr(parse_timestamp_sql(quoted(c)))
    return F.when(c.rlike(TIME_OR_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def time_of(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as ``timestamp_ntz``: parsed when it is text,
    as it is when it was already parsed (a cleaned, stored table)."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_timestamp(name)
    return F.col(name).cast("timestamp_ntz")



def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """``YYYY-MM`` text of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def wall_seconds(ts: Column) -> Column:
    """Seconds on the clock since 1970 of a time without zone.

    Differences do not depend on the session's zone or its clock changes.
    """
    return (F.unix_date(F.to_date(ts)) * 86400 + F.hour(ts) * 3600
            + F.minute(ts) * 60 + F.second(ts))
