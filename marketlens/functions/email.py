"""Email plausibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Some prefix of the text is local@domain.tld: a non-empty part without '@',
# an '@', a domain without '@' (dots allowed), a dot and one more non-'@'
# character. Anything may follow.
EMAIL_PREFIX_PATTERN = r"^[^@]+@[^@]+\.[^@]"


def valid_email_sql(ref: str) -> str:
    """SQL: true for a plausible address; false for null, empty or malformed text."""
    return f"coalesce({ref} RLIKE r'{EMAIL_PREFIX_PATTERN}', false)"


def is_valid_email(c: Column) -> Column:
    """True for a plausible address; false for null, empty or malformed text."""
    return F.coalesce(c.rlike(EMAIL_PREFIX_PATTERN), F.lit(False))
