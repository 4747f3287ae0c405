"""Column expressions shared by the operators. All run inside the JVM."""

from marketlens.functions.email import is_valid_email
from marketlens.functions.hashing import unit_fraction
from marketlens.functions.money import money_sum
from marketlens.functions.text import is_missing, map_null_tokens, null_if_token
from marketlens.functions.timestamps import (month_label,
                                             parse_timestamp, year_start)

__all__ = [
    "is_valid_email", "unit_fraction", "money_sum", "is_missing", "map_null_tokens",
    "null_if_token", "month_label", "parse_timestamp", "year_start",
]
