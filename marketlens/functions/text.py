"""CSV null tokens: text that stands for a missing value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import NULL_TOKENS


# The token list as a SQL IN-list. Expressions over a named column are
# written as SQL text: one parse on the JVM side instead of a round trip per
# literal, which keeps plan construction fast for wide tables.
TOKEN_LIST = "(" + ", ".join("'" + t + "'" for t in NULL_TOKENS) + ")"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_token(c: Column | str) -> Column:
    """The value, or null when it is exactly one of the CSV null tokens."""
    if isinstance(c, str):
        q = quoted(c)
        return F.expr(f"CASE WHEN {q} IN {TOKEN_LIST} THEN NULL ELSE {q} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_missing(c: Column | str, text: bool = True) -> Column:
    """True when the value is null or, for text, a CSV null token. Never null."""
    if isinstance(c, str):
        q = quoted(c)
        return F.expr(f"({q} IS NULL OR {q} IN {TOKEN_LIST})" if text else f"({q} IS NULL)")
    if not text:
        return c.isNull()
    return c.isNull() | c.isin(*NULL_TOKENS)


def map_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace CSV null tokens with null in every text column (or the given ones).

    The mapping is a projection, so a later filter on a value that is not a
    token (``order_status = 'delivered'``) still reaches the Parquet scan.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return df
    return df.withColumns({c: null_if_token(c) for c in columns})
