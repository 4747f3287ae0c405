"""Reading and writing JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_document(text: Column) -> Column:
    """The JSON value that ``text`` holds, or null unless all of it is one value.

    The parser stops after the first value, so text behind it would go
    unnoticed. Inside an array with an end mark, the mark must come second. The
    mark is a hash of the text, so that no text holds its own.
    """
    mark = F.concat(F.lit("~"), F.xxhash64(text).cast("string"))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    return F.when(alone & F.try_variant_get(both, "$[2]", "variant").isNull(),
                  F.try_variant_get(both, "$[0]", "variant"))


def row_json(columns: list[str]) -> Column:
    """The row as a JSON object with every column in order and nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def json_array(elements: Column) -> Column:
    """Join an array of JSON texts into one JSON array text."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))
