"""Telling sound rows from bad ones, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.json import row_json
from marketlens.operators.quality import rule_flags

# The id that rows of each dataset are known by, and the part of it that they describe.
ROW_IDS = {"customers": ("customer_id", None), "orders": ("order_id", None),
           "items": ("order_id", "order_item_id"), "payments": ("order_id", "payment_sequential")}
# A row needs an accepted row of this dataset with the same value in this column.
PARENTS = {"orders": ("customers", "customer_id"), "items": ("orders", "order_id"),
           "payments": ("orders", "order_id")}


def judge_rows(dataset: str, rows: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """The distinct rows with ``reasons``, the sorted names of the rules each breaks.

    Beside the quality rules a row may have a ``conflicting_id``, where different
    customers or orders share an id, or a ``missing_parent``, where ``parents``,
    judged before, hold no accepted row that it belongs to.
    """
    broken: dict[str, Column] = rule_flags(dataset, rows)
    columns, distinct = rows.columns, rows.distinct()
    row_id, part = ROW_IDS[dataset]
    if part is None:
        same = Window.partitionBy(row_id)
        distinct = distinct.withColumn("_same_id", F.count("*").over(same))
        broken["conflicting_id"] = F.col(row_id).isNotNull() & (F.col("_same_id") > 1)
    if parents is not None:
        link = PARENTS[dataset][1]
        # Ids of accepted rows are unique, or they would conflict.
        accepted = parents.where("size(reasons) = 0").select(link, F.lit(True).alias("_parent"))
        distinct = distinct.join(accepted, link, "left")
        broken["missing_parent"] = F.col("_parent").isNull()
    reasons = F.array_compact(F.array(*[F.when(flag, F.lit(name))
                                        for name, flag in sorted(broken.items())]))
    return distinct.select(*columns, reasons.alias("reasons"))


def set_aside(dataset: str, judged: DataFrame) -> DataFrame:
    """``dataset, id, part, reasons, row`` of the refused rows; ``row`` is all of it as JSON."""
    row_id, part = ROW_IDS[dataset]
    columns = [c for c in judged.columns if c != "reasons"]
    return judged.where("size(reasons) > 0").select(
        F.lit(dataset).alias("dataset"), F.col(row_id).alias("id"),
        (F.col(part) if part else F.lit(None)).cast("int").alias("part"), "reasons",
        row_json(columns).alias("row"))
