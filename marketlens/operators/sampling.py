"""Bounded samples: the head sample a model scorer sees, and planted copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.json import json_array, row_json


def all_columns_order(df: DataFrame, descending: bool = False) -> list[Column]:
    """Every column left to right, ascending (or descending), nulls last."""
    if descending:
        return [F.col(c).desc_nulls_last() for c in df.columns]
    return [F.col(c).asc_nulls_last() for c in df.columns]


def _after(df: DataFrame, bound, descending: bool) -> Column:
    """Rows strictly after ``bound`` in the all-columns order (nulls last)."""
    fields = df.schema.fields
    clauses, prefix = [], []
    for f, value in zip(fields, bound):
        c = F.col(f.name)
        if value is None:
            beyond = F.lit(False)
            same = c.isNull()
        else:
            literal = F.lit(value).cast(f.dataType)
            beyond = (c < literal if descending else c > literal) | c.isNull()
            same = c == literal
        clauses.append(reduce(lambda a, b: a & b, prefix + [beyond]) if prefix else beyond)
        prefix.append(F.coalesce(same, F.lit(False)))
    return F.coalesce(reduce(lambda a, b: a | b, clauses), F.lit(False))


def head_rows(df: DataFrame, n: int = 5, descending: bool = False) -> list:
    """The first ``n`` distinct rows by all columns (nulls last), as Rows.

    Each round is one bounded top-``n`` over the rows strictly after the
    last row seen, so no round shuffles the table and at most ``n`` rows
    reach the driver. Every round but the last adds at least one new
    distinct row, so there are at most ``n`` rounds, and one when the first
    ``n`` rows are distinct.
    """
    order = all_columns_order(df, descending)
    rows: list = []
    bound = None
    while len(rows) < n:
        rest = df if bound is None else df.where(_after(df, bound, descending))
        batch = rest.orderBy(*order).limit(n).collect()
        for row in batch:
            if not rows or tuple(row) != tuple(rows[-1]):
                rows.append(row)
                if len(rows) == n:
                    break
        if len(batch) < n:
            break
        bound = tuple(batch[-1])
    return rows


def head_sample(df: DataFrame, n: int = 5, descending: bool = False) -> DataFrame:
    """The first ``n`` distinct rows by all columns, with ``position`` 1..n.

    Distinct rows, so copies cannot crowd the sample; the ordering is total,
    so the sample does not depend on file order. ``descending`` takes the
    last rows instead (a tail sample).
    """
    rows = head_rows(df, n, descending)
    spark = df.sparkSession
    with_pos = [(*tuple(r), i + 1) for i, r in enumerate(rows)]
    schema = T.StructType(df.schema.fields + [T.StructField("position", T.IntegerType(), False)])
    return spark.createDataFrame(with_pos, schema)


def validation_sample(datasets: dict[str, DataFrame], n: int = 5,
                      tail: bool = False) -> DataFrame:
    """``dataset, position, row_json`` for each dataset's head (or tail) sample.

    The datasets are sampled as concurrent Spark jobs.
    """
    names = list(datasets)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        samples = list(pool.map(lambda name: head_sample(datasets[name], n, tail), names))
    parts = [sample.select(F.lit(name).alias("dataset"), "position",
                           row_json(datasets[name].columns).alias("row_json"))
             for name, sample in zip(names, samples)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def keyed_head_sample(df: DataFrame, keys: list[str], n: int = 5,
                      buckets: int = 64) -> DataFrame:
    """The first ``n`` distinct rows by all columns within each key, with ``position``.

    Copies are removed first (combined map-side, so a heavily copied row
    never reaches one task whole). The top ``n`` is then taken in two
    levels: within (key, hash bucket of the row), which splits a key holding
    a large share of the rows into ``buckets`` parts, and then within the
    key over at most ``n * buckets`` candidates.
    """
    order = all_columns_order(df)
    distinct = df.dropDuplicates().withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    first = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    candidates = (distinct.withColumn("_rank", F.row_number().over(first))
                  .where(F.col("_rank") <= n).drop("_rank", "_bucket"))
    within_key = Window.partitionBy(*keys).orderBy(*order)
    return (candidates.withColumn("position", F.row_number().over(within_key).cast("int"))
            .where(F.col("position") <= n))


def keyed_validation_sample(datasets: dict[str, DataFrame], key: str, n: int = 5,
                            buckets: int = 64) -> DataFrame:
    """``dataset, key, position, row_json``: a head sample per value of ``key``.

    Datasets without the ``key`` column are left out. The key is reported
    as text so that datasets with different key types can share one table.
    """
    parts = []
    for name, df in datasets.items():
        if key not in df.columns:
            continue
        parts.append(keyed_head_sample(df, [key], n, buckets).select(
            F.lit(name).alias("dataset"), F.col(key).cast("string").alias("key"), "position",
            row_json(df.columns).alias("row_json")))
    if not parts:
        raise ValueError(f"no dataset has a column named {key!r}")
    return reduce(lambda a, b: a.unionByName(b), parts)


def sample_records_json(samples: DataFrame) -> DataFrame:
    """One JSON array of sample records per dataset (and key, when sampled by key)."""
    groups = ["dataset", "key"] if "key" in samples.columns else ["dataset"]
    ordered = F.array_sort(F.collect_list(F.struct("position", "row_json")))
    return (samples.groupBy(*groups)
            .agg(ordered.alias("_rows"))
            .select(*groups,
                    json_array(F.transform("_rows", lambda r: r["row_json"])).alias("records"),
                    F.size("_rows").cast("int").alias("record_count")))


def inject_duplicates(df: DataFrame, k: int = 10) -> DataFrame:
    """Append one more copy of each of the first ``k`` rows when there are more than ``k``.

    The first ``k + 1`` rows are found with a bounded top-k; whether the
    table exceeds ``k`` rows is read off that same small result, so the
    operator stays lazy and never counts the table.
    """
    order = all_columns_order(df)
    top = df.orderBy(*order).limit(k + 1)
    marked = top.select(
        *df.columns,
        F.row_number().over(Window.orderBy(*order)).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    copies = marked.where((F.col("_n") > k) & (F.col("_pos") <= k)).select(*df.columns)
    return df.unionByName(copies)
