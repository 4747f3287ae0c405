"""Searching data that is dealt over shards, with any number of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ask_shards(rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], object],
               answer: Callable[[object, pa.RecordBatch], pa.RecordBatch],
               schema: str) -> DataFrame:
    """Build an index of each shard once and let its queries pass by in batches.

    Both inputs have a ``shard long``; a query is repeated for each shard that it
    asks. Rows are shuffled once however many queries there are, and a task holds
    one shard and one batch of queries. Shards without rows answer nothing.
    """
    both = (rows.withColumn("asks", F.lit(False))
            .unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
            .repartition("shard").sortWithinPartitions("shard", "asks"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(shards) != 0) | np.diff(asks)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(shards)]):
                if start == end:
                    continue
                if shards[start] != current:
                    current, held, index = shards[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(part)
                elif held or index is not None:
                    if held:
                        index, held = build(pa.Table.from_batches(held)), []
                    yield answer(index, part)

    return both.mapInArrow(search, schema)


def shard_number(vector: str, part: Column) -> Column:
    """The shard of a part of the rows; vectors of different length never share one."""
    return (F.size(vector).cast("long") * (1 << 32) + part).cast("long")


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Integer vectors of the same length as rows of a matrix."""
    return np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.int64)


def long_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of integers as a batch with the column names of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
