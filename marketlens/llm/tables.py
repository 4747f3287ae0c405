"""Reading inputs and cutting lineage through the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir


BITMAP = 1 << 15            # bits in one value of ``bitmap_construct_agg``
BITMAPS = 1 << 13           # at most so many of them, 32 MB
TEXTS = 512                 # texts that a Python function gets or works on at once

# Folders of the tables staged since the innermost ``stage_alone`` began.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One landed table, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and a step used twice is computed once.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    if (staged := _staged.get()) is not None:
        staged.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``build`` gives, then delete the tables that it staged on the way."""
    outer = _staged.set([])
    try:
        result = stage(build(), name)
        *used, kept = _staged.get()
    finally:
        _staged.reset(outer)
    if (staged := _staged.get()) is not None:
        staged.append(kept)
    for path in used:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in ``keys``, and those whose key is not.

    A join with few matches then moves few rows: the others stay where they
    were read. ``keys`` is a staged table of one long column. They are marked in
    a bitmap of 32 bits for each, so that about 3 % of other rows pass; beyond
    8 million keys more do. Null counts as 0.

    The bitmap is joined by plain expressions. A Python function would take a
    second Python worker in each task that hands its rows on to another one.
    """
    size = min(BITMAPS, 1 + 32 * keys.count() // BITMAP)

    def place(value: str | Column) -> Column:
        return F.pmod(F.coalesce(value, F.lit(0)), F.lit(size * BITMAP))

    own = place(keys.columns[0])
    bucket, bits = free_name(df, "bucket"), free_name(df, "bits")
    marks = keys.groupBy(F.floor(own / BITMAP).alias(bucket)).agg(
        F.bitmap_construct_agg(own % BITMAP).alias(bits))
    at = place(key)
    byte = F.substring(bits, (F.floor(at % BITMAP / 8) + 1).cast("int"), F.lit(1))
    marked = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"),
                                 (at % 8).cast("int")) == 1, F.lit(False))
    looked_up = df.join(F.broadcast(marks), F.floor(at / BITMAP) == F.col(bucket), "left")
    return (looked_up.where(marked).drop(bucket, bits),
            looked_up.where(~marked).drop(bucket, bits))


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not use, ``wish`` if possible."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def pass_few_texts(spark: SparkSession) -> None:
    """Let Spark hand at most ``TEXTS`` rows at once to Python functions.

    A batch is held whole by the executor, outside its heap, and by the Python
    worker. With Spark's default of 10,000 rows, texts take hundreds of
    megabytes there, which neither side gives back. The setting is read when a
    query runs, so it stays; a smaller one of the session is kept.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS:
        spark.conf.set(name, TEXTS)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The text column of a batch, null read as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch], rows: int = TEXTS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that work arrays stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_array(lists: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list value per array."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    flat = np.concatenate(lists) if lists else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, kind))
