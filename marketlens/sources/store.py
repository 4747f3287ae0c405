"""The stored-table layer: all-or-nothing replacement, appends and existence.

A store is a folder. Replaced tables are written to a new folder each time and
take force together, when one small commit file names them. Until then, and if
the load breaks off, readers get the tables of the commit before. Tables that
are only appended to, and those of streams, are plain Parquet folders.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.exports import is_path_not_found

CORE_TABLES = ("customers", "orders", "items", "payments")


class ConflictError(RuntimeError):
    """A table was replaced by someone else since it was read."""


def stored_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return the rows written.

    The row count is observed during the write itself, so the data is not
    scanned twice.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


def _open(spark: SparkSession, path: str):
    """A path and its file system, on whatever storage it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def last_commit(spark: SparkSession, store_dir: str) -> tuple[int, dict[str, str]]:
    """The number of the commit in force (0: none) and the folder of each table in it."""
    folder, files = _open(spark, stored_path(store_dir, "commits"))
    numbers = [int(f.getPath().getName()[:-5]) for f in files.listStatus(folder)
               if f.getPath().getName().endswith(".json")] if files.exists(folder) else []
    if not numbers:
        return 0, {}
    path, _ = _open(spark, _commit_file(store_dir, max(numbers)))
    stream = files.open(path)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def _commit_file(store_dir: str, number: int) -> str:
    return stored_path(store_dir, f"commits/{number:012d}.json")


def _commit(spark: SparkSession, store_dir: str, new: dict[str, str],
            read_at: int | None) -> None:
    """Put ``new`` in force beside the other tables, with the next free number."""
    draft, files = _open(spark, stored_path(store_dir, f"commits/{uuid.uuid4().hex}.draft"))
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        draft.toUri(), spark._jsc.hadoopConfiguration())
    # Without options the rename fails where the target exists.
    options = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    while True:
        number, tables = last_commit(spark, store_dir)
        if read_at is not None and number != read_at:
            read = _tables_at(spark, store_dir, read_at)
            if changed := [name for name in new if tables.get(name) != read.get(name)]:
                raise ConflictError(f"replaced by another load: {', '.join(changed)}")
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps({**tables, **new}).encode()))
        stream.close()
        target, _ = _open(spark, _commit_file(store_dir, number + 1))
        try:
            context.rename(draft, target, options)
            return
        except Py4JJavaError:
            # Another load took the number; its tables stay beside ours.
            if not files.exists(target):
                raise


def _tables_at(spark: SparkSession, store_dir: str, number: int) -> dict[str, str]:
    if not number:
        return {}
    row = spark.read.text(_commit_file(store_dir, number), wholetext=True).first()
    return json.loads(row[0])


def replace_tables(tables: dict[str, DataFrame], store_dir: str, prefix: str = "",
                   read_at: int | None = None) -> list[tuple[str, int]]:
    """Replace all ``prefix + name`` tables together; return ``(table, rows)`` pairs.

    The writes are independent Spark jobs and are submitted together, so small
    tables do not leave the cluster idle while a large one is written. When one
    fails, none takes force. A table may be replaced by a plan that reads it. If
    that plan read the tables of commit ``read_at``, a ``ConflictError`` says that
    another load has replaced one of them since.
    """
    if not tables:
        return []
    spark = next(iter(tables.values())).sparkSession
    version = f"versions/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = {f"{prefix}{name}": pool.submit(
            write_counted, df, stored_path(store_dir, f"{version}/{prefix}{name}"))
            for name, df in tables.items()}
    try:
        rows = [(name, write.result()) for name, write in writes.items()]
        _commit(spark, store_dir, {name: f"{version}/{name}" for name in writes}, read_at)
    except Exception:
        folder, files = _open(spark, stored_path(store_dir, version))
        files.delete(folder, True)
        raise
    return rows


def append_table(df: DataFrame, store_dir: str, name: str,
                 partition_by: list[str] | None = None) -> None:
    """Append rows to a table, creating it on first use. Never deduplicates.

    ``partition_by`` lays the table out in folders by those columns.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(stored_path(store_dir, name))


def read_stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return read_together(spark, store_dir, [name])[name]


def read_together(spark: SparkSession, store_dir: str,
                  names: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
    """Several tables as one load left them, whatever loads end meanwhile."""
    _, tables = last_commit(spark, store_dir)
    return {name: spark.read.parquet(stored_path(store_dir, tables.get(name, name)))
            for name in names}


def table_exists(spark: SparkSession, store_dir: str, name: str) -> bool:
    """True when the table has been written (reads its schema, not its rows)."""
    try:
        read_stored(spark, store_dir, name).schema
        return True
    except AnalysisException as exc:
        if is_path_not_found(exc) or "UNABLE_TO_INFER_SCHEMA" in f"{exc.getCondition()}":
            return False
        raise


def tables_ready(spark: SparkSession, store_dir: str,
                 tables: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """One row per required table: ``table_name, present``, plus ``ready``.

    ``ready`` is true on every row when all tables are present; dashboards
    check it before running any report query.
    """
    present = [(name, table_exists(spark, store_dir, name)) for name in tables]
    ready = all(p for _, p in present)
    return spark.createDataFrame(
        [(name, p, ready) for name, p in present],
        "table_name string, present boolean, ready boolean")


def query_stored(spark: SparkSession, store_dir: str, sql: str,
                 tables: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """Run ``sql`` over the stored tables, registered as views by their names.

    Refuses to run unless every table in ``tables`` is present, so that a
    report never silently runs against a half-loaded store.
    """
    absent = [name for name in tables if not table_exists(spark, store_dir, name)]
    if absent:
        raise RuntimeError(f"stored tables not ready: {', '.join(absent)}")
    for name, df in read_together(spark, store_dir, tables).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
