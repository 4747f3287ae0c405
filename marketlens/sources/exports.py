"""Reading the landed exports.

Each export is read by column name and cast to its contract type, so a file
whose columns are reordered or carry extra columns still binds correctly.
Extra columns pass through unchanged.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from marketlens.functions.text import TOKEN_LIST, quoted
from marketlens.schemas import ALL_DATASETS, EXPORT_SCHEMAS

log = logging.getLogger(__name__)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed Parquet table as it is."""
    return spark.read.parquet(table_path(data_dir, table))


def _binding(df: DataFrame, dataset: str, strict: bool, null_tokens: bool) -> list[str]:
    """SQL select items binding ``df`` to the dataset contract (see ``bind_schema``)."""
    schema = EXPORT_SCHEMAS[dataset]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing and strict:
        raise ValueError(f"{dataset}: missing columns {missing}")
    known = {f.name for f in schema.fields}
    items = []
    for f in schema.fields:
        if f.name not in present:
            continue
        q = quoted(f.name)
        value = q
        if present[f.name] != f.dataType:
            value = f"TRY_CAST({q} AS {f.dataType.simpleString()})"
        if null_tokens and isinstance(f.dataType, T.StringType):
            value = f"CASE WHEN {value} IN {TOKEN_LIST} THEN NULL ELSE {value} END"
        items.append(f"{value} AS {q}")
    for name, dtype in present.items():
        if name in known:
            continue
        q = quoted(name)
        if null_tokens and isinstance(dtype, T.StringType):
            items.append(f"CASE WHEN {q} IN {TOKEN_LIST} THEN NULL ELSE {q} END AS {q}")
        else:
            items.append(q)
    return items


def bind_schema(df: DataFrame, dataset: str, strict: bool = True,
                null_tokens: bool = False) -> DataFrame:
    """Select the dataset's contract columns by name, cast, then the extras.

    A value that does not convert to its contract type becomes null.

    With ``strict`` an absent contract column raises ``ValueError`` naming
    it; otherwise absent columns are left out (the upload path checks
    required columns separately). With ``null_tokens`` CSV null tokens in
    text columns become null in the same projection.
    """
    return df.selectExpr(*_binding(df, dataset, strict, null_tokens))


def read_export(spark: SparkSession, data_dir: str, dataset: str,
                null_tokens: bool = True) -> DataFrame:
    """One landed export, bound to its contract; CSV null tokens become null."""
    return bind_schema(read_table(spark, data_dir, ALL_DATASETS[dataset]), dataset,
                       null_tokens=null_tokens)


def is_path_not_found(exc: AnalysisException) -> bool:
    """True when Spark reports that the path to read does not exist."""
    return "PATH_NOT_FOUND" in f"{exc.getCondition()} {exc}"


def read_exports(spark: SparkSession, data_dir: str, datasets: list[str],
                 null_tokens: bool = True, skip_missing: bool = False) -> dict[str, DataFrame]:
    """Several exports by dataset name; absent ones are skipped with a warning.

    The tables are resolved concurrently: listing files and reading Parquet
    footers happen on the driver, and on an object store they take long
    enough per large table that doing them one after another adds up.
    """
    def load(name: str) -> DataFrame | None:
        try:
            return read_export(spark, data_dir, name, null_tokens)
        except AnalysisException as exc:
            if not skip_missing or not is_path_not_found(exc):
                raise
            log.warning("export %s not found in %s; skipped", name, data_dir)
            return None

    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        loaded = list(pool.map(load, datasets))
    return {name: df for name, df in zip(datasets, loaded) if df is not None}
