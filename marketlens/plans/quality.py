"""Data-quality jobs over the landed exports and the contact list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality
from marketlens.schemas import ALL_DATASETS, ORDER_DATASETS, SYNTHETIC
from marketlens.session import run_dir
from marketlens.sources.csv import export_csv
from marketlens.sources.exports import is_path_not_found, read_export, read_exports, read_table


def _all(spark: SparkSession, data_dir: str, null_tokens: bool = True) -> dict[str, DataFrame]:
    return read_exports(spark, data_dir, list(ALL_DATASETS), null_tokens)


def rule_score(spark: SparkSession, data_dir: str, fingerprint: bool = False) -> DataFrame:
    """Every row of every dataset against the quality rules; a 1-10 grade each.

    ``fingerprint`` finds copies by a 128-bit row fingerprint, shuffling two
    longs per row instead of the row (for very wide or very large tables).
    """
    return quality.rule_score(_all(spark, data_dir), fingerprint)


def rule_violation_counts(spark: SparkSession, data_dir: str,
                          fingerprint: bool = False) -> DataFrame:
    """Rows breaking each rule per dataset, to explain a grade."""
    return quality.rule_violation_counts(_all(spark, data_dir), fingerprint)


def sampled_rule_score(spark: SparkSession, data_dir: str, max_error: float = 0.002) -> DataFrame:
    """The bad-row share per dataset estimated from a sample sized for ``max_error``."""
    return quality.sampled_rule_score(spark, _all(spark, data_dir), max_error)


def duplicate_profile(spark: SparkSession, data_dir: str, fingerprint: bool = False) -> DataFrame:
    """Rows, distinct rows and excess copies per dataset."""
    return quality.duplicate_profile(_all(spark, data_dir), fingerprint)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the four order exports."""
    tables = {table: read_export(spark, data_dir, name, null_tokens=False)
              for name, table in ORDER_DATASETS.items()}
    return quality.null_profile(tables)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns missing from each export, read from file footers only."""
    columns = {name: read_table(spark, data_dir, table).columns
               for name, table in ORDER_DATASETS.items()}
    return quality.schema_check(spark, columns)


def email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact row with its email and whether it is plausible."""
    return quality.email_validity(read_export(spark, data_dir, SYNTHETIC, null_tokens=False))


def invalid_email_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of contact rows with an implausible or missing email."""
    return quality.invalid_email_count(read_export(spark, data_dir, SYNTHETIC, null_tokens=False))


REPORT_SCHEMA = ("dataset string, total_rows bigint, duplicate_rows bigint, "
                 "invalid_emails bigint, null_states bigint")


def write_quality_report(spark: SparkSession, contacts: DataFrame | None,
                         customers: DataFrame | None, report_path: str) -> DataFrame:
    """Compute the two-row report once, write it as one headed CSV, return it."""
    report = quality.quality_report(contacts, customers)
    rows = report.collect() if report is not None else []
    result = spark.createDataFrame(rows, REPORT_SCHEMA)
    if rows:
        export_csv(result, report_path)
    return result


def _if_landed(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None when the table is not there."""
    try:
        return read()
    except AnalysisException as error:
        if not is_path_not_found(error):
            raise
        return None


def quality_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Contact list versus customer export: rows, copies, bad emails, missing states.

    A table that has not landed has no row.
    """
    contacts = _if_landed(lambda: read_export(spark, data_dir, SYNTHETIC, null_tokens=False))
    customers = _if_landed(lambda: read_export(spark, data_dir, "customers"))
    path = report_path or f"{run_dir(spark, 'reports')}/data_quality_report"
    return write_quality_report(spark, contacts, customers, path)
