"""Jobs over the landed replies of a quality-scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality, verdicts
from marketlens.schemas import ORDER_DATASETS
from marketlens.sources.exports import read_exports, read_table


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judge_replies")


def parse_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed model reply read into status, score and issues."""
    return verdicts.parse_verdict(_replies(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and upload gate decisions for each landed model reply."""
    return verdicts.quality_gate(verdicts.parse_verdict(_replies(spark, data_dir)))


def verdict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable score and issue labels for each landed model reply."""
    return verdicts.verdict_labels(verdicts.parse_verdict(_replies(spark, data_dir)))


def validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload log per order export: deduped rows, copies removed, latest verdict."""
    profiles = quality.duplicate_profile(read_exports(spark, data_dir, list(ORDER_DATASETS)))
    return verdicts.validation_log(profiles, _replies(spark, data_dir))
