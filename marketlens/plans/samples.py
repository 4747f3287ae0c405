"""Sampling, planted-defect and contact-generation jobs, and model scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.verdicts import parsed_reply
from marketlens.operators import sampling, scoring, synthetic
from marketlens.schemas import ALL_DATASETS, SYNTHETIC
from marketlens.session import run_dir
from marketlens.sources.exports import read_export, read_exports


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_exports(spark, data_dir, list(ALL_DATASETS), null_tokens=False)


def validation_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each dataset's first ``n`` distinct rows as JSON, the sample a scorer sees."""
    return sampling.validation_sample(_raw(spark, data_dir), n)


def sample_records_json(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each dataset's sample as one JSON array, the payload of a scoring prompt."""
    return sampling.sample_records_json(sampling.validation_sample(_raw(spark, data_dir), n))


def inject_duplicates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The contact list with copies of its first ``k`` rows appended."""
    return sampling.inject_duplicates(read_export(spark, data_dir, SYNTHETIC, null_tokens=False), k)


def corrupt_emails(spark: SparkSession, data_dir: str, rate: float = 0.05,
                   seed: int = 42) -> DataFrame:
    """The contact list with ``@`` removed from about ``rate`` of its emails."""
    return synthetic.corrupt_emails(read_export(spark, data_dir, SYNTHETIC, null_tokens=False),
                                    rate, seed)


def synthetic_customers_generate(spark: SparkSession, data_dir: str, seed: int = 42,
                                 invalid_rate: float = 0.05, copies: int = 10) -> DataFrame:
    """A contact list with one generated contact per person of the customer export.

    Persons are the distinct ``customer_unique_id`` values, so the list grows
    with the customer base; invalid emails and copied rows are planted.
    """
    people = (read_export(spark, data_dir, "customers")
              .select("customer_unique_id").where(F.col("customer_unique_id").isNotNull())
              .distinct())
    return synthetic.synthetic_contacts(people, "customer_unique_id", seed, invalid_rate, copies)


def model_score(spark: SparkSession, data_dir: str, judge: Callable[[str], str],
                n: int = 5, by: str | None = None,
                landing_path: str | None = None) -> DataFrame:
    """Ask ``judge`` to score head samples; land the replies, then parse them.

    One sample per dataset, or with ``by`` one per value of that column in
    each dataset that has it. Output: ``dataset`` (and ``key``), ``reply,
    error_message, received_at, status, score, issues``.
    """
    datasets = _raw(spark, data_dir)
    picked = (sampling.keyed_validation_sample(datasets, by, n) if by
              else sampling.validation_sample(datasets, n))
    samples = sampling.sample_records_json(picked)
    landing = landing_path or f"{run_dir(spark, 'landing')}/model_replies"
    scoring.model_score(samples, judge).write.mode("append").parquet(landing)
    replies = spark.read.parquet(landing)
    parsed = parsed_reply(F.col("reply"))
    ids = ["dataset", "key"] if by else ["dataset"]
    return replies.select(*ids, "reply", "error_message", "received_at",
                          parsed["status"].alias("status"), parsed["score"].alias("score"),
                          parsed["issues"].alias("issues"))
