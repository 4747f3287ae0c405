"""Contacts that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.linking import same_person
from marketlens.sources.exports import read_table


def same_person_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each entry of the landed contact list."""
    return same_person(read_table(spark, data_dir, "synthetic_customers"))
