"""One name for each city, however it is spelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(spelling: str) -> str:
    """A name without accents, capitals and extra white space."""
    letters = (c for c in unicodedata.normalize("NFD", spelling)
               if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(T.StringType())
def _plain_names(spellings: pd.Series) -> pd.Series:
    return spellings.map(plain_name)


def standard_city_names(cities: DataFrame) -> DataFrame:
    """The standard name of each spelling in ``cities`` (one column, ``spelling``).

    It is the spelling of that city in the most rows, the smallest of equals.
    Rows are counted before names are compared, so Python sees each spelling
    once.
    """
    counted = (cities.where("spelling is not null").groupBy("spelling")
               .agg(F.count("*").alias("rows")).withColumn("city", _plain_names("spelling")))
    standard = counted.groupBy("city").agg(
        F.min(F.struct(-F.col("rows"), F.col("spelling").alias("name")))["name"]
        .alias("standard_name"))
    return counted.join(standard, "city").select("spelling", "standard_name", "rows")
