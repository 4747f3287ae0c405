"""Reproducible contact lists with planted defects, for demonstrating the gates.

Every value is a function of a seed and a key, computed with ``md5`` inside
the JVM, so the same keys give the same contacts on any number of executors
and in any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import unit_fraction
from marketlens.operators.sampling import inject_duplicates

# Invented name parts, places and reserved test domains for generated contacts.
FIRST_NAMES = ["Alira", "Bento", "Cauane", "Dirce", "Elano", "Fiora", "Gildo", "Heloa",
               "Iraci", "Jurema", "Kaue", "Luara", "Moema", "Nairo", "Oreste", "Pietra"]
LAST_NAMES = ["Abreuta", "Bastor", "Coriva", "Damasco", "Esteves", "Farani", "Gouvar",
              "Holanda", "Ibarro", "Juncal", "Lemare", "Mourao", "Nobrega", "Orvalho",
              "Pimenta", "Quental"]
CITIES = ["alto do vale", "barra clara", "campo sereno", "dois riachos", "esperanca nova",
          "fonte branca", "guara mirim", "horizonte", "itapora", "jardim das aguas",
          "lagoa funda", "monte verde", "nova aurora", "porto sol", "rio claro do sul",
          "serra alta"]
DOMAINS = ["mail.example", "inbox.test", "correio.example", "webmail.test"]


def _pick(words: list[str], digest: Column, offset: int) -> Column:
    """A word chosen by two hex digits of ``digest`` at ``offset``."""
    index = F.pmod(F.conv(F.substring(digest, offset, 2), 16, 10).cast("int"), F.lit(len(words)))
    return F.element_at(F.array(*[F.lit(w) for w in words]), index + 1)


def _uuid_text(digest: Column) -> Column:
    """Lower-case 8-4-4-4-12 text in the shape of a version-4 UUID."""
    nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.element_at(F.array(*[F.lit(x) for x in "89ab"]), F.pmod(nibble, F.lit(4)) + 1)
    return F.concat_ws("-",
                       F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.concat(F.lit("4"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)),
                       F.substring(digest, 21, 12))


def generate_contacts(keys: DataFrame, key_col: str, seed: int = 42) -> DataFrame:
    """One clean contact per key: ``customer_id, name, email, city``."""
    key = F.col(key_col).cast("string")
    id_digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), key))
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("person"), key))
    first, last = _pick(FIRST_NAMES, digest, 1), _pick(LAST_NAMES, digest, 3)
    number = F.pmod(F.conv(F.substring(digest, 9, 4), 16, 10).cast("int"), F.lit(100))
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), number.cast("string"),
                     F.lit("@"), _pick(DOMAINS, digest, 5))
    return keys.select(_uuid_text(id_digest).alias("customer_id"),
                       F.concat_ws(" ", first, last).alias("name"),
                       email.alias("email"),
                       _pick(CITIES, digest, 7).alias("city"))


def corrupt_emails(df: DataFrame, rate: float = 0.05, seed: int = 42,
                   column: str = "email") -> DataFrame:
    """Remove every ``@`` from about ``rate`` of the email values.

    Whether a row changes depends only on ``seed`` and the row's values, so
    equal rows change alike and the result is independent of partitioning.
    """
    draw = unit_fraction(seed, *df.columns)
    changed = F.when(F.col(column).isNotNull() & (draw < rate),
                     F.regexp_replace(F.col(column), "@", "")).otherwise(F.col(column))
    return df.withColumn(column, changed)


def synthetic_contacts(keys: DataFrame, key_col: str, seed: int = 42,
                       invalid_rate: float = 0.05, copies: int = 10) -> DataFrame:
    """Contacts for ``keys`` with invalid emails and copied rows planted."""
    return inject_duplicates(corrupt_emails(generate_contacts(keys, key_col, seed),
                                            invalid_rate, seed), copies)


def synthetic_contacts_range(spark: SparkSession, n: int = 1000, seed: int = 42,
                             invalid_rate: float = 0.05, copies: int = 10) -> DataFrame:
    """``n`` generated contacts (plus planted copies) keyed by ``0..n-1``."""
    return synthetic_contacts(spark.range(n), "id", seed, invalid_rate, copies)
