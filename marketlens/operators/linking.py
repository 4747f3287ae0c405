"""Records of one thing, entered more than once with small differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir

MAX_EDITS = 2
# Groups of more contacts than this are compared by finer keys.
CROWD = 50


def _staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _without(text: Column, place: Column) -> Column:
    """``text`` without its character at ``place`` (from 0); all of it at its end."""
    return F.concat(F.substring(text, F.lit(1), place), F.substring(text, place + 2, F.length(text)))


def _places(text: Column) -> Column:
    return F.sequence(F.lit(0), F.length(text))


def _coarse_keys() -> Column:
    """Keys of which two contacts share one if they are within two edits.

    Either the e-mails differ by one edit at most, and are equal once each has lost
    up to one character, or both edits are in the e-mail and the names are equal.
    """
    email = F.transform(_places(F.col("email")), lambda i: F.xxhash64(
        F.lit("email"), "city", _without(F.col("email"), i)))
    return F.array_distinct(F.array_append(email, F.xxhash64(F.lit("name"), "city", "name")))


def _fine_keys() -> Column:
    """As the coarse keys, but from name and e-mail together without up to two characters."""
    text = F.concat_ws("\n", "name", "email")
    once = F.transform(_places(text), lambda i: _without(text, i))
    twice = F.transform(F.array_distinct(once), lambda t: F.transform(
        _places(t), lambda i: F.xxhash64(F.lit("both"), "city", _without(t, i))))
    return F.array_distinct(F.flatten(twice))


def similar_contacts(contacts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` of nodes of one city within two edits, name and e-mail together.

    ``contacts`` holds distinct ``node, name, email, city``. Only contacts that share a
    key are compared. Where more than ``crowd`` share one, as with a common name in a
    large city, they get finer keys instead, so no pair is lost and no group of merely
    similar contacts is compared in full.
    """
    keyed = _staged(contacts.select("node", F.explode(_coarse_keys()).alias("key")), "contact_keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, "key")
    crowded = shared.where(F.col("size") > crowd).select("node").distinct()
    finer = contacts.join(crowded, "node", "left_semi").select(
        "node", F.explode(_fine_keys()).alias("key"))
    keys = shared.where(F.col("size") <= crowd).select("node", "key").union(finer)
    pairs = (keys.withColumnRenamed("node", "a").join(keys.withColumnRenamed("node", "b"), "key")
             .where("a < b").select("a", "b").distinct())
    for side in ("a", "b"):
        texts = contacts.select(F.col("node").alias(side), F.col("name").alias(f"name_{side}"),
                                F.col("email").alias(f"email_{side}"),
                                F.col("city").alias(f"city_{side}"))
        pairs = pairs.join(texts, side)
    edits = F.levenshtein("name_a", "name_b") + F.levenshtein("email_a", "email_b")
    return pairs.where((F.col("city_a") == F.col("city_b")) & (edits <= MAX_EDITS)).select("a", "b")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first`` for each node of ``links`` (``a, b``): the smallest node it is linked with.

    Each pass takes over the smallest label among the neighbours and then that
    label's own label, so chains shorten by half or more. Every pass is written out.
    """
    both = _staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = _staged(both.groupBy(F.col("a").alias("node")).agg(
        F.least("a", F.min("b")).alias("first")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near")))
        moved = labels.join(near, "node").select("node", F.least("first", "near").alias("step"),
                                                 (F.col("near") < F.col("first")).alias("moved"))
        ahead = labels.select(F.col("node").alias("step"), F.col("first").alias("jump"))
        labels = _staged(moved.join(ahead, "step").select(
            "node", F.least("step", "jump").alias("first"), "moved"), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "first")
        labels = labels.drop("moved")


def same_person(contacts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One ``person_id`` for all entries of a person: ``customer_id, person_id, entries``.

    Entries match if their cities are equal and at most two edits in all turn name and
    e-mail of one into those of the other; case and outer white space do not count. Those
    that match, directly or through others, are one person, known by the smallest
    ``customer_id``. Entries without name, city or e-mail match none. Repeated rows
    are one entry; of an id with several texts each text is matched.
    """
    def plain(column: str) -> Column:
        return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")).alias(column)

    entries = contacts.select("customer_id", plain("name"), plain("email"), plain("city")).distinct()
    texts = ["name", "email", "city"]
    # Equal entries are one node, however many there are.
    nodes = _staged(entries.where("name is not null and city is not null and email != ''")
                    .groupBy(*texts).agg(F.min("customer_id").alias("node")), "contacts")
    groups = linked_groups(similar_contacts(nodes, crowd))
    known = nodes.join(groups, "node", "left").select(
        *texts, F.coalesce("first", "node").alias("person_id"))
    people = _staged(entries.join(known, texts, "left").groupBy("customer_id").agg(
        F.coalesce(F.min("person_id"), "customer_id").alias("person_id")), "people")
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("entries")),
                       "person_id").select("customer_id", "person_id", "entries")
