"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of landed tables. Its result is written to the shared work folder and
read back, so stages run, fail and restart on their own.

Rows without ``doc_id`` pass every stage that does not reject them by text;
an empty or missing text is rejected by the first. A stage without rows gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.packing import pack_documents
from marketlens.llm.personal_data import redact
from marketlens.llm.quality_filter import learn_quality, quality_score
from marketlens.llm.tables import (
    free_name,
    pass_few_texts,
    read_landed,
    split_by_keys,
    stage,
    stage_alone,
)
from marketlens.llm.tokens import word_tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    pass_few_texts(spark)
    return docs.where(quality_score("text", learn_quality(docs)) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id.

    A row is known by its id and text together, so different texts under one id
    both stay. Rows without an id are chosen only where no other is in the class.
    """
    pass_few_texts(spark)
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("row_key"), "doc_id", "text")

    def surplus() -> DataFrame:
        """Keys of rows that go and, with ``keep``, of those that stay once."""
        rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"),
                                            F.count("*").alias("copies"))
        classes = near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
        members = rows.join(classes.select(F.col("doc_id").alias("row_key"), "component_id")
                            .distinct(), "row_key")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
        chosen = members.groupBy("component_id").agg(first.alias("first")).select(
            "first.row_key", F.lit(True).alias("keep"))
        return (rows.join(chosen, "row_key", "left").where("keep is null or copies > 1")
                .select(F.col("row_key").alias("surplus_key"), "keep"))

    found = stage_alone(spark, surplus, "surplus")
    name = free_name(docs, "surplus_key")
    found = found.withColumnRenamed("surplus_key", name)
    matches = key == F.col(name)
    suspects, others = split_by_keys(docs, key, found.select(name))
    once = suspects.join(found.where("keep"), matches, "left_semi")
    return (others.union(suspects.join(found, matches, "left_anti"))
            .union(once.dropDuplicates(["doc_id", "text"])))


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    pass_few_texts(spark)
    # Texts stand for themselves here, so that rows without an id are checked too.
    key = F.xxhash64("text")
    texts = docs.select(key.alias("doc_id"), "text")
    name = free_name(docs, "leaked_text")

    def leaked_texts() -> DataFrame:
        found = find_benchmark_items(texts, read_landed(spark, data_dir, "benchmark"))
        return found.select(F.col("doc_id").alias(name)).distinct()

    leaked = stage_alone(spark, leaked_texts, "leaked")
    suspects, others = split_by_keys(docs, key, leaked)
    return others.union(suspects.join(leaked, key == F.col(name), "left_anti"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` brought up to date."""
    pass_few_texts(spark)
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pass_few_texts(spark)
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality filter", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_landed(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
