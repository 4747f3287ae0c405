"""Near-duplicate documents: a similarity join on word n-grams.

A document is the set of its distinct word n-grams. Two documents link when
``intersection / union`` reaches a threshold, and documents joined by links
form a class. The join is exact (n-grams are compared by 56-bit hashes):

1. Documents with equal sets form a group, of which one member goes on.
2. N-grams get one global order, rare first. Rarity is read from word counts
   over all documents. Sets similar enough share several of their first
   n-grams (the prefix), so a document with too few shared ones has no partner.
3. Documents that share a prefix n-gram meet in one task, where a prefix tree
   finds the links between them (:mod:`marketlens.llm.set_trie`). A meeting too
   large for a task is cut into blocks, and every two blocks meet. Tasks give
   a few links per document, never all pairs.
4. Linked documents are joined into classes.

Defined cases: ASCII letters are compared in lower case; a text with fewer
words than ``n`` counts as one n-gram; empty and null texts link with nothing;
rows with one ``doc_id`` are one document; a row without ``doc_id`` has no
class. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketlens.llm.components import connected_components
from marketlens.llm.set_trie import link_sets
from marketlens.llm.tables import (
    list_array,
    pieces,
    read_landed,
    split_by_keys,
    stage,
    stage_alone,
    texts_of,
)
from marketlens.llm.words import RollingHash, hashes

COUNTERS = 1 << 16  # word counts are kept by hash, in a table of this fixed size
SHARED = 16         # similar prefixes share one n-gram for so many in a set, and
LEAST_SHARED = 8    # this many at least
BLOCK = 1 << 21     # n-grams that one side of a task holds at most, 16 MB


def near_duplicate_classes(documents: DataFrame, n: int = 5, num: int = 80,
                           den: int = 100) -> DataFrame:
    """Per document row: ``doc_id, n_shingles, component_id``.

    Documents link when ``den * intersection >= num * union``. The
    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rarity = _rarity(docs)
    signed = stage(_signatures(docs, n, num, den, rarity), "signatures")
    # Only ids and digests are grouped. An id that occurs twice may stand here twice,
    # which costs a comparison with itself.
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = stage(usable.groupBy("content").agg(F.min("doc_id").alias("doc_id")),
                  "first_of_content")

    def classes_of_links() -> DataFrame:
        groups = _meeting_groups(_first_sets(usable, first), num, den)
        places = stage(groups.groupBy("doc_id").agg(F.collect_list(
            F.struct("meeting", "block_a", "block_b")).alias("places")), "places")
        needed, _ = split_by_keys(docs, F.col("doc_id"), places.select("doc_id"))
        members = _ngram_sets(needed.join(places, "doc_id"), n, rarity)
        return connected_components(_links(members, num, den))

    classes = stage_alone(docs.sparkSession, classes_of_links, "classes")
    named = (first.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("content", F.coalesce("component", "doc_id").alias("component_id")))
    return signed.join(named, "content", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def _rarity(docs: DataFrame) -> np.ndarray:
    """For each word counter, how common its words are, from 0 to 255."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in pieces(batches):
            for text in texts_of(batch):
                words = hashes(text.encode().lower().split())
                total += np.bincount((words % COUNTERS).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(COUNTERS)), pa.array(total)], ["counter", "words"])

    rows = (docs.select("text").mapInArrow(count, "counter long, words long")
            .groupBy("counter").agg(F.sum("words").alias("words")).toPandas())
    counts = np.zeros(COUNTERS)
    counts[rows["counter"]] = rows["words"]
    return np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint64)


def ngram_set(text: str, n: int, rarity: np.ndarray, rolling: RollingHash) -> np.ndarray:
    """The distinct n-grams of a text as ascending integers, rare ones first.

    The top 8 bits say how common the rarest word is, the others are a hash.
    """
    words = hashes(text.encode().lower().split())
    n = min(n, len(words))
    if n == 0:
        return words
    common = rarity[(words % COUNTERS).astype(np.int64)]
    least = np.lib.stride_tricks.sliding_window_view(common, n).min(axis=1)
    return np.unique((least << np.uint64(56)) | (rolling(words, n) >> np.uint64(8)))


def _signatures(docs: DataFrame, n: int, num: int, den: int, rarity: np.ndarray) -> DataFrame:
    """Size, digest and prefix of each document's set."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in pieces(batches):
            sets = [ngram_set(t, n, rarity, rolling) for t in texts_of(batch)]
            prefixes = [s[:len(s) - -(-num * len(s) // den) + max(LEAST_SHARED, len(s) // SHARED)]
                        .view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 list_array(prefixes, pa.int64())],
                ["doc_id", "n_shingles", "content", "prefix"])

    return docs.mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, prefix array<long>")


def _first_sets(signed: DataFrame, first: DataFrame) -> DataFrame:
    """One document of each content. Prefixes are shuffled only where a content repeats."""
    row = ["content", "doc_id"]
    repeats = stage(signed.select(row).join(first, row, "left_anti")
                    .select(F.xxhash64(*row).alias("row_key")), "repeats")
    repeated, single = split_by_keys(signed, F.xxhash64(*row), repeats)
    return single.union(repeated.join(first, row, "left_semi").select(signed.columns))


def _meeting_groups(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Which documents meet in which task: ``meeting, block_a, block_b, doc_id``.

    If two sets have at least ``least`` n-grams in common, then for any smaller
    ``k`` the first ``k`` common ones lie in the first ``size - least + k``
    n-grams of both. Sets are compared at a ``k`` that grows with ``least``, as
    chance finds do, and meet at the first common one, where ``k`` is 1.
    """
    least = F.ceil(F.col("n_shingles") * num / F.lit(den))
    sizes = sets.select("doc_id", "n_shingles").distinct()
    # The largest table here has a row per n-gram, so it holds nothing that a document can tell.
    early = F.transform("prefix", lambda ngram, place: F.struct(
        ngram.alias("ngram"), (place <= F.col("n_shingles") - least).alias("early")))
    prefix = sets.select("doc_id", F.inline(early))
    shared = prefix.groupBy("ngram").count().where("count > 1").select("ngram")
    met = stage(prefix.join(shared, "ngram"), "shared_prefixes")
    able = (met.groupBy("doc_id").agg(F.count("*").alias("found")).join(sizes, "doc_id")
            .where(F.col("found") >= F.least(least, F.greatest(
                F.lit(LEAST_SHARED), F.floor(least / SHARED)))).select("doc_id", "n_shingles"))
    meeting = met.where("early").select("ngram", "doc_id").join(able, "doc_id", "left_semi")
    # The documents of an n-gram meet at the smallest of them. Near duplicates
    # share many n-grams and so meet in few places, not in one per n-gram.
    places = (meeting.groupBy("ngram").agg(F.min("doc_id").alias("place"),
                                           F.count("*").alias("members"))
              .where("members > 1").select("ngram", F.col("place").alias("meeting")))
    pairs = (meeting.join(places, "ngram").select("meeting", "doc_id").distinct()
             .join(able, "doc_id"))
    groups = pairs.groupBy("meeting").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    return (pairs.join(groups, "meeting").withColumn("own", own)
            .withColumn("other", F.explode(others))
            .select("meeting", F.least("own", "other").alias("block_a"),
                    F.greatest("own", "other").alias("block_b"), "doc_id"))


def _ngram_sets(docs: DataFrame, n: int, rarity: np.ndarray) -> DataFrame:
    """The whole set of each document, once for each of its ``places``."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in pieces(batches):
            sets = [ngram_set(t, n, rarity, rolling).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("places"), pa.array(sets, pa.binary())],
                ["doc_id", "places", "ngrams"])

    places = docs.schema["places"].dataType.simpleString()
    return docs.select("doc_id", "text", "places").mapInArrow(
        build, f"doc_id long, places {places}, ngrams binary").select(
        "doc_id", "ngrams", F.inline("places"))


def _links(members: DataFrame, num: int, den: int) -> DataFrame:
    """Links found in each task, as one edge per document at most."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        to = link_sets([np.frombuffer(s, np.uint64) for s in group["ngrams"]], num, den)
        moved = to != np.arange(len(to))
        return pd.DataFrame({"a": ids[moved], "b": ids[to[moved]]})

    return members.groupBy("meeting", "block_a", "block_b").applyInPandas(link, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of landed documents that share nine tenths of their word triples."""
    return near_duplicate_classes(read_landed(spark, data_dir, "documents"), n=3, num=90)
