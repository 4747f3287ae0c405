"""Removal of passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A window
repeats when the same words start anywhere in a document with a smaller id;
overlapping repeated windows merge into maximal intervals, whose words go.

Three facts keep the counted windows few without losing one:

* A document with the same words as an earlier one is repeated whole.
* Equal windows hold the same least hash of a shorter run of words, their
  anchor. Only windows whose anchor occurs in two documents can repeat, and
  a text has about one anchor per sixteen words.
* Counting and matching are an aggregation and a join on the window hash, so
  a passage that a third of all documents share is combined before the
  shuffle and split by adaptive execution after it.

Defined cases: null text counts as empty; a text shorter than the window is
kept; a row without ``doc_id`` neither removes nor loses words; rows with the
same ``doc_id`` do not remove each other's words. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketlens.llm.tables import list_array, pieces, read_landed, stage, texts_of
from marketlens.llm.words import MULTIPLIERS, RollingHash, hashes, sliding_min

WINDOW = 50


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: ``doc_id, n_words, n_removed, text, removed``.

    ``text`` holds the kept words joined by one space, ``removed`` the cut
    intervals as word positions (``start`` inclusive, ``end`` exclusive).
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.xxhash64("text").alias("text_key"))
    signed = stage(_signatures(docs.where("doc_id is not null"), window), "signatures")
    first = signed.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    judged = signed.join(first, "content")
    copies = judged.where("doc_id > first_id").select(
        "doc_id", "text_key", F.lit(None).cast("array<int>").alias("starts"))
    anchors = judged.where("doc_id = first_id").select(
        "doc_id", "text_key", F.explode("anchors").alias("anchor"))
    shared = _in_two_documents(anchors, ["anchor"])
    suspects = (anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id", "text_key")
                .agg(F.collect_set("anchor").alias("anchors")))
    windows = stage(_windows(docs.join(suspects, ["doc_id", "text_key"]), window), "windows")
    seen = _in_two_documents(windows, ["hash_a", "hash_b"])
    repeated = (windows.join(seen, ["hash_a", "hash_b"]).where("doc_id > first_seen")
                .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")))
    marks = copies.union(repeated).withColumn("hit", F.lit(True))
    return _cut(docs.join(marks.dropDuplicates(["doc_id", "text_key"]),
                          ["doc_id", "text_key"], "left"), window)


def _in_two_documents(rows: DataFrame, key: list[str]) -> DataFrame:
    return (rows.groupBy(*key).agg(F.min("doc_id").alias("first_seen"),
                                   F.max("doc_id").alias("last_seen"))
            .where("first_seen < last_seen").drop("last_seen"))


def _anchor_length(window: int) -> int:
    return max(1, 2 * window // 5)


def _anchor_of_windows(words: np.ndarray, window: int, rolling: RollingHash) -> np.ndarray:
    """For each window of the text, the least hash of a shorter run in it."""
    short = _anchor_length(window)
    return sliding_min(rolling(words, short), window - short + 1)


def _signatures(docs: DataFrame, window: int) -> DataFrame:
    """Content digest and anchors of each text that has a whole window."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in pieces(batches):
            kept, digests, anchors = [], [], []
            for row, text in enumerate(texts_of(batch)):
                words = hashes(text.encode().split())
                if len(words) >= window:
                    kept.append(row)
                    digests.append(xxh3_128_digest(words.tobytes()))
                    anchors.append(np.unique(_anchor_of_windows(words, window, rolling))
                                   .view(np.int64))
            part = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(digests, pa.binary()),
                 list_array(anchors, pa.int64())], ["doc_id", "text_key", "content", "anchors"])

    return docs.mapInArrow(
        sign, "doc_id long, text_key long, content binary, anchors array<long>")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows whose anchor is among the row's shared ``anchors``."""
    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = map(RollingHash, MULTIPLIERS)
        for batch in pieces(batches, 128):
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            ids = batch.column("doc_id").to_pylist()
            keys = batch.column("text_key").to_pylist()
            shared = batch.column("anchors").to_pylist()
            for doc_id, key, text, anchors in zip(ids, keys, texts_of(batch), shared, strict=True):
                words = hashes(text.encode().split())
                own = _anchor_of_windows(words, window, first).view(np.int64)
                starts = np.flatnonzero(np.isin(own, np.array(anchors, np.int64)))
                for column, values in zip(columns, (
                        first(words, window)[starts].view(np.int64),
                        second(words, window)[starts].view(np.int64),
                        np.full(len(starts), doc_id), np.full(len(starts), key), starts),
                        strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), kind) for c, kind in
                 zip(columns, [pa.int64()] * 4 + [pa.int32()], strict=True)],
                ["hash_a", "hash_b", "doc_id", "text_key", "start"])

    return docs.select("doc_id", "text_key", "text", "anchors").mapInArrow(
        hash_windows, "hash_a long, hash_b long, doc_id long, text_key long, start int")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Merge the repeated windows of each text and drop their words."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            totals, gone, texts, spans = [], [], [], []
            for text, hit, starts in zip(texts_of(batch), batch.column("hit").to_pylist(),
                                         batch.column("starts").to_pylist(), strict=True):
                words = text.encode().split()
                intervals = ([] if not hit else [(0, len(words))] if starts is None
                             else merge_windows(starts, window))
                kept, at = [], 0
                for start, end in intervals:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                totals.append(len(words))
                gone.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
                spans.append([{"start": a, "end": b} for a, b in intervals])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "n_words", "n_removed", "text", "removed"])

    return docs.select("doc_id", "text", "hit", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string, "
             "removed array<struct<start: int, end: int>>")


def merge_windows(starts: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by windows that begin at ``starts``."""
    merged: list[tuple[int, int]] = []
    for start in sorted(starts):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], start + window)
        else:
            merged.append((start, start + window))
    return merged


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each landed document once repeated passages are gone."""
    cut = remove_repeated(read_landed(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
