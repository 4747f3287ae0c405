"""Packing documents into training sequences of a fixed length.

Documents become token ids with an end mark. Only a document longer than a
sequence is cut, into full pieces and a rest. Which pieces share a sequence
is decided on the histogram of piece lengths, whose size does not grow with
the data:

* A pattern is a list of lengths that fit a sequence. The linear program asks
  for the fewest patterns that cover every piece.
* Multiplicative weights solve it: each length has a price that rises with the
  share of its pieces still to cover, and a knapsack dynamic program finds the
  patterns worth most at these prices. A round covers an equal share of every
  length, in whole patterns.
* What rounding leaves over goes where it fits best, longest first.

Each piece then gets its number among the pieces of its length, and the plan
says which sequence and offset that number has. Pieces of one length are
numbered in many small groups, so a length that a third of them have is no
burden to one task.

Defined cases: a null or empty text is its end mark alone; repeated rows are
packed as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import pieces, read_landed, stage, texts_of
from marketlens.llm.tokens import WordTokens, word_tokenizer_path

CAPACITY = 2048
END = np.array([0], "<u4").tobytes()
ROUNDS = 24
STEEPNESS = 2.0       # how strongly uncovered lengths rise in price
GROUP = 100_000       # pieces of one length that are numbered together, about


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence. ``tokenizer`` is a file that executors can read.
    """
    cut = stage(_pieces(documents.select("doc_id", "text"), tokenizer, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    histogram = cut.groupBy("length").count().toPandas()
    counts[histogram["length"]] = histogram["count"]
    return _place(cut, plan_sequences(counts), groups=1 + int(counts.sum()) // GROUP)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch),
                                    strict=True):
                ids = words.of_text(text) + END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   "piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are.

    A row places the pieces ``first_rank`` to ``first_rank + times - 1`` of
    ``length`` at ``offset`` of the sequences from ``sequence_id`` on.
    """
    capacity = len(counts) - 1
    left, patterns = counts.copy(), []
    for done in range(ROUNDS):
        if not left.any():
            break
        best_for = _price_patterns(_prices(counts, left), capacity)
        for length in np.flatnonzero(left)[::-1]:
            pattern = Counter([int(length), *best_for(capacity - length)])
            share = -(-left[length] // (ROUNDS - done))
            times = min(share, *(left[k] // n for k, n in pattern.items()))
            if times > 0:
                patterns.append((times, sorted(pattern.elements(), reverse=True)))
                for k, n in pattern.items():
                    left[k] -= n * times
    patterns += _best_fit(left)

    used, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "times", "sequence_id", "offset"],
                        dtype=np.int64)


def _prices(counts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A price per length: its size times the weight of what is uncovered."""
    sizes = np.arange(len(counts))
    share = left / np.maximum(counts, 1)
    mean = (left * sizes).sum() / (counts * sizes).sum()
    # Of equal offers the longer piece wins: short ones fit in anywhere later.
    prices = sizes * np.exp(STEEPNESS * (share - mean)) * (1 + 1e-6 * sizes)
    return np.where(left > 0, prices, -np.inf)


def _price_patterns(prices: np.ndarray, capacity: int):
    """Solve the knapsack for every room up to ``capacity``."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        offers = best[room - 1::-1] + prices[1:room + 1]
        pick = int(offers.argmax())
        best[room], choice[room] = max((best[room - 1], 0), (offers[pick], pick + 1))

    def lengths(room: int) -> list[int]:
        found = []
        while room > 0:
            if choice[room]:
                found.append(int(choice[room]))
            room -= max(choice[room], 1)
        return found

    return lengths


def _best_fit(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Patterns for ``left``, each length going where it leaves least room."""
    capacity = len(left) - 1
    open_: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    open_[capacity][()] = int(left.sum())
    rooms = np.zeros(capacity + 1, bool)
    rooms[capacity] = True
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            room = length + int(rooms[length:].argmax())
            pattern, free = next(iter(open_[room].items()))
            # A pattern that takes the length more than once is filled at once.
            fit = min(room // length, todo)
            times = min(free, todo // fit)
            grown = pattern + (length,) * fit
            _move(open_, rooms, room, pattern, -times)
            _move(open_, rooms, room - fit * length, grown, times)
            todo -= fit * times
    return [(times, list(pattern)) for group in open_ for pattern, times in group.items()
            if pattern]


def _move(open_: list[dict], rooms: np.ndarray, room: int, pattern: tuple, times: int) -> None:
    count = open_[room].get(pattern, 0) + times
    if count:
        open_[room][pattern] = count
    else:
        del open_[room][pattern]
    rooms[room] = bool(open_[room])


def _place(cut: DataFrame, plan: pd.DataFrame, groups: int) -> DataFrame:
    """Number the pieces of each length and look their places up in the plan."""
    plan = plan.sort_values(["length", "first_rank"])
    span = int(plan["times"].max()) + int(plan["first_rank"].max()) + 1 if len(plan) else 1
    starts = (plan["length"] * span + plan["first_rank"]).to_numpy()
    firsts, sequences, offsets = (plan[c].to_numpy() for c in
                                  ("first_rank", "sequence_id", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length * span + rank).to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - firsts[at],
                             "offset": offsets[at]})

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    grouped = cut.withColumn("group", group)
    before = (grouped.groupBy("length", "group").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("group")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("length", "group")
                                 .orderBy("doc_id", "start", "ids_crc32"))
    return (grouped.withColumn("within", within).join(before, ["length", "group"])
            .withColumn("at", place("length", F.col("before") + F.col("within") - 1))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    "at.sequence_id", "at.offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed documents, packed into sequences of 2048 tokens."""
    return pack_documents(read_landed(spark, data_dir, "documents"), word_tokenizer_path())
