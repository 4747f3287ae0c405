"""Packing documents into sequences without padding, by column generation.

Documents become token ids with an end mark. Full sequences are cut from long
ones; what is left of each is a piece shorter than a sequence. Pieces are the
demand of a cutting-stock problem, stated on the histogram of their lengths:

* A pattern is a list of lengths that fill a sequence exactly. The linear
  program asks for the most sequences that the pieces at hand can fill.
* Its columns are generated: a knapsack dynamic program finds the patterns
  that are cheapest at the program's current prices of lengths, until none
  improves it.
* The solution is rounded to whole patterns. The pieces of each length are
  ranked, and a pattern takes the next ranks of its lengths.
* Pieces that no whole pattern takes are laid end to end and cut at every full
  sequence, and the last rest is cut into powers of two. So no token is padding,
  and documents are cut only here.

The plan has a bounded size. Ranks need no order among all pieces: each task
numbers its own, and counts per task and length say where its numbers start.

Defined cases: a null or empty text is its end mark alone; repeated rows are
packed as often as they occur; an empty table gives an empty result; other
columns are ignored. Texts may have any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import pieces, read_landed, stage, texts_of
from marketlens.llm.tokens import ByteTokens, byte_tokenizer_path

CAPACITY = 1024
END = np.array([0], "<u4").tobytes()
SLACK = 1e-2        # how far below its upper bound the linear program may stop
PRICINGS = 400      # knapsack runs at most; the program then stops with what it has
COLUMNS = 40        # patterns taken from one knapsack run
GAIN = 1e-3         # sequences that one more use of a new pattern must save


def pack_without_padding(documents: DataFrame, tokenizer: str,
                         capacity: int = CAPACITY) -> DataFrame:
    """Per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` are the piece's token ids, four little-endian bytes each. ``start``
    counts the document's ids before the piece, ``offset`` the ids before it in
    its sequence. ``tokenizer`` is a file that executors can read.
    """
    cut = stage(_pieces(documents.select("doc_id", "text"), tokenizer, capacity), "pieces")
    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(
        Window.unboundedPreceding, -1)
    lots = stage(cut.groupBy("length", "lot").agg(F.count("*").alias("pieces"))
                 .withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))),
                 "lots")
    counts = np.zeros(capacity + 1, np.int64)
    histogram = lots.groupBy("length").agg(F.sum("pieces").alias("pieces")).toPandas()
    counts[histogram["length"]] = histogram["pieces"]
    return _place(cut.join(lots.drop("pieces"), ["length", "lot"]), Plan(counts))


def _pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces with the task that made them (``lot``) and their number among its equally long."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, lot = ByteTokens(tokenizer), TaskContext.get().partitionId()
        numbers = np.zeros(capacity + 1, np.int64)
        for batch in pieces(batches, 256):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch),
                                    strict=True):
                ids = tokens.of_text(text) + END
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, at // 4, length, len(ids) // 4, lot, numbers[length], part))
                    numbers[length] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "start", "length", "doc_tokens", "lot", "number", "ids"])

    return docs.mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, "
                "length long, doc_tokens long, lot long, number long, ids binary")


class Plan:
    """Where the pieces of each length and rank go.

    ``counts`` are pieces by length, up to the capacity.
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.used, sequence, rows = np.zeros_like(counts), 0, []
        for times, lengths in fill_sequences(counts):
            offset = 0
            for length in lengths:
                rows.append((length, self.used[length], sequence, offset))
                self.used[length] += times
                offset += length
            sequence += times
        rows.sort()
        table = np.array(rows, np.int64).reshape(-1, 4)
        self.first_rank, self.sequence, self.offset = table[:, 1:].T
        self.rows_of = np.searchsorted(table[:, 0], np.arange(self.capacity + 2))
        # The others lie end to end behind these sequences, length by length.
        lengths = np.arange(self.capacity + 1)
        rest = (counts - self.used) * lengths
        self.rest_from, self.rest_sequence = np.cumsum(rest) - rest, sequence
        self.full, last = divmod(int(rest.sum()), self.capacity)
        sizes = [1 << bit for bit in range(last.bit_length())[::-1] if last >> bit & 1]
        self.last_ends = self.full * self.capacity + np.cumsum([0, *sizes])

    def places(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """The piece's parts as ``(tokens, sequence, offset)``; one unless it is cut."""
        if rank < self.used[length]:
            start, end = self.rows_of[length:length + 2]
            row = start + np.searchsorted(self.first_rank[start:end], rank, side="right") - 1
            return [(length, int(self.sequence[row] + rank - self.first_rank[row]),
                     int(self.offset[row]))]
        at = int(self.rest_from[length] + (rank - self.used[length]) * length)
        parts, end = [], at + length
        while at < end:
            number, offset = divmod(at, self.capacity)
            until = at - offset + self.capacity
            if number == self.full:
                part = int(np.searchsorted(self.last_ends, at, side="right")) - 1
                number, offset = number + part, at - int(self.last_ends[part])
                until = int(self.last_ends[part + 1])
            parts.append((min(until, end) - at, self.rest_sequence + number, offset))
            at = min(until, end)
        return parts


def fill_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Whole patterns ``(times, lengths)`` that fill sequences with the pieces there are."""
    capacity = len(counts) - 1
    patterns = [(int(counts[capacity]), [capacity])] if counts[capacity] else []
    left = counts.copy()
    left[[0, capacity]] = 0
    solution = sorted(_solve(left), key=lambda found: found[0] % 1, reverse=True)
    # Round down, then let the patterns with the largest fractions take what is left.
    for share in (np.floor, np.ceil):
        for times, lengths in solution:
            needed, each = np.unique(lengths, return_counts=True)
            whole = min(int(share(times + 1e-6)), int((left[needed] // each).min()))
            if whole:
                left[needed] -= whole * each
                patterns.append((whole, lengths))
    return patterns


def _solve(counts: np.ndarray) -> list[tuple[float, list[int]]]:
    """The linear program's patterns and how often each is used.

    A revised simplex method that starts without any pattern. Rows are the
    lengths that occur; ``prices`` say what one more piece of each is worth.
    """
    sizes = np.flatnonzero(counts)
    n, capacity = len(sizes), len(counts) - 1
    basis: list[list[int] | None] = [None] * n
    inverse, amounts, prices = np.eye(n), counts[sizes].astype(float), np.zeros(n)
    most, value = (sizes * counts[sizes]).sum() / capacity, 0.0
    row_of = {int(size): row for row, size in enumerate(sizes)}

    def enter(column: np.ndarray, gain: float, pattern: list[int] | None) -> None:
        nonlocal value, prices, inverse
        steps = np.where(column > 1e-9, amounts / np.where(column > 1e-9, column, 1), np.inf)
        row = int(steps.argmin())
        amount = steps[row]
        pivot = inverse[row] / column[row]
        touched = np.flatnonzero(column)
        inverse[touched] -= np.outer(column[touched], pivot)
        inverse[row] = pivot
        amounts[:] = np.maximum(amounts - column * amount, 0)
        amounts[row], basis[row] = amount, pattern
        prices = prices + gain * pivot
        value += gain * amount

    for _ in range(PRICINGS if n else 0):
        if value >= (1 - SLACK) * most:
            break
        better = False
        for row in np.flatnonzero(prices < -1e-9):
            if prices[row] < -1e-9:
                enter(inverse[:, row].copy(), -prices[row], None)
                better = True
        # Of equally cheap lengths those with most pieces to spare take a step furthest.
        spare = np.array([0 if p else a for p, a in zip(basis, amounts, strict=True)])
        scarce = np.minimum(spare.max() / np.maximum(spare, 1e-9), 1e3) if spare.any() else 0
        for pattern in _cheapest_patterns(sizes, np.maximum(prices, 0) + 1e-5 * (1 + scarce),
                                          capacity):
            rows = [row_of[length] for length in pattern]
            gain = 1 - prices[rows].sum()
            if gain > GAIN:
                enter(inverse[:, rows].sum(axis=1), gain, pattern)
                better = True
        if not better:
            break
    return [(float(a), p) for a, p in zip(amounts, basis, strict=True) if p and a > 1e-6]


def _cheapest_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> list[list[int]]:
    """For the lengths with the cheapest ones, a pattern that fills the capacity.

    ``cost[room]`` is the least price of lengths that fill ``room`` exactly.
    """
    cost, choice = np.full(capacity + 1, np.inf), np.zeros(capacity + 1, np.int64)
    cost[0] = 0
    for room in range(int(sizes[0]), capacity + 1):
        fitting = int(np.searchsorted(sizes, room, side="right"))
        offers = cost[room - sizes[:fitting]] + prices[:fitting]
        pick = int(offers.argmin())
        cost[room], choice[room] = offers[pick], sizes[pick]
    through = prices + cost[capacity - sizes]
    found = []
    for row in np.argsort(through, kind="stable")[:COLUMNS]:
        if through[row] < 1:
            pattern, room = [int(sizes[row])], capacity - int(sizes[row])
            while room:
                pattern.append(int(choice[room]))
                room -= int(choice[room])
            found.append(sorted(pattern, reverse=True))
    return found


def _place(cut: DataFrame, plan: Plan) -> DataFrame:
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 4096):
            rows, source = [], []
            columns = [batch.column(c).to_pylist() for c in
                       ("start", "length", "before", "number", "ids")]
            for row, (start, length, before, number, ids) in enumerate(zip(*columns, strict=True)):
                at = 0
                for tokens, sequence, offset in plan.places(length, before + number):
                    rows.append((start + at, tokens, sequence, offset,
                                 ids[4 * at:4 * (at + tokens)]))
                    source.append(row)
                    at += tokens
            kept = batch.select(["doc_id", "doc_tokens"]).take(pa.array(source, pa.int64()))
            start, length, sequence, offset, ids = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 kept.column(1), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut.select("doc_id", "doc_tokens", "start", "length", "before", "number", "ids") \
        .mapInArrow(place, f"doc_id {cut.schema['doc_id'].dataType.simpleString()}, start long, "
                           "length long, doc_tokens long, sequence_id long, offset long, ids binary")


def unpadded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed documents in full sequences of 1024 tokens, with a checksum of each piece."""
    packed = pack_without_padding(read_landed(spark, data_dir, "documents"), byte_tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
