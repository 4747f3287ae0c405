"""Phrases whose words occur together more often than by chance.

Texts are cut into pieces at punctuation and line ends and read in lower case
(ASCII letters). Everything is counted per language. A phrase of two or three
words that occurs ``least`` times is a candidate. Cut in two, it scores
``a * a / (left * right)`` from the number of times that it and its parts occur;
the cut with the lowest score counts. A pair that mostly occurs inside one longer
candidate is dropped for it.

Counting goes in three steps:

1. Word counts, which also name the few words so common that their phrases
   would overload a task.
2. Each task counts the phrases of its texts in a HAT-trie
   (:mod:`marketlens.llm.phrase_trie`). A full trie spills whole subtrees as
   sorted runs.
3. Runs are merged per prefix partition: all phrases that begin with a word meet
   in one task. Phrases that begin with a very common word are dealt by their
   first two words, or by all three if both are very common.

Words are compared by 64-bit hashes. The few phrases that occur often enough are
then scored with joins and exact decimals.

Defined cases: a null text is empty; a null language is ``und``; repeated rows
count each time; an empty table gives an empty result; other columns are ignored.
Texts may have any length. Equal scores are ordered by frequency, then by phrase.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlens.llm.phrase_trie import BITS, MASK, PhraseTrie, entries
from marketlens.llm.tables import pieces, read_landed, stage, texts_of

BREAK = b"\xff"             # stands between pieces; no UTF-8 text holds this byte
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r",
                        b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
WORDS_HELD = 500_000        # different words that a task counts before it passes them on
SLICE = 100_000             # words of a text that are read at once
BUFFER = 1 << 20            # words that are sorted before they enter the trie
ENTRIES = 1_500_000         # phrases in a task's trie before subtrees are spilled
SPILL = 500_000             # phrases in a run, about
RUN = 20_000                # phrases in a row of a run, so that 16 bits number its words
ROWS = 32                   # rows of a run that are passed on together
PARTITION = 2_000_000       # words in a prefix partition, about
COMMON = 1000               # a word with more than one in so many is very common
SALTS = 64
RUNS = "prefix long, words binary, phrases binary, counts binary"
PHRASES = "w1 long, w2 long, w3 long, a long"


def split_words(text: str) -> list[bytes]:
    """The words of a text in lower case, with ``BREAK`` between pieces."""
    return text.encode().translate(_READ).replace(b"\n", b" " + BREAK + b" ").split()


def _seed(lang: str) -> int:
    return xxh3_64_intdigest(lang.encode())


def _key(word: bytes, seed: int) -> int:
    """A word's 64-bit key within its language, as a signed integer; never 0."""
    return (xxh3_64_intdigest(word, seed) or 1) - (1 << 63) or 1


def collocations(documents: DataFrame, top: int = 2000, least: int = 10,
                 inside: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``top`` phrases per language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of
    the language; the score is in millionths. A pair is dropped if a longer
    candidate holds it in ``inside`` percent of its occurrences or more.
    """
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stage(_count_words(docs).where(F.col("word").isNull() | (F.col("f") >= least)),
                    "words")
    totals = counted.where("word is null").select("lang", F.col("f").alias("n"))
    words = counted.where("word is not null").select("key", "lang", "word", "f")
    size = int(totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    # At most ``COMMON`` words can be this common, however many there are.
    common = words.where(F.col("f") > size / COMMON).select("key").toPandas()["key"]
    runs = _runs(docs, common.to_numpy(np.int64), 1 + size // PARTITION)
    merged = runs.groupBy("prefix").applyInArrow(_merger(common.to_numpy(np.int64), least), PHRASES)
    phrases = stage(merged.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a"))
                    .where(F.col("a") >= least), "phrases")
    scored = _scored(phrases, words, inside)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = Window.partitionBy("lang", "salt").orderBy(*best)
    return (scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    "n", "score"))


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, key, f``, and with a null word all words of each language."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter] = defaultdict(Counter)
        for batch in pieces(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch), strict=True):
                found[lang].update(split_words(text))
            if sum(map(len, found.values())) > WORDS_HELD:
                yield from table(found)
                found.clear()
        yield from table(found)

    def table(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            counts.pop(BREAK, None)
            seed = _seed(lang)
            words, amounts = [None, *counts], [sum(counts.values()), *counts.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array(words, pa.binary()),
                 pa.array([0] + [_key(w, seed) for w in counts], pa.int64()),
                 pa.array(amounts, pa.int64())], ["lang", "word", "key", "f"])

    return (docs.mapInArrow(count, "lang string, word binary, key long, f long")
            .groupBy("lang", F.col("word").cast("string").alias("word"), "key")
            .agg(F.sum("f").alias("f")))


class _WordIds(dict):
    """Ids of one language's words; new words get the next id of the task."""

    def __init__(self, lang: str, keys: list[int]):
        super().__init__({BREAK: 0})
        self.seed, self.keys = _seed(lang), keys

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self.keys)
        self.keys.append(_key(word, self.seed))
        return found


def _runs(docs: DataFrame, common: np.ndarray, partitions: int) -> DataFrame:
    """Each task's phrase counts as sorted runs, cut by prefix partition.

    From every word on the longest phrase is counted; shorter ones are the sums
    of what they lead to.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, trie = [0], {}, PhraseTrie()
        buffer: list[np.ndarray] = []

        def spill(keep: int) -> Iterator[pa.RecordBatch]:
            """Pass phrases on, a run at a time, until at most ``keep`` stay."""
            hashed = np.array(keys, np.int64)
            while trie.size > keep:
                run = entries(trie.take(max(keep, trie.size - SPILL)))
                yield from _cut_run(*run, hashed, common, partitions)

        def sort_in() -> Iterator[pa.RecordBatch]:
            """Sort the buffer into the trie, which makes room for it before."""
            if buffer:
                phrases, counts = np.unique(np.concatenate(buffer), return_counts=True)
                buffer.clear()
                if trie.size + len(phrases) > ENTRIES:
                    yield from spill(ENTRIES // 2)
                trie.add(phrases, counts)

        for batch in pieces(batches, 64):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch), strict=True):
                words = split_words(text) + [BREAK, BREAK]
                for at in range(0, len(words) - 2, SLICE):
                    if len(keys) + SLICE + 2 > MASK:  # word ids are used up
                        yield from sort_in()
                        yield from spill(0)
                        keys, ids = [0], {}
                    if lang not in ids:
                        ids[lang] = _WordIds(lang, keys)
                    buffer.append(_phrases(words[at:at + SLICE + 2], ids[lang]))
                if sum(map(len, buffer)) > BUFFER:
                    yield from sort_in()
        yield from sort_in()
        yield from spill(0)

    return docs.mapInArrow(count, RUNS)


def _phrases(words: list[bytes], ids: _WordIds) -> np.ndarray:
    """The key of the longest phrase that starts at each word but the last two."""
    found = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    first, second, third = found[:-2], found[1:-1], found[2:]
    keys = first << (2 * BITS) | second << BITS | np.where(second > 0, third, 0)
    return keys[first > 0]


def _cut_run(run: np.ndarray, counts: np.ndarray, keys: np.ndarray, common: np.ndarray,
             partitions: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``RUNS``: phrases of one prefix partition, numbered by the row's own words.

    Phrases are taken apart a slice at a time, as a run may fill much of a task's memory.
    """
    is_common, hashed = np.isin(keys, common), keys.view(np.uint64)
    prefix = np.empty(len(run), np.int32)
    for at in range(0, len(run), SLICE):
        first, second, third = _word_ids(run[at:at + SLICE])
        by_two = is_common[first]
        by_three = by_two & is_common[second]
        mixed = hashed[first] + np.where(by_two, hashed[second] * np.uint64(3), 0) + np.where(
            by_three, hashed[third] * np.uint64(5), 0)
        prefix[at:at + SLICE] = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) \
            % np.uint64(partitions)
    order = np.argsort(prefix, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(prefix[order])) + 1, len(prefix))
    rows, start = [], 0
    for end in ends.tolist():
        for at in range(start, end, RUN):
            part = order[at:min(at + RUN, end)]
            words, numbers = np.unique(_word_ids(run[part]), return_inverse=True)
            rows.append((int(prefix[part[0]]), keys[words].tobytes(),
                         numbers.reshape(3, -1).astype(np.uint16).tobytes(),
                         counts[part].astype(np.uint32).tobytes()))
            if len(rows) == ROWS:
                yield _run_rows(rows)
                rows = []
        start = end
    if rows:
        yield _run_rows(rows)


def _word_ids(phrases: np.ndarray) -> np.ndarray:
    return np.stack([phrases >> (2 * BITS), phrases >> BITS & MASK, phrases & MASK])


def _run_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True),
                                        [pa.int64(), *[pa.binary()] * 3], strict=True)],
        ["prefix", "words", "phrases", "counts"])


def _merger(common: np.ndarray, least: int):
    """Merge the runs of one prefix partition and keep what may occur ``least`` times."""
    def merge(runs: pa.Table) -> pa.Table:
        paths, counts = [], []
        for words, phrases, amounts in zip(*(runs.column(c).to_pylist() for c in
                                             ("words", "phrases", "counts")), strict=True):
            paths.append(np.frombuffer(words, np.int64)[
                np.frombuffer(phrases, np.uint16).reshape(3, -1)])
            counts.append(np.frombuffer(amounts, np.uint32))
        path, count = np.concatenate(paths, axis=1), np.concatenate(counts).astype(np.int64)
        order = np.lexsort(path[::-1])
        path, count = path[:, order], count[order]
        new = np.diff(path, axis=1, prepend=path[:, :1] - 1) != 0
        found = []
        for length in (3, 2):
            starts = np.flatnonzero(new[:length].any(axis=0))
            total = np.add.reduceat(count, starts)
            at = path[:, starts]
            # Pairs of two very common words lie in many partitions, in part.
            split = np.isin(at[:2], common).all(axis=0) & (length == 2)
            keep = (at[length - 1] != 0) & ((total >= least) | split)
            at, total = at[:, keep], total[keep]
            found.append([*at[:length], *[np.zeros_like(total)] * (3 - length), total])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                        names=["w1", "w2", "w3", "a"])

    return merge


def _scored(phrases: DataFrame, words: DataFrame, inside: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the candidates that stand for themselves."""
    pairs = phrases.where("w3 = 0").select("w1", "w2", "a")
    triples = phrases.where("w3 != 0")
    longer = (triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("longer")))
    alone = pairs.join(longer, ["w1", "w2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    known = [words.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}"),
                          F.col("f").alias(f"f{i}"), *(["lang"] if i == 1 else []))
             for i in (1, 2, 3)]
    two = (alone.join(known[0], "w1").join(known[1], "w2")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a",
                   F.col("f1").alias("l"), F.col("f2").alias("r"), _score("f1", "f2").alias("score")))
    three = (triples.join(pairs.withColumnRenamed("a", "left"), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                                F.col("a").alias("right")), ["w2", "w3"])
             .join(known[0], "w1").join(known[1], "w2").join(known[2], "w3")
             .withColumn("late", _score("left", "f3") < _score("f1", "right"))
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                     F.when(F.col("late"), F.col("left")).otherwise(F.col("f1")).alias("l"),
                     F.when(F.col("late"), F.col("f3")).otherwise(F.col("right")).alias("r"))
             .withColumn("score", _score("l", "r")))
    return two.union(three)


def _score(left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact beyond 64 bits."""
    a, left, right = (f"cast({name} as decimal(15,0))" for name in ("a", left, right))
    return F.expr(f"(1000000 * {a} * {a}) div ({left} * {right})")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language in the landed documents."""
    return collocations(read_landed(spark, data_dir, "documents"))
