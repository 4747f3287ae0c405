"""Finding benchmark items in documents, also when they are reworded.

1. Words that tell an item from chance, those found in few documents, span a
   vector space. Documents are read as overlapping passages and items as
   probes, both weighted by term frequency and inverse document frequency.
2. A randomised singular value decomposition over the passages of all documents
   and the probes gives a latent space of lower rank. Each task adds its
   passages to a sketch whose size depends on the benchmark alone.
3. In that space, a passage close enough to a probe by cosine is a candidate.
4. A candidate counts if the longest common subsequence of words holds most of
   the item, its answer included. The answer is the item's last quarter.

Items of fewer than ``SHORT`` words would meet rewordings by chance. They count
where all their words stand in a row, with a similarity and overlap of 1.

The benchmark is a query set: it is read in blocks of a fixed size, each
against every document.

Defined cases: case and punctuation do not matter; in scripts without spaces
between words each character is a word; null and empty texts match nothing;
repeated items and rows match each on their own; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import pieces, read_landed, stage, texts_of
from marketlens.llm.words import hashes

SHORT = 8
HALF = 32               # words from one passage to the next; a passage has twice as many
ITEMS = 2000            # items in a block
RANK = 256              # dimensions of the latent space
EXTRA = 16              # dimensions that the sketch has beyond them
SPAN = 64               # dimensions worked on at once, since each word takes a row of them
COMMON = 0.002          # share of documents from which on a word tells nothing,
ALWAYS = 8              # except for the rarest few of each probe
COSINE = 0.5
OVERLAP = 0.7           # share of an item's words that must occur in order
ANSWER = 0.5            # and of its answer's words
# Thai to Burmese, Khmer, and Chinese and Japanese with their punctuation.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff00-\uff0f\uff1a-\uff1f\U00020000-\U0003ffff])")
_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff00-\uff0f\uff1a-\uff1f]")
_BLANKS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words, in lower case and without punctuation."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _MARKS.sub(" ", text))
    return hashes(text.lower().encode().translate(_BLANKS).split())


@dataclass
class Item:
    item_id: object
    words: np.ndarray       # numbers in the vocabulary, from 1

    def overlap(self, region: np.ndarray) -> tuple[float, float]:
        """Shares of the item and of its answer found in order in ``region``."""
        answer = self.words[-max(1, len(self.words) // 4):]
        return tuple(common_subsequence(part, region) / len(part) for part in (self.words, answer))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b[np.isin(b, a)].tolist():
        held = row & places[x]
        row = ((row + held) | (row - held)) & full
    return len(a) - row.bit_count()


class Block:
    """A bounded number of items, with the vocabulary and probes they span."""

    def __init__(self, rows: list[tuple[object, str]]):
        words = [(item_id, word_hashes(text or "")) for item_id, text in rows]
        words = [(i, w) for i, w in words if len(w)]
        self.vocabulary = np.unique(np.concatenate([w for _, w in words])) if words else \
            np.empty(0, np.uint64)
        self.items = [Item(i, 1 + np.searchsorted(self.vocabulary, w)) for i, w in words]
        self.probes = [(n, part) for n, item in enumerate(self.items) if len(item.words) >= SHORT
                       for part in np.array_split(item.words, -(-len(item.words) // HALF))]

    def encode(self, text: str) -> np.ndarray:
        """Vocabulary numbers of the text's words, 0 for others."""
        words = word_hashes(text)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0).astype(np.int32)

    def weigh(self, counts: np.ndarray, documents: int) -> None:
        """Set word weights from the number of documents that hold each word."""
        rarity = np.log((1 + documents) / (1 + counts)) + 1
        self.short: dict[int, list[tuple[int, int]]] = {}   # by rarest word: item, its place
        for n, item in enumerate(self.items):
            if len(item.words) < SHORT:
                place = int(counts[item.words].argmin())
                self.short.setdefault(int(item.words[place]), []).append((n, place))
        self.rarest = np.zeros(len(counts), bool)
        self.rarest[list(self.short)] = True
        probed = np.zeros(len(counts), bool)
        for _, part in self.probes:
            probed[part] = True
        telling = probed & (counts <= COMMON * documents)
        for _, part in self.probes:
            terms = np.unique(part)
            telling[terms[np.argsort(counts[terms], kind="stable")[:ALWAYS]]] = True
        self.weights = np.where(telling, rarity, 0).astype(np.float32)
        self.weights[0] = 0
        self.queries = np.zeros((len(self.probes), len(self.weights)), np.float32)
        for row, (_, part) in zip(self.queries, self.probes, strict=True):
            np.add.at(row, part, self.weights[part])

    def copies(self, codes: np.ndarray) -> set[int]:
        """Short items whose words stand in a row in the text."""
        found: set[int] = set()
        for at in np.flatnonzero(self.rarest[codes]) if self.short else ():
            for n, place in self.short[int(codes[at])]:
                words = self.items[n].words
                if n not in found and at >= place and np.array_equal(
                        codes[at - place:at - place + len(words)], words):
                    found.add(n)
        return found

    def passages(self, coded: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Telling words of each passage that has two or more.

        Gives the document and place of each passage, the words of all, and
        where each passage's words begin.
        """
        owners, places, words = [], [], []
        for row, codes in enumerate(coded):
            at = np.flatnonzero(self.weights[codes])
            if len(at) > 1:
                half = at // HALF
                owners.append(np.full(2 * len(at), row))
                places.append(np.concatenate([half, half - 1]))
                words.append(np.tile(codes[at], 2))
        if not owners:
            return (np.empty(0, np.int64),) * 4
        owner, place, word = (np.concatenate(x) for x in (owners, places, words))
        order = np.lexsort((place, owner))
        owner, place, word = owner[order], place[order], word[order]
        first = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(place, prepend=-2))
        counts = np.diff(np.append(first, len(word)))
        keep = counts > 1
        return (owner[first[keep]], place[first[keep]], word[np.repeat(keep, counts)],
                np.cumsum(counts[keep]) - counts[keep])

    def project(self, words: np.ndarray, first: np.ndarray, onto: np.ndarray) -> np.ndarray:
        """Each passage's vector times ``onto``, whose rows are words."""
        weighted = self.weights[:, None] * onto
        return np.concatenate([np.add.reduceat(weighted[:, at:at + SPAN][words], first, axis=0)
                               for at in range(0, onto.shape[1], SPAN)], axis=1)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, overlap``: which documents hold which items.

    ``similarity`` is the cosine in the latent space, ``overlap`` the share of
    the item's words found in order.
    """
    docs = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text")
    blocks = 1 + items.count() // ITEMS
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = Block([tuple(r) for r in rows.collect()])
        kind = items.schema["item_id"].dataType.simpleString()
        matches = _match_block(docs, block, kind)
        found = matches if found is None else found.union(matches)
    return found


def _match_block(docs: DataFrame, block: Block, item_type: str) -> DataFrame:
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, similarity double, overlap double"
    if not block.items:
        return docs.sparkSession.createDataFrame([], schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            coded = [block.encode(t).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(coded, pa.binary())], ["doc_id", "words"])

    coded = stage(docs.mapInArrow(encode, f"doc_id {doc_type}, words binary"), "benchmark_words")
    counts = _sum_arrays(coded, lambda texts: sum(
        (np.bincount(np.unique(t), minlength=len(block.vocabulary) + 1) for t in texts),
        np.zeros(len(block.vocabulary) + 1)), len(block.vocabulary) + 1)
    block.weigh(counts, coded.count())
    if block.probes:
        basis = latent_basis(coded, block)
        probes = block.queries @ basis
        probes /= np.maximum(np.linalg.norm(probes, axis=1, keepdims=True), 1e-9)
    else:
        basis = probes = np.zeros((0, 0), np.float32)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = _codes(batch)
            best = {(row, item): (1.0, 1.0) for row, codes in enumerate(texts)
                    for item in block.copies(codes)}
            for row, item, place, cosine in _candidates(block, texts, basis, probes):
                reach = len(block.items[item].words)
                start = max(0, place * HALF - reach)
                whole, answer = block.items[item].overlap(
                    texts[row][start:(place + 2) * HALF + reach])
                if whole >= OVERLAP and answer >= ANSWER:
                    best[row, item] = max(best.get((row, item), (0.0, 0.0)), (cosine, whole))
            rows = pa.array([row for row, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows),
                 pa.array([block.items[i].item_id for _, i in best],
                          pa.int64() if item_type == "bigint" else None),
                 pa.array([x for x, _ in best.values()], pa.float64()),
                 pa.array([x for _, x in best.values()], pa.float64())],
                ["doc_id", "item_id", "similarity", "overlap"])

    return coded.mapInArrow(match, schema)


def _codes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w, np.int32) for w in batch.column("words").to_pylist()]


def _candidates(block: Block, texts: list[np.ndarray], basis: np.ndarray, probes: np.ndarray
                ) -> Iterator[tuple[int, int, int, float]]:
    """Document, item, place and cosine wherever a passage is close to a probe."""
    owner, place, words, first = block.passages(texts)
    if len(owner):      # never without probes, as no word tells anything then
        latent = block.project(words, first, basis)
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        cosines = latent @ probes.T
        for passage, probe in zip(*np.nonzero(cosines >= COSINE), strict=True):
            yield (int(owner[passage]), block.probes[probe][0], int(place[passage]),
                   float(cosines[passage, probe]))


def latent_basis(coded: DataFrame, block: Block, seed: int = 8) -> np.ndarray:
    """The leading right singular vectors of passages and probes, (word, dimension).

    With ``A`` the matrix of all passages and probes and ``S`` random, the
    product ``A'A S`` is a sum over passages, and it and ``S`` give the
    leading singular vectors. Probes are weighted to matter as much as all
    passages together, so that items no document holds are represented too.
    """
    size = len(block.weights)
    rank = min(RANK + EXTRA, size)
    random = np.random.default_rng(seed).standard_normal((size, rank)).astype(np.float32)

    def sketch(texts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((size, rank + 1), np.float32)
        _, _, words, first = block.passages(texts)
        if len(first):
            lengths = np.diff(np.append(first, len(words)))
            latent = block.project(words, first, random)
            passage = np.repeat(np.arange(len(first)), lengths)
            order = np.argsort(words, kind="stable")
            each, begin = np.unique(words[order], return_index=True)
            weight = block.weights[each]
            for at in range(0, rank, SPAN):
                seen = latent[:, at:at + SPAN][passage[order]]
                total[each, at:at + seen.shape[1]] = \
                    np.add.reduceat(seen, begin, axis=0) * weight[:, None]
            total[each, -1] = np.diff(np.append(begin, len(words))) * weight ** 2
        return total

    sums = _sum_arrays(coded, sketch, size * (rank + 1)).reshape(size, rank + 1)
    queries = block.queries.astype(np.float64)
    level = max(1.0, sums[:, -1].sum()) / (queries ** 2).sum()
    product = sums[:, :-1] + level * queries.T @ (queries @ random)
    # Nystroem's formula: A'A is close to Y (S'Y)^-1 Y' for Y = A'A S.
    values, vectors = np.linalg.eigh((random.T @ product + product.T @ random) / 2)
    sound = values > 1e-8 * values.max()
    half = product @ (vectors[:, sound] / np.sqrt(values[sound]))
    return np.linalg.svd(half, full_matrices=False)[0][:, :RANK].astype(np.float32)


def _sum_arrays(coded: DataFrame, measure, size: int) -> np.ndarray:
    """The sum over all documents of an array that batches of texts give.

    Each task adds up its own, a few tasks add up theirs, and the driver the
    rest; all hold one array at a time.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in pieces(batches):
            total += measure(_codes(batch)).ravel()
        yield _packed(total)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in pieces(batches, 1):
            total += np.frombuffer(batch.column("part")[0].as_buffer(), np.float32)
        yield _packed(total)

    parts = coded.select("words").mapInArrow(add, "part binary")
    rows = parts.repartition(4).mapInArrow(add_up, "part binary").collect()
    return sum((np.frombuffer(r["part"], np.float32).astype(np.float64) for r in rows),
               np.zeros(size))


def _packed(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents that hold items of the landed benchmark."""
    return find_benchmark_items(read_landed(spark, data_dir, "documents"),
                                read_landed(spark, data_dir, "benchmark"))
