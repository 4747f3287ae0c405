"""Toxicity of a text by a recurrent network over its words.

Each word enters the network twice: as a whole, and as the character runs in
it, so that unseen forms of a known insult count too. Both inputs say how much
more often toxic documents hold the word or run than others, which is counted
over all labelled documents. A bidirectional gated recurrent network with
attention pooling reads every window of ``WINDOW`` words, each half covered by
the next. A document is as toxic as its worst window.

The network is trained in numpy on a bounded sample of labelled documents,
``PER_LABEL`` of each label. For these, counts leave out the part of the
documents that they are in, so that a word does not vouch for itself. Equal
texts are in one part. Executors cut the sampled texts into windows, so the
driver holds a few windows per text however long it is.

Defined cases: null and empty texts score 0; without both labels to learn
from, all texts do; repeated rows each get a row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import unit_fraction
from marketlens.llm.language_id import fold
from marketlens.llm.recurrent import Adam, Weights, gru_gradient, gru_weights, run_gru
from marketlens.llm.tables import pieces, read_landed, texts_of

WINDOW = 32
HIDDEN = 8
ROWS = 4096             # windows that are read side by side
SLOTS = 1 << 18         # words and character runs are counted by hash, in this many places
RUNS = (3, 4, 5)        # lengths of character runs, word ends included
PARTS = 4               # parts of the labelled documents that are counted apart
PER_LABEL = 2000        # documents of each label that training looks at
SURE_AT = 4000          # labelled documents beyond which more add no certainty
INPUTS = 3
_EDGE = b".,;:!?\"'()[]{}<>|#*$%&+-=_/\\~^`@"


def word_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counting slots of each word: its own, and those of its character runs.

    Gives the slot per word, the slots of all runs, and where each word's runs
    begin. Every word has at least one run.
    """
    text = np.frombuffer(b"".join(b"^" + w + b"$  " for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 4
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(text)) - begins[owner]
    slots, owners, value = [], [], np.zeros(len(text), np.uint64)
    for n in range(1, max(RUNS) + 1):
        value = value[:len(text) - n + 1] * np.uint64(0x100000001B3) + text[n - 1:]
        if n in RUNS:
            # A run ends with the word's end mark at the latest.
            fits = place[:len(value)] + n <= np.maximum(lengths - 2, n)[owner[:len(value)]]
            slots.append(_slot(value[fits], n))
            owners.append(owner[:len(value)][fits])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    whole = np.add.reduceat(text * np.uint64(0x9E3779B97F4A7C15) ** place.astype(np.uint64), begins)
    return (_slot(whole, 0), np.concatenate(slots)[order],
            np.searchsorted(owners[order], np.arange(len(words))))


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(SLOTS)).astype(np.int64)


def clean_word(word: str) -> bytes:
    return word.encode().strip(_EDGE)


class WordInputs(dict):
    """The network's inputs for words, kept for words met again.

    They are the word's weight and the highest and mean weight of its runs.
    """

    def __init__(self, weights: np.ndarray, keep: int = 400_000):
        super().__init__()
        self.weights, self.keep = weights, keep
        self.table = np.zeros((keep, INPUTS), np.float32)

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the inputs of its words, (word, input)."""
        texts_words = [t.lower().split() for t in texts]
        new = set().union(*texts_words).difference(self)
        if len(self) + len(new) > self.keep:
            self.clear()
            new = set().union(*texts_words)
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), INPUTS), np.float32)
        if new:
            whole, runs, first = word_slots([clean_word(w) for w in new])
            weight = self.weights[runs]
            counts = np.diff(np.append(first, len(runs)))
            start = len(self)
            self.table[start:start + len(new)] = np.stack(
                [self.weights[whole], np.maximum.reduceat(weight, first),
                 np.add.reduceat(weight, first) / counts], axis=1)
            self.update(zip(new, range(start, start + len(new)), strict=True))
        return [self.table[np.fromiter(map(self.__getitem__, w), np.int64, len(w))]
                for w in texts_words]


def slot_weights(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How surely a slot speaks for toxicity, from -4 to 4.

    ``counts`` are documents with the slot, (label, slot), of ``documents`` in
    all. The weight is the log odds ratio in units of its standard error, so
    that chance finds in few documents weigh little. The error never falls
    below that of ``SURE_AT`` documents: otherwise every slight difference would
    become certain as the corpus grows, and weights would mean something else
    at every size.
    """
    seen, total = counts + 0.5, documents[:, None] + 1.0
    odds = np.log(seen / total)
    least = seen * min(1, SURE_AT / max(documents.sum(), 1))
    sure = (odds[1] - odds[0]) / np.sqrt((1 / least).sum(axis=0))
    return np.clip(sure, -4, 4).astype(np.float32)


class WindowNetwork:
    """A bidirectional recurrent network with attention pooling."""

    def __init__(self, seed: int = 6):
        draw = np.random.default_rng(seed)
        self.weights: Weights = {}
        for way in ("ahead", "back"):
            self.weights[f"in_{way}"] = (0.5 * draw.standard_normal((3 * HIDDEN, INPUTS + 1))
                                         ).astype(np.float32)
            self.weights[f"u_{way}"] = gru_weights(draw, HIDDEN)
        self.weights["attend"] = np.zeros(2 * HIDDEN, np.float32)
        self.weights["out"] = (0.1 * draw.standard_normal(2 * HIDDEN + 1)).astype(np.float32)

    def _forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
        """States, attention, pooled state and probability of each window."""
        w, (steps, _, batch) = self.weights, x.shape
        states = np.concatenate(
            [run_gru(lambda t, m=w[f"in_{way}"]: m @ x[t], w[f"u_{way}"], steps, batch,
                     reverse=way == "back") for way in ("ahead", "back")], axis=1)
        focus = np.einsum("n,tnb->tb", w["attend"], states) - 1e4 * ~real
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,tnb->nb", focus, states)
        return states, focus, pooled, 1 / (1 + np.exp(-(w["out"][:-1] @ pooled + w["out"][-1])))

    def score(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        return self._forward(x, real)[-1]

    def gradients(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> Weights:
        w = self.weights
        states, focus, pooled, chance = self._forward(x, real)
        error = ((chance - truth) / len(truth)).astype(np.float32)
        found = {"out": np.append(pooled @ error, error.sum())}
        to_pooled = w["out"][:-1, None] * error
        to_focus = np.einsum("nb,tnb->tb", to_pooled, states)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        found["attend"] = np.einsum("tb,tnb->n", to_focus, states)
        wanted = focus[:, None] * to_pooled + to_focus[:, None] * w["attend"][:, None]
        for way, part in (("ahead", slice(HIDDEN)), ("back", slice(HIDDEN, None))):
            slopes, found[f"u_{way}"] = gru_gradient(
                lambda t, m=w[f"in_{way}"]: m @ x[t], w[f"u_{way}"], states[:, part],
                wanted[:, part], reverse=way == "back")
            found[f"in_{way}"] = np.einsum("tgb,tib->gi", slopes, x, optimize=True)
        return found

    def train(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray, steps: int = 400,
              batch: int = 256, seed: int = 7) -> None:
        """A quarter of each step are toxic windows."""
        draw, adam = np.random.default_rng(seed), Adam(self.weights, rate=0.01)
        sides = [np.flatnonzero(truth == label) for label in (0, 1)]
        for _ in range(steps):
            rows = np.concatenate([draw.choice(side, n) for side, n in
                                   zip(sides, (3 * batch // 4, batch // 4), strict=True)])
            adam.descend(self.gradients(x[:, :, rows], real[:, rows], truth[rows]))


def windows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text's inputs, (window, word, input + 1), and which words are real.

    The last input is constant, which gives the gates an offset.
    """
    n, half = len(inputs), WINDOW // 2
    count = max(1, -(-n // half) - 1)
    padded = np.zeros(((count + 1) * half, INPUTS + 1), np.float32)
    padded[:n, :INPUTS] = inputs
    padded[:n, INPUTS] = 1
    halves = padded.reshape(count + 1, half, INPUTS + 1)
    found = np.concatenate([halves[:-1], halves[1:]], axis=1)
    return found, found[:, :, INPUTS] > 0


class ToxicityModel:
    """Slot weights and the network that reads them."""

    def __init__(self, weights: np.ndarray, network: WindowNetwork):
        self.weights, self.network = weights, network

    def score(self, texts: list[str], inputs: WordInputs) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        scores = np.zeros(len(texts))
        parts = [(i, *windows(x)) for i, x in enumerate(inputs.of_texts(texts)) if len(x)]
        if not parts:
            return scores
        owner = np.concatenate([np.full(len(x), i) for i, x, _ in parts])
        x = np.concatenate([x for _, x, _ in parts])
        real = np.concatenate([r for _, _, r in parts])
        for at in range(0, len(x), ROWS):
            part = np.ascontiguousarray(x[at:at + ROWS].transpose(1, 2, 0))
            np.maximum.at(scores, owner[at:at + ROWS],
                          self.network.score(part, real[at:at + ROWS].T))
        return scores


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   per_label: int = PER_LABEL) -> ToxicityModel | None:
    """A model from ``doc_id, text`` and ``doc_id, toxic``; None unless both labels occur."""
    texts = documents.where("length(text) > 0").select("doc_id", "text")
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int").alias("part")
    # Labels are as many as documents, so both sides are dealt by id at every size.
    counts, totals = _count_slots(texts.join(known.hint("shuffle_hash"), "doc_id")
                                  .select("text", "toxic", part))
    documents_by_label = totals.sum(axis=0)
    if not documents_by_label.all():
        return None
    keep = F.when(F.col("toxic") == 1, F.lit(per_label / documents_by_label[1])).otherwise(
        F.lit(per_label / documents_by_label[0]))
    # About ``per_label`` rows of each label are left here, few enough to broadcast.
    chosen = F.broadcast(known.where(unit_fraction(1, "doc_id") < keep))
    others = np.stack([slot_weights(counts.sum(axis=0) - counts[part],
                                    documents_by_label - totals[part]) for part in range(PARTS)])
    x, real, truth = _training_windows(texts.join(chosen, "doc_id")
                                       .select("doc_id", "text", "toxic", part), others)
    network = WindowNetwork()
    if 0 < truth.sum() < len(truth):
        network.train(x, real, truth)
    return ToxicityModel(slot_weights(counts.sum(axis=0), documents_by_label), network)


def _training_windows(sample: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows to learn from, (word, input + 1, window), their real words and labels.

    ``weights`` are the slot weights for the texts of each part.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = [WordInputs(w, keep=50_000) for w in weights]
        for batch in pieces(batches, 64):
            ids, found, toxics = [], [], []
            for doc_id, text, toxic, part in zip(
                    batch.column("doc_id").to_pylist(), texts_of(batch),
                    batch.column("toxic").to_pylist(), batch.column("part").to_pylist(),
                    strict=True):
                words, = inputs[part].of_texts([text])
                if len(words):
                    for window in _telling_windows(words, toxic):
                        ids.append(doc_id)
                        found.append(window.astype("<f4").tobytes())
                        toxics.append(toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.binary()),
                 pa.array(toxics, pa.int32())], ["doc_id", "window", "toxic"])

    rows = (sample.withColumn("doc_id", F.col("doc_id").cast("long"))
            .mapInArrow(cut, "doc_id long, window binary, toxic int")
            .orderBy("doc_id", "window").toArrow())
    x = np.frombuffer(b"".join(rows["window"].to_pylist()), "<f4").reshape(-1, WINDOW, INPUTS + 1)
    return (np.ascontiguousarray(x.transpose(1, 2, 0)), (x[:, :, INPUTS] > 0).T,
            rows["toxic"].to_numpy())


def _telling_windows(inputs: np.ndarray, toxic: int) -> np.ndarray:
    """The windows to learn from: the worst of a toxic text, the worst four of another."""
    x, _ = windows(inputs)
    return x[np.argsort(-np.sort(x[:, :, 0] + x[:, :, 1], axis=1)[:, -3:].sum(axis=1),
                        kind="stable")[:1 if toxic else 4]]


def _count_slots(known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents with each slot, (part, label, slot), and documents, (part, label)."""
    size = PARTS * 2 * SLOTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + PARTS * 2, np.int64)
        for batch in pieces(batches):
            for text, toxic, part in zip(texts_of(batch), batch.column("toxic").to_pylist(),
                                         batch.column("part").to_pylist(), strict=True):
                group = 2 * part + toxic
                total[size + group] += 1
                if words := list({clean_word(w) for w in text.lower().split()}):
                    whole, runs, _ = word_slots(words)
                    total[group * SLOTS + np.unique(np.concatenate([whole, runs]))] += 1
        slots = np.flatnonzero(total)
        for at in range(0, len(slots), 1 << 16):
            part = slots[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])],
                                             ["slot", "documents"])

    rows = (known.select("text", "toxic", "part").mapInArrow(count, "slot long, documents long")
            .groupBy("slot").agg(F.sum("documents").alias("documents")).toArrow())
    total = np.zeros(size + PARTS * 2)
    total[rows["slot"].to_numpy()] = rows["documents"].to_numpy()
    return total[:size].reshape(PARTS, 2, SLOTS), total[size:].reshape(PARTS, 2)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score``: 0 to 1, higher for texts likelier to be toxic."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = WordInputs(model.weights) if model else None
        for batch in pieces(batches, 256):
            texts = texts_of(batch)
            scores = model.score(texts, inputs) if model else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             ["doc_id", "score"])

    docs = documents.select("doc_id", "text")
    return docs.mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all landed documents; a fifth of the labels is held out of training."""
    documents = read_landed(spark, data_dir, "documents")
    labels = read_landed(spark, data_dir, "labels").select("doc_id", "toxic").where(fold(5) != 0)
    model = train_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
