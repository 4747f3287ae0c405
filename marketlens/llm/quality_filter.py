"""Quality of documents, learned without labels.

Several simple rules each vote that a text is good or bad, or abstain. They
overlap and err, so expectation-maximisation estimates from their agreement
how far to trust each vote. The resulting chances label a bounded sample, on
which a linear scorer over hashed features is trained; it judges every text.

Votes are counted over all documents, by pattern, of which there are at most
``3 ** rules``.

Defined cases: a null text and one without a word score 0 and are rejected;
texts of fewer than ``SHORT`` words get few votes and usually pass; repeated
rows score alike; other columns are kept or ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import list_array, pieces, read_landed, texts_of
from marketlens.llm.words import RollingHash, hashes

SLOTS = 1 << 12         # places for hashed features
SAMPLE = 8000           # documents that the scorer learns from, about
SHORT = 12
BAD, NO_VOTE, GOOD = range(3)
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOL_WORDS = re.compile(rb"(?<!\S)[!-/:-@\[-`{-~]+(?!\S)")
_SYMBOL_RUNS = re.compile(rb"[!-/:-@\[-`{-~]{2,}(?=\s|$)")

#: What is measured, and from where on it counts as good and as bad.
RULES = {
    "symbols": (0.045, 0.08),           # share of characters
    "capitals": (0.08, 0.3),            # share of characters
    "symbol_endings": (0.03, 0.2),      # words ending in several symbols
    "symbol_words": (0.02, 0.1),        # words without a letter or digit
    "repeated_triples": (0.05, 0.3),    # word triples that occurred before
    "doubled_words": (0.05, 0.25),      # words equal to the one before
    "open_lines": (0.1, 0.6),           # lines that do not end a sentence
}

# The class of each byte: white space, lower case, capital, digit, other bytes
# of a letter, then every symbol for itself.
_CLASS = np.full(256, 4, np.int64)
_CLASS[list(b" \t\n\v\f\r")] = 0
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[list(_CAPITALS)] = 2
_CLASS[list(b"0123456789")] = 3
_CLASS[list(_SYMBOLS)] = 5 + np.arange(len(_SYMBOLS))


def measure(text: str, rolling: RollingHash) -> tuple[np.ndarray, int]:
    """The value of each rule, and the number of words."""
    data = text.encode()
    words = hashes(data.split())
    triples = rolling(words, 3)
    lines = [line for line in data.split(b"\n") if line.strip()]
    closed = sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
    size, count = max(1, len(data)), max(1, len(words))
    return np.array([
        (size - len(data.translate(None, _SYMBOLS))) / size,
        (size - len(data.translate(None, _CAPITALS))) / size,
        len(_SYMBOL_RUNS.findall(data)) / count,
        len(_SYMBOL_WORDS.findall(data)) / count,
        1 - len(np.unique(triples)) / max(1, len(triples)),
        float((words[1:] == words[:-1]).sum()) / count,
        1 - closed / max(1, len(lines))]), len(words)


def vote(values: np.ndarray, words: int) -> np.ndarray:
    """One vote per rule; none on texts too short to judge."""
    good, bad = np.array(list(RULES.values())).T
    votes = np.where(values <= good, GOOD, np.where(values >= bad, BAD, NO_VOTE))
    return votes if words >= SHORT else np.full(len(votes), NO_VOTE)


def hashed_features(text: str, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights: how words end, and which tenth each measure lies in."""
    kinds = np.concatenate([[0, 0], _CLASS[np.frombuffer(text.encode(), np.uint8)], [0]])
    ends = 2 + np.flatnonzero((kinds[2:-1] > 0) & (kinds[3:] == 0))
    code = (kinds[ends - 2] * 64 + kinds[ends - 1]) * 64 + kinds[ends]
    code, count = np.unique(code, return_counts=True)
    tenth = np.arange(len(values)) * 16 + np.minimum(10 * values, 9).astype(np.int64)
    slots = np.concatenate([code, (1 << 20) + tenth]) * 0x9E3779B1 % (1 << 32) % SLOTS
    return slots, np.concatenate([count / max(1, len(ends)), np.full(len(values), 0.5)])


def estimate_trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100
                   ) -> tuple[np.ndarray, np.ndarray, float]:
    """The chance that texts with each vote pattern are good, by expectation-maximisation.

    Also gives how often each rule casts each vote on bad and on good texts,
    (label, rule, vote), and the share of good texts. At the start, a bad text
    breaks one rule in three and a good one hardly any.
    """
    votes = np.eye(3)[patterns]
    trust = np.array([[[0.35, 0.15, 0.5]], [[0.03, 0.17, 0.8]]]).repeat(patterns.shape[1], axis=1)
    share = 0.8
    for _ in range(rounds):
        # An abstention says nothing.
        said = np.log(trust) * [1, 0, 1]
        fit = np.einsum("prv,lrv->pl", votes, said) + np.log([1 - share, share])
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        good = fit[:, 1] / fit.sum(axis=1)
        mass = np.stack([1 - good, good]) * counts
        trust = np.einsum("lp,prv->lrv", mass, votes) + 0.1
        trust /= trust.sum(axis=2, keepdims=True)
        share = np.clip(mass[1].sum() / mass.sum(), 0.01, 0.99)
    return good, trust, float(share)


def train_scorer(slots: list[np.ndarray], weights: list[np.ndarray], chances: np.ndarray,
                 steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Logistic regression on the chances; the last weight is the offset."""
    x = np.zeros((len(slots), SLOTS + 1), np.float32)
    for row, (slot, weight) in enumerate(zip(slots, weights, strict=True)):
        np.add.at(x[row], np.asarray(slot, np.int64), weight)
    x[:, -1] = 1
    used = np.flatnonzero(x.any(axis=0))
    x = x[:, used]
    w, mean, square = (np.zeros(len(used), np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - chances) / len(x) + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    scorer = np.zeros(SLOTS + 1)
    scorer[used] = w
    return scorer


def learn_quality(documents: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """The scorer's weights, from the votes on all documents."""
    def cast(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in pieces(batches):
            votes, slots, weights = [], [], []
            for text, chosen in zip(texts_of(batch), batch.column("chosen").to_pylist(),
                                    strict=True):
                values, words = measure(text, rolling)
                votes.append("".join(map(str, vote(values, words))))
                found = hashed_features(text, values) if chosen else (np.empty(0, int), np.empty(0))
                slots.append(found[0])
                weights.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes), batch.column("chosen"), list_array(slots, pa.int32()),
                 list_array(weights, pa.float32())], ["votes", "chosen", "slots", "weights"])

    filled = documents.where("text rlike '[^ \\t-\\r]'").select("text")
    total = filled.count()
    if not total:
        return np.zeros(SLOTS + 1)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < sample / total * (1 << 30)
    # Equal texts are chosen together; of each, one is enough to learn from.
    voted = filled.select("text", chosen.alias("chosen")).mapInArrow(
        cast, "votes string, chosen boolean, slots array<int>, weights array<float>")
    rows = (voted.groupBy("votes", "slots", "weights").count().toPandas())
    patterns = rows.groupby("votes")["count"].sum()
    good, _, _ = estimate_trust(np.array([list(map(int, p)) for p in patterns.index]),
                                patterns.to_numpy())
    chance = dict(zip(patterns.index, good, strict=True))
    taught = rows[rows["slots"].map(len) > 0].sort_values("votes")
    if taught.empty:
        return np.zeros(SLOTS + 1)
    return train_scorer(list(taught["slots"]), list(taught["weights"]),
                        taught["votes"].map(chance).to_numpy())


def quality_score(text: str | Column, scorer: np.ndarray) -> Column:
    """0 to 1, higher for better texts; 0.5 and more is worth keeping."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rolling, scores = RollingHash(), []
        for t in texts.fillna(""):
            values, words = measure(t, rolling)
            slots, weights = hashed_features(t, values)
            scores.append(1 / (1 + np.exp(-scorer[slots] @ weights - scorer[-1])) if words else 0)
        return pd.Series(scores, texts.index, dtype=float)

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all landed documents, and which to keep."""
    documents = read_landed(spark, data_dir, "documents")
    scored = documents.select("doc_id", quality_score("text", learn_quality(documents))
                              .alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
