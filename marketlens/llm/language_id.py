"""Language of a text by a recurrent network over its bytes.

A bidirectional gated recurrent network reads the UTF-8 bytes in stretches and
gives each position a probability per language. A document's probabilities
are the mean over all its positions.

The network is trained by backpropagation through time on a stretch each from
a bounded sample of labelled documents, about ``per_language`` for each
language, whatever the number of documents. Every text is then read whole.

Defined cases: a null text and one without a letter are ``und`` with score 0;
where no document has a label, all are; repeated rows each get a row; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import unit_fraction
from marketlens.llm.recurrent import Adam, Weights, gru_gradient, gru_weights, run_gru
from marketlens.llm.tables import pieces, read_landed, texts_of

UNKNOWN = "und"
HIDDEN = 8
STRETCH = 64            # positions that the network reads in a row
ROWS = 2048             # stretches that are read side by side
PER_LANGUAGE = 600      # labelled documents that training looks at, per language
TAKEN = 4 * STRETCH     # characters that training reads of each
_LETTER = regex.compile(r"\p{L}")


class ByteTagger:
    """Probability of each language at each byte."""

    def __init__(self, languages: list[str], seed: int = 3):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights: Weights = {}
        for way in ("ahead", "back"):
            self.weights[f"in_{way}"] = (0.3 * draw.standard_normal((3 * HIDDEN, 256))
                                         ).astype(np.float32)
            self.weights[f"u_{way}"] = gru_weights(draw, HIDDEN)
        self.weights["out"] = (0.1 * draw.standard_normal((len(languages), 2 * HIDDEN + 1))
                               ).astype(np.float32)

    def _states(self, codes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        return {way: run_gru(lambda t, table=w[f"in_{way}"]: np.take(table, codes[t], axis=1),
                             w[f"u_{way}"], *codes.shape, reverse=way == "back")
                for way in ("ahead", "back")}

    def _chances(self, states: dict[str, np.ndarray], t: int) -> np.ndarray:
        out = self.weights["out"]
        scores = out[:, :HIDDEN] @ states["ahead"][t]
        scores += out[:, HIDDEN:-1] @ states["back"][t]
        scores += out[:, -1:]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int = 400,
              batch: int = 256, seed: int = 4) -> None:
        """``codes`` are bytes, (position, stretch); ``labels`` a language per stretch."""
        draw = np.random.default_rng(seed)
        adam = Adam(self.weights, rate=0.01)
        truth = np.eye(len(self.languages), dtype=np.float32)
        for _ in range(steps):
            rows = draw.integers(0, len(labels), batch)
            adam.descend(self._gradients(codes[:, rows], truth[:, labels[rows]]))

    def _gradients(self, codes: np.ndarray, truth: np.ndarray) -> Weights:
        states, w = self._states(codes), self.weights
        real = (codes > 0).astype(np.float32) / max(1, (codes > 0).sum())
        error = np.stack([self._chances(states, t) - truth for t in range(len(codes))])
        error *= real[:, None, :]
        both = np.concatenate([states["ahead"], states["back"],
                               np.ones((len(codes), 1, codes.shape[1]), np.float32)], axis=1)
        gradients = {"out": np.einsum("tlb,tnb->ln", error, both, optimize=True)}
        wanted = np.einsum("ln,tlb->tnb", w["out"][:, :-1], error, optimize=True)
        order = np.argsort(codes, axis=None, kind="stable")
        seen, first = np.unique(codes.ravel()[order], return_index=True)
        for way, part in (("ahead", wanted[:, :HIDDEN]), ("back", wanted[:, HIDDEN:])):
            table = w[f"in_{way}"]
            slopes, gradients[f"u_{way}"] = gru_gradient(
                lambda t, table=table: np.take(table, codes[t], axis=1),
                w[f"u_{way}"], states[way], part, reverse=way == "back")
            flat = slopes.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order]
            gradients[f"in_{way}"] = np.zeros_like(table)
            gradients[f"in_{way}"][:, seen] = np.add.reduceat(flat, first).T
        return gradients

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over the positions of each text, (text, language)."""
        stretches, owners = [], []
        for row, text in enumerate(texts):
            codes = to_stretches(text)
            stretches.append(codes)
            owners.append(np.full(len(codes), row))
        codes, owner = np.concatenate(stretches), np.concatenate(owners)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(codes), ROWS):
            part = np.ascontiguousarray(codes[at:at + ROWS].T)
            states = self._states(part)
            sums = np.zeros((len(self.languages), part.shape[1]))
            for t in range(STRETCH):
                sums += self._chances(states, t) * (part[t] > 0)
            np.add.at(total, owner[at:at + ROWS], sums.T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def to_stretches(text: str) -> np.ndarray:
    """The text's bytes, lower case, in rows of ``STRETCH``; 0 fills the last."""
    data = np.frombuffer(text.lower().replace("\0", " ").encode(), np.uint8)
    return np.pad(data, (0, -len(data) % STRETCH)).reshape(-1, STRETCH)


def train_tagger(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> ByteTagger | None:
    """A network trained on ``doc_id, text, lang``; None without a labelled text."""
    known = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    begin = 1 + F.floor(unit_fraction(2, "doc_id") * F.greatest(F.length("text") - TAKEN, F.lit(1)))
    rows = (known.where(unit_fraction(1, "doc_id") < share[F.col("lang")]).orderBy("doc_id")
            .select("lang", F.substring("text", begin.cast("int"), F.lit(TAKEN)).alias("part"))
            .collect())
    languages = sorted(counts)
    tagger = ByteTagger(languages)
    codes = [to_stretches(r["part"]) for r in rows]
    if codes:
        labels = np.repeat([languages.index(r["lang"]) for r in rows], [len(c) for c in codes])
        tagger.train(np.ascontiguousarray(np.concatenate(codes).T), labels)
    return tagger


def identify_languages(documents: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its probability."""
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 256):
            texts = texts_of(batch)
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            lettered = [i for i, t in enumerate(texts) if _LETTER.search(t)]
            if tagger and lettered:
                chances = tagger.pooled([texts[i] for i in lettered])
                for i, row in zip(lettered, chances, strict=True):
                    names[i], scores[i] = tagger.languages[row.argmax()], float(row.max())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    docs = documents.select("doc_id", "text")
    return docs.mapInArrow(identify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                     "lang_pred string, score double")


def fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all landed documents; a quarter is held out of training."""
    documents = read_landed(spark, data_dir, "documents")
    tagger = train_tagger(documents.where(fold(4) != 2))
    return identify_languages(documents, tagger).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
