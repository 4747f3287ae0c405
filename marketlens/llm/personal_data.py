"""Personal data in texts: fixed patterns and a trained sequence labeller.

Patterns find e-mail and IP addresses, card and international phone numbers.
A linear-chain conditional random field over word shapes adds what has no
fixed form: secrets such as access tokens, national phone numbers and identity
numbers. It learns from the small labelled table below.

The labeller gives a label only near a digit, since each of its kinds holds
one. A text is therefore read whole, but only the stretches around digits
are decoded, each as a whole and all stretches of a batch at once.

Defined cases: null and empty texts have no spans; repeated rows each get
their own; other columns are ignored, or kept by :func:`redact`.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.crf import LinearChainCRF
from marketlens.llm.tables import pieces, read_landed, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "local_phone", "national_id")
SPANS = "array<struct<kind: string, start: int, end: int>>"

# Made-up examples: {kind} marks what to find. In them H stands for a random
# hexadecimal digit, 9 for a random digit and w for a random invented word.
LABELLED = """
w w token = "{secret:HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH}" w w
TOKEN = "{secret:HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH}" w w
w token = "{secret:HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH}"
w secret: {secret:HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH} w w
w password = "{secret:HHHHHHHHHHHH}" w w
w password: {secret:HHHHHHHHHHHHHHHH} w
api_key = {secret:HHHHHHHHHHHHHHHHHHHHHHHH} w w
w api key {secret:HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH} w
w call {local_phone:(999) 999-9999} w w
w phone {local_phone:999-999-9999} w w
tel. {local_phone:999 999 9999} w
w phone: {local_phone:(999) 999-9999}.
w ssn {national_id:999-99-9999} w w
w id number {national_id:999-99-9999}.
w 99 phone {local_phone:(999) 999-9999}, 9 w phone {local_phone:(999) 999-9999}; call 9
call {local_phone:999-999-9999} call {local_phone:999-999-9999} 999 w call {local_phone:999-999-9999}
9999 tel. {local_phone:999 999 9999}, tel. {local_phone:999 999 9999} w 99 phone {local_phone:999-999-9999}
w ssn {national_id:999-99-9999}, 99 ssn {national_id:999-99-9999} phone {local_phone:(999) 999-9999} 99.9
w w commit HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH w w
w checksum HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH w w
w w HHHHHHHHHHHHHHHH w w
w w 9999999999999999 w w
9999999999999 w w w
w w +9 (999) 999-9999 w w
w w 999.99.9.99 w w
w w.99@w9.w.w w w
w version 9. w w
w w 9.9. w
w w 99 w w
w in 9999, w w
w w 9999-99-99 w
w w 99:99 w w
w w 999,999 w
w w 9 w 99 w 9
w = 99 w; w = 999 w
w "999" w w
"""

_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_DIGITS = re.compile(r"[0-9][^\W_]*+")
_REST = re.compile(r"[^\W_]*+")
_NEAR = 32        # characters on either side of a token with digits that are decoded with it
TOGETHER = 256    # texts that are decoded side by side

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255
                     for p in (part.lstrip("0") for part in m[0].split(".")))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@`` and a domain with a dot, from one ``@`` to the next."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


class Labeller:
    """Finds the added kinds by word shape, trained on ``LABELLED``."""

    def __init__(self, copies: int = 12, seed: int = 5):
        draw = random.Random(seed)
        self.labels = ["O"] + [f"{p}-{k}" for k in ADDED_KINDS for p in "BI"]
        lines = [_fill(line, draw) for line in LABELLED.strip().split("\n") for _ in range(copies)]
        self.cues = {w.lower() for w in re.findall(r"[A-Za-z]{2,}", re.sub(
            r"\{\w+:|H+", " ", LABELLED))}
        self.numbers: dict[tuple, int] = {}
        rows = []
        for text, spans in lines:
            tokens = [m.span() for m in _TOKEN.finditer(text)]
            rows.append((self._features(text, tokens, learn=True), [self._label(t, spans)
                                                                    for t in tokens]))
        features, real = _pad([f for f, _ in rows])
        labels = np.zeros(real.shape, np.int64)
        labels[real] = np.concatenate([y for _, y in rows])
        self.crf = LinearChainCRF(len(self.numbers) + 1, len(self.labels))
        self.crf.train(features, labels, real)
        for i, label in enumerate(self.labels):
            if label[0] == "I":     # goes on with a span, so only one of its kind comes before
                self.crf.start[i] = -np.inf
                self.crf.move[[x[2:] != label[2:] for x in self.labels], i] = -np.inf

    def _label(self, token: tuple[int, int], spans: list[Span]) -> int:
        for kind, start, end in spans:
            if start <= token[0] < end:
                return self.labels.index(("B-" if token[0] == start else "I-") + kind)
        return 0

    def _shape(self, word: str) -> str:
        if word.isdigit():
            return f"9{min(len(word), 12)}"
        if any(c.isdigit() for c in word):
            return f"a9{min(len(word) // 8, 4)}"
        low = word.lower()
        return low if not word.isalpha() or low in self.cues else "a"

    def _features(self, text: str, tokens: list[tuple[int, int]], learn: bool = False) -> np.ndarray:
        """Numbers of each token's features: shapes of it and its neighbours."""
        shapes = ["", ""] + [self._shape(text[a:b]) for a, b in tokens] + ["", ""]
        rows = []
        for i in range(2, len(shapes) - 2):
            named = (("own", shapes[i]), ("before", shapes[i - 1]), ("after", shapes[i + 1]),
                     ("second before", shapes[i - 2]), ("second after", shapes[i + 2]),
                     ("with before", shapes[i - 1], shapes[i]),
                     ("with after", shapes[i], shapes[i + 1]))
            if learn:
                for name in named:
                    self.numbers.setdefault(name, len(self.numbers) + 1)
            rows.append([self.numbers.get(name, 0) for name in named])
        return np.array(rows, np.int64).reshape(-1, 7)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The added spans of each text."""
        found: list[list[Span]] = [[] for _ in texts]
        places, features = [], []
        for row, text in enumerate(texts):
            for start, end in _stretches(text):
                tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
                places.append((row, tokens))
                features.append(self._features(text, tokens))
        if places:
            for (row, tokens), labels in zip(places, self.crf.decode(features), strict=True):
                found[row] += self._read(texts[row], tokens, labels)
        return found

    def _read(self, text: str, tokens: list[tuple[int, int]], labels: np.ndarray) -> list[Span]:
        spans: list[Span] = []
        for (start, end), label in zip(tokens, labels, strict=True):
            prefix, _, kind = self.labels[label].partition("-")
            if prefix == "B":
                spans.append((kind, start, end))
            elif prefix == "I":
                spans[-1] = (kind, spans[-1][1], end)
        return [s for s in spans if any(c.isdigit() for c in text[s[1]:s[2]])]


def _fill(line: str, draw: random.Random) -> tuple[str, list[Span]]:
    """A labelled line with random digits and words, and its spans."""
    text, spans = "", []
    for part in re.split(r"(\{\w+:[^}]*\})", line):
        marked = re.fullmatch(r"\{(\w+):(.*)\}", part)
        body = re.sub(r"H+", lambda m: "".join(draw.choices("0123456789abcdef", k=len(m[0]))),
                      marked[2] if marked else part)
        if "H" not in (marked[2] if marked else part):
            body = re.sub("9", lambda _: str(draw.randrange(10)), body)
        body = re.sub(r"\bw(?![a-z])", lambda _: "".join(draw.choices("aeinorst", k=5)), body)
        if marked:
            spans.append((marked[1], len(text), len(text) + len(body)))
        text += body
    return text, spans


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around tokens with digits, cut between tokens."""
    start = end = -1
    for m in _DIGITS.finditer(text):
        low = _token_start(text, max(0, _token_start(text, m.start()) - _NEAR))
        if low > end:
            if end >= 0:
                yield start, end
            start = low
        end = _REST.match(text, min(len(text), m.end() + _NEAR)).end()
    if end >= 0:
        yield start, end


def _token_start(text: str, at: int) -> int:
    """Where the token that holds the character at ``at`` begins."""
    while at and text[at].isalnum() and text[at - 1].isalnum():
        at -= 1
    return at


def _pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    real = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros((*real.shape, sequences[0].shape[-1]), np.int64)
    padded[real] = np.concatenate(sequences)
    return padded, real


def find_spans(texts: list[str], labeller: Labeller) -> list[list[Span]]:
    """Pattern spans of each text, then added ones that do not overlap them."""
    result = []
    for text, added in zip(texts, labeller.spans(texts), strict=True):
        base = pattern_spans(text)
        in_order = sorted(base, key=lambda s: s[1])
        starts, reach = [s[1] for s in in_order], [0, *accumulate((s[2] for s in in_order), max)]
        # How far the pattern spans reach that begin before an added one ends.
        added = [s for s in added if reach[bisect_left(starts, s[2])] <= s[1]]
        result.append(base + sorted(added, key=lambda s: (ADDED_KINDS.index(s[0]), s[1])))
    return result


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: where each document holds personal data.

    Positions are code points, ``end`` exclusive, ordered by kind and start.
    """
    labeller = Labeller()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, TOGETHER):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
                     for found in find_spans(texts_of(batch), labeller)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                       ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    docs = documents.select("doc_id", "text")
    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                 f"spans {SPANS}")


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each span in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind that starts first.
    Null texts stay null.
    """
    labeller = Labeller()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        filled, cleaned = list(texts.fillna("")), []
        for at in range(0, len(filled), TOGETHER):
            part = filled[at:at + TOGETHER]
            cleaned += [replace_spans(t, s) for t, s in
                        zip(part, find_spans(part, labeller), strict=True)]
        # Objects, since an array of fixed-width text is as wide as the longest.
        return pd.Series(cleaned, texts.index, dtype=object).mask(texts.isna(), None)

    return documents.withColumn("text", clean("text"))


def replace_spans(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every landed document."""
    found = personal_data(read_landed(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
