"""Phrases, packing without padding and hard negatives against plain statements of the rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import collocations, cutting_stock, hard_negatives, vector_search
from marketlens.llm.phrase_trie import PhraseTrie, entries
from marketlens.llm.tokens import ByteTokens, byte_tokenizer_path
from tests.llm.rows import SCHEMA, frame, odd_documents


def expected_phrases(rows: list[tuple], top: int, least: int, inside: int) -> list[tuple]:
    """All phrases by counting each one, with Python's unbounded integers."""
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    found = []
    for lang, f in counts.items():
        best = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and b >= least
                                   and 100 * b >= inside * a for q, b in f.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def phrase_documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["the", "New", "york", "Times", "é", "of", "x", "\x1c", "a-b"]
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", ". "])
                       for _ in range(draw.randint(0, 60)))
        rows.append((i, text + " new york times" * draw.randint(0, 2), draw.choice(["en", "de", None]),
                     None, None))
    return rows + [(200, None, "en", None, None), (201, "", None, None, None), rows[0],
                   (None, "the of " * 3000, "en", None, None)]


@pytest.mark.parametrize("limits", [{}, {"ENTRIES": 20, "BUFFER": 50, "PARTITION": 500, "COMMON": 5,
                                         "SLICE": 7, "RUN": 6, "WORDS_HELD": 10}])
def test_phrases_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    rows = phrase_documents()
    found = collocations.collocations(frame(spark, rows), top=40, least=4)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 40, 4, 50)


def test_phrase_scores_beyond_64_bits(spark):
    # Made-up counts of a corpus far larger than a test can hold.
    a, left, right = 9 * 10**11 + 7, 10**12 + 3, 3 * 10**12 + 1
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score("l", "r")).first()[0] == 10**6 * a * a // (left * right)


def test_trie_bursts_and_spills_without_loss():
    draw = np.random.default_rng(1)
    trie, taken = PhraseTrie(burst=5), Counter()
    expected: Counter = Counter()
    for _ in range(30):
        ids = draw.integers(1, 6, (3, 200))
        keys = ids[0] << 42 | ids[1] << 21 | ids[2]
        expected.update(keys.tolist())
        trie.add(*np.unique(keys, return_counts=True))
        for key, count in zip(*entries(trie.take(60)), strict=True):
            taken[int(key)] += int(count)
    for key, count in zip(*entries(trie.take(0)), strict=True):
        taken[int(key)] += int(count)
    assert taken == expected and trie.size == 0


def test_phrases_leave_the_trie_before_it_is_overfull(monkeypatch):
    sizes = []

    class Watched(PhraseTrie):
        def add(self, keys, counts):
            super().add(keys, counts)
            sizes.append(self.size)

    class Here:
        """Gives the function that tasks run."""
        def mapInArrow(self, function, schema):
            return function

    for name, value in {"PhraseTrie": Watched, "ENTRIES": 3000, "BUFFER": 1000, "SLICE": 100}.items():
        monkeypatch.setattr(collocations, name, value)
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(100)]
    count = collocations._runs(Here(), np.empty(0, np.int64), 3)
    rows = pa.table({"lang": ["en"] * 100, "text": texts}).to_batches()
    passed = sum(len(c) // 4 for b in count(iter(rows)) for c in b.column("counts").to_pylist())
    assert passed == 100 * 100 and max(sizes) <= 3000


def test_unpadded_sequences(spark):
    rows, capacity = odd_documents(), 64
    exact = Tokenizer.from_file(byte_tokenizer_path())
    packed = cutting_stock.pack_without_padding(frame(spark, rows), byte_tokenizer_path(), capacity)
    found = packed.toPandas()
    by_sequence = found.sort_values("offset").groupby("sequence_id")
    for _, pieces in by_sequence:
        ends = pieces["offset"] + pieces["length"]
        assert pieces["offset"].tolist() == [0, *ends[:-1]]
        assert ends.iloc[-1] == capacity or ends.iloc[-1].bit_count() == 1
    assert (by_sequence["length"].sum() < capacity).sum() <= 6

    def joined(pieces) -> list[int]:
        return np.frombuffer(b"".join(pieces), "<u4").tolist()

    texts = Counter((doc_id, str(exact.encode(text or "", add_special_tokens=False).ids + [0]))
                    for doc_id, text, *_ in rows)
    unique = found[found["doc_id"].isin([i for i, *_ in rows if i not in (None, 4)])]
    whole = unique.sort_values("start").groupby("doc_id")["ids"].agg(joined)
    assert all(texts[doc_id, str(ids)] == 1 for doc_id, ids in whole.items())
    assert found["length"].sum() == sum(n * (text.count(",") + 1) for (_, text), n in texts.items())


@pytest.mark.parametrize("lengths", [[600] * 50, [5], [], list(range(1, 64)) * 9, [63, 1] * 40])
def test_plan_gives_every_token_one_place(lengths):
    counts = np.bincount(lengths, minlength=65).astype(np.int64)[:65]
    plan, taken = cutting_stock.Plan(counts), Counter()
    for length in np.flatnonzero(counts):
        for rank in range(counts[length]):
            parts = plan.places(int(length), rank)
            assert sum(n for n, *_ in parts) == length
            taken.update((s, o + i) for n, s, o in parts for i in range(n))
    assert all(n == 1 for n in taken.values())
    sizes = Counter(s for s, _ in taken)
    assert all(n == 64 or n.bit_count() == 1 for n in sizes.values())


def test_byte_tokens_equal_the_tokenizer():
    exact, own = Tokenizer.from_file(byte_tokenizer_path()), ByteTokens(byte_tokenizer_path())
    texts = [f"a{c}b {c}c a {c}{c} d{c}" for c in map(chr, range(0x3100))]
    texts += ["", " ", "a   b  ", "<|endoftext|> a <|endoftext|>", "x \n\n y", "é" * 9000]
    for text, ids in zip(texts, exact.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(own.of_text(text), "<u4").tolist() == ids.ids, repr(text)


@pytest.mark.parametrize("shard", [50, 8192])
def test_hard_negatives_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "WINDOW", 8)
    draw = np.random.default_rng(4)
    points = np.round(draw.normal(0, 2, (400, 5)))
    points[::40] = 0
    points[1::40] = points[5]
    rows = [(i, int(draw.integers(0, 4)), v.tolist()) for i, v in enumerate(points)]
    odd = [(400, None, [1.0] * 5), (410, 1, None), (420, 1, [math.inf] * 5), (430, 1, [None] * 5),
           (440, 1, [1.0, 2.0]), (450, 2, [1.0, 1.0]), (None, 1, [1.0] * 5), rows[10], (460, 1, [])]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, label int, embedding array<float>"), keep=["label"])
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), low=30, high=90)
    labels, whole, expected = np.array([r[1] for r in rows]), 256 * points.astype(int), []
    for a in range(0, 400, 10):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(400), -scores)).tolist()
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a]
                    and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            expected += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(fits, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    for result in (collocations.collocations(none), hard_negatives.hard_negatives(vectors, vectors),
                   cutting_stock.pack_without_padding(none, byte_tokenizer_path())):
        assert result.count() == 0
