"""Deduplication, packing and filtering against plain statements of the rules."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    personal_data,
    quality_filter,
    repeated_passages,
    tokens,
    toxicity,
)
from marketlens.llm.set_trie import link_sets
from marketlens.llm.tokens import WordTokens, word_tokenizer_path
from tests.llm.rows import SCHEMA, frame, invented_words, odd_documents


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_text(rows) -> list[str]:
    return sorted(map(str, rows))


def test_repeated_passages_match_brute_force(spark):
    rows, size = odd_documents(), 50
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - size + 1 if doc_id is not None else 0):
            first[tuple(w[i:i + size])] = min(doc_id, first.get(tuple(w[i:i + size]), doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        w = words(text)
        gone: set[int] = set()
        for i in range(len(w) - size + 1 if doc_id is not None else 0):
            if first[tuple(w[i:i + size])] < doc_id:
                gone.update(range(i, i + size))
        expected.append((doc_id, len(w), len(gone),
                         " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = repeated_passages.remove_repeated(frame(spark)).drop("removed").collect()
    assert any(r.n_removed for r in found)
    assert by_text(map(tuple, found)) == by_text(expected)


@pytest.mark.parametrize(("n", "num"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, n, num):
    rows = [r for r in odd_documents() if r[0] is not None]
    sets = []
    for _, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    parent = {r[0]: r[0] for r in rows}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= num * len(a | b):
                low, high = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[high] = low
    expected = sorted((r[0], len(s), root(r[0])) for r, s in zip(rows, sets, strict=True))
    found = near_duplicates.near_duplicate_classes(frame(spark), n, num).collect()
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == expected
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_blocks_lose_no_link(spark, monkeypatch):
    whole = near_duplicates.near_duplicate_classes(frame(spark)).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 150)
    assert sorted(map(str, near_duplicates.near_duplicate_classes(frame(spark)).collect())) \
        == sorted(map(str, whole))


def test_set_trie_matches_all_pairs():
    draw = np.random.default_rng(0)
    for _ in range(60):
        core = draw.choice(60, 30, replace=False)
        sets = [np.unique(np.concatenate([draw.choice(core, draw.integers(20, 30), replace=False),
                                          draw.integers(100, 900, draw.integers(0, 4))]))
                for _ in range(draw.integers(2, 14))]
        labels = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                common = len(np.intersect1d(a, b))
                if 100 * common >= 80 * (len(a) + len(b) - common):
                    low, high = sorted((labels[i], labels[j]))
                    labels = [low if x == high else x for x in labels]
        assert link_sets(sets, 80, 100).tolist() == labels


def test_packing_is_whole_and_tight(spark):
    rows, capacity = odd_documents(), 256
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, i, at, len(ids[at:at + capacity]),
                      zlib.crc32(ids[at:at + capacity].tobytes()))
                     for i, at in enumerate(range(0, len(ids), capacity))]
    packed = packing.pack_documents(frame(spark), word_tokenizer_path(), capacity).collect()
    assert by_text(tuple(r)[:5] for r in packed) == by_text(expected)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
    least = -(-sum(r.length for r in packed) // capacity)
    assert len(sequences) <= 1.01 * least + 1


def test_personal_data_patterns_and_labels():
    # Made-up personal data.
    text = ("mail a.b@c.de, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, "
            'phone +1 (212) 555-0143, token = "0123456789abcdef0123456789abcdef01234567" é')
    spans = personal_data.find_spans([text, ""], personal_data.Labeller())
    assert [(k, text[a:b]) for k, a, b in spans[0]] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0143"), ("secret", "0123456789abcdef0123456789abcdef01234567")]
    assert spans[1] == []
    assert personal_data.replace_spans(text, spans[0]).startswith("mail [email], 10.0.0.256 or [ip]")


def test_personal_data_anywhere_in_dense_text():
    # Made-up numbers and tokens.
    labeller = personal_data.Labeller()
    contacts = [f"{i} w phone (212) 555-{1000 + i}" for i in range(300)]
    text = "; ".join(contacts)
    found = [text[a:b] for _, a, b in personal_data.find_spans([text], labeller)[0]]
    assert found == [c[-14:] for c in contacts]
    texts = ["7 " * before + "ssn 078-05-1120" + " 7" * 90 for before in range(90)]
    assert [[t[a:b] for _, a, b in spans] for t, spans in
            zip(texts, personal_data.find_spans(texts, labeller), strict=True)] == [["078-05-1120"]] * 90
    secret = "feedbeefcafe0123456789abcdefabcdefabcdefabcdefabcdefabcdefabcdef"
    packed = f'{{"name":"{"x" * 40}","token":"{secret}","next":"y"}}'
    assert personal_data.replace_spans(packed, personal_data.find_spans([packed], labeller)[0]) \
        == packed.replace(secret, "[secret]")


def test_personal_data_of_odd_rows(spark):
    found = personal_data.personal_data(frame(spark)).collect()
    assert len(found) == len(odd_documents()) and not any(r.spans for r in found)
    assert personal_data.redact(frame(spark)).exceptAll(frame(spark)).isEmpty()


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses.
    rows = [(1, "a@b.de, c@d.de and 10.0.0.25", None, None, None), (2, "none", None, None, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(2, 1, 0, 0), (0, 0, 0, 0)]
    assert found[0].spans == "email:0:6,email:8:14,ip:19:28"


def test_benchmark_items_are_found_reworded(spark):
    docs = [r for r in odd_documents() if r[1] and len(r[1].split()) > 40][:20]
    item = docs[3][1].split()[5:30]
    reworded = " ".join("other" if i in (4, 11) else w.upper() for i, w in enumerate(item))
    rows = [*odd_documents(), (900, f"before {reworded}, after", None, None, None)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"),
                                   (4, "none of these invented words occurs in any document here")],
                                  "item_id long, text string")
    found = decontamination.find_benchmark_items(frame(spark, rows), items).collect()
    assert {900, docs[3][0]} <= {r.doc_id for r in found} and {r.item_id for r in found} == {1}


def test_short_benchmark_items_are_found_as_copies(spark):
    rows = [(1, "Asked: who wrote the red book? Nobody knew.", None, None, None),
            (2, "who wrote of the red and blue book", None, None, None),
            (3, "前文。水在多少度沸腾？后文", None, None, None), (4, "水在沸腾", None, None, None),
            (5, "他问水的沸点是多少度呢", None, None, None), (6, None, None, None, None)]
    short = [(1, "Who wrote the red book?"), (2, "水的沸点是多少"), (3, " ?"), (4, None)]
    long = [(5, "水在多少度沸腾？"), (6, "none of these invented words occurs in any document here")]
    for items, expected in ((short, {(1, 1), (5, 2)}), (short + long, {(1, 1), (5, 2), (3, 5)})):
        found = decontamination.find_benchmark_items(
            frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected


def test_common_subsequence():
    assert decontamination.common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 9, 3, 1, 2])) == 3


def test_quality_keeps_sound_texts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality_filter.document_quality(spark, sf001).join(labels, "doc_id").toPandas()
    assert judged.keep[judged.quality == 1].mean() > 0.98
    assert judged.keep[judged.quality == 0].mean() < 0.1
    scorer = quality_filter.learn_quality(frame(spark))
    scored = frame(spark).withColumn("score", quality_filter.quality_score("text", scorer)).collect()
    assert all(r.score == 0 for r in scored if not words(r.text))


def test_languages_held_out(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = language_id.document_languages(spark, sf001).join(truth, "doc_id").toPandas()
    held_out = judged[judged.held_out]
    assert len(held_out) > 100 and (held_out.lang == held_out.lang_pred).mean() > 0.95


@pytest.mark.parametrize("copies", [1, 12])
def test_toxicity_holds_as_documents_repeat(spark, copies):
    draw, known = random.Random(8), []
    insults = [f"snarl{c}" for c in "abcdefgh"]  # made up, in place of real ones
    for i in range(900):
        text, toxic = invented_words(draw, draw.randint(20, 90)), i % 4 == 0
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(insults))
        known.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    seen = docs.where("doc_id < 700").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    seen = seen.withColumn("doc_id", F.col("doc_id") * 100 + F.col("copy"))
    model = toxicity.train_toxicity(seen, seen.select("doc_id", "toxic"))
    judged = toxicity.score_toxicity(docs.where("doc_id >= 700"), model).join(docs, "doc_id").toPandas()
    right = (judged.score >= 0.5) == (judged.toxic == 1)
    assert right[judged.toxic == 1].mean() >= 0.9 and right[judged.toxic == 0].mean() >= 0.9


def test_word_ids_equal_the_tokenizer_at_control_characters():
    exact, own = Tokenizer.from_file(word_tokenizer_path()), WordTokens(word_tokenizer_path())
    for text in (f"a{c}b {c}c d{c}" for c in map(chr, range(0x100))):
        assert np.frombuffer(own.of_text(text), "<u4").tolist() == \
            exact.encode(text, add_special_tokens=False).ids, repr(text)


def test_common_words_get_the_tokenizers_ids_without_calling_it(monkeypatch):
    # Made-up words.
    text = "It's THE'RE x''s don't... a1b23 $$$a [x]{y}|~ été ÑANDÚ ÿ_ß '' re: 'lleble tion,"
    want = Tokenizer.from_file(word_tokenizer_path()).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(tokens, "Tokenizer", None)
    own = WordTokens(word_tokenizer_path())
    assert np.frombuffer(own.of_text(text), "<u4").tolist() == want


def test_word_ids_are_kept_for_a_bounded_number_of_words():
    own = WordTokens(word_tokenizer_path())
    own.of_text(" ".join(f"word{i}" for i in range(150_000)))
    assert len(own) + len(own.older) <= 100_000


def test_comparing_sets_takes_little_memory_beside_them():
    rng = np.random.default_rng(5)
    bases = [np.unique(rng.integers(0, 1 << 62, 5000)).astype(np.uint64) for _ in range(20)]
    sets = [base[rng.random(len(base)) > 0.02] for base in bases for _ in range(5)]
    tracemalloc.start()
    try:
        found = link_sets(sets, 80, 100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == [i // 5 * 5 for i in range(100)]
    assert peak < 70 * sum(map(len, sets))


def test_models_without_labels(spark):
    docs = frame(spark)
    tagger = language_id.train_tagger(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in
            language_id.identify_languages(docs, tagger).collect()} == {("und", 0.0)}
    model = toxicity.train_toxicity(docs, docs.selectExpr("doc_id", "0 as toxic"))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    for result in (repeated_passages.remove_repeated(none),
                   near_duplicates.near_duplicate_classes(none),
                   packing.pack_documents(none, word_tokenizer_path()),
                   personal_data.personal_data(none),
                   decontamination.find_benchmark_items(none, items),
                   decontamination.find_benchmark_items(frame(spark), items.where("false")),
                   none.withColumn("s", quality_filter.quality_score(
                       "text", quality_filter.learn_quality(none)))):
        assert result.count() == 0
