"""The chat round trip, vector search and the whole pipeline."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import chat_format, vector_search
from marketlens.llm.tables import read_landed

CHAT = "conv_id long, turn long, role string, text string"


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    turns = [(1, 1, "assistant", "<|im_end|>\n"), (1, 0, "a\nb<n|<\\n|", "x<|<\\|<|im_end|>\n<|im_start|>"),
             (1, 2, None, None), (2, 0, "assistant", "plain <"), (2, 1, "assistant", "|im_end|>"),
             (2, 2, "user", "<|im_end|>"), (None, None, "assistant", "é" * 5)]
    read = chat_format.read_conversations(
        chat_format.format_conversations(spark.createDataFrame(turns, CHAT)))
    found = {r.conv_id: r for r in read.collect()}
    for conv_id in (1, 2, None):
        source = sorted((t for t in turns if t[0] == conv_id), key=lambda t: t[1] or 0)
        assert [tuple(t) for t in found[conv_id].turns] == [(r or "", t or "") for *_, r, t in source]
        assert found[conv_id].learned == [t for *_, r, t in source if r == "assistant"]
        assert found[conv_id].formatted.count("<|") == 2 * len(source)


@pytest.mark.parametrize("shard", [40, 16384])
def test_vector_search_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    odd = [(300, None), (350, [1.0, None]), (400, [math.nan] * 6), (450, [1.0, 2.0]), (None, [1.0] * 6)]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>"))
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 10 = 0"), k=5)
    points = 256 * np.array([v for _, v in rows]).astype(int)
    expected = []
    for i in range(0, 300, 10):
        scores = points @ points[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_distinct_texts_stay_whatever_their_ids(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(7, one), (7, other), (7, other), (3, one + " more"), (None, one), (None, third),
            (None, third), (8, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (3, one + " more"), (7, other), (None, third), (8, None), (9, None)]))


def test_stages_keep_extra_columns(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, 5, 6, 7), (2, text + " more", 5, 6, 7), (3, text[::-1], 8, 9, 10)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, row_key int, leaked_text int, surplus_key int")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    folder = str(tmp_path)
    spark.createDataFrame([(1, text[::-1])], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    assert list(map(tuple, corpus_pipeline.drop_benchmark(spark, kept, folder).collect())) == [rows[0]]


def test_texts_that_stay_are_not_shuffled(spark, tmp_path):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(400)]
    rows = [*enumerate(texts), (400, texts[0]), (401, texts[1] + " more"), (399, texts[399])]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[2]), (2, texts[3])], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs = read_landed(spark, folder, "documents")
    spark.conf.set(threshold, "-1")     # as if the rows to remove were many
    try:
        for apply, gone in ((corpus_pipeline.keep_distinct, {400, 401}),
                            (corpus_pipeline.drop_benchmark, {2, 3})):
            found = [r.doc_id for r in apply(spark, docs, folder).collect()]
            assert set(found) == {i for i, _ in rows} - gone
            # Rows keep the order of their files unless they are shuffled.
            assert np.mean(np.diff(found) > 0) > 0.9
    finally:
        spark.conf.set(threshold, before)


def test_pipeline_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    docs = read_landed(spark, folder, "documents")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == \
        docs.select("doc_id").distinct().count()
