"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_words(draw: random.Random, n: int) -> list[str]:
    parts = ["ta", "ri", "mo", "len", "su", "ke", "dor", "vi", "pan", "os"]
    return ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n)]


def odd_documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents with copies, near copies, shared passages and every kind of gap."""
    draw = random.Random(seed)
    passage = " ".join(invented_words(draw, 70))
    texts: list[str | None] = []
    for i in range(n):
        words = invented_words(draw, draw.randint(3, 200))
        if i % 7 == 3:
            words = (texts[i - 1] or "x").split()
            words[len(words) // 2] = "changed"
        if i % 11 == 5:
            words += passage.split()
        texts.append(texts[i - 2] if i % 9 == 8 else " ".join(words))
    texts += [None, "", " \n\t ", "one", "two words", "ONE", "é ñ ß " * 40, "long " * 30_000]
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[4], None, None, None), (None, None, None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    """Documents with extra columns named like those the operators make."""
    df = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    return df.selectExpr("*", "1 as score", "'x' as component_id", "2 as length", "3 as start")
