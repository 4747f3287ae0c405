"""Reading a scoring model's free-text reply into a verdict.

A reply is either a JSON object or prose with a fenced block tagged
``json``. The verdict is ``OK`` with the score and issue list when that JSON is
an object, otherwise ``ERROR`` with neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.json import json_document

JSON_FENCE = "```json"
FENCE = "```"
SCORE_KEY = "quality_score_1_to_10"
# Variant types that count as a number.
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
ISSUES_KEY = "issues_found"
# Leading and trailing white space, as Python's str.strip() removes it.
_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_SPACE = f"^{_SPACE}+|{_SPACE}+$"


def reply_candidate(reply: Column) -> Column:
    """The JSON text to read: the first ``json``-fenced block, or the whole reply."""
    after_tag = reply.substr(F.instr(reply, JSON_FENCE) + len(JSON_FENCE), F.length(reply) + 1)
    block = F.regexp_replace(F.substring_index(after_tag, FENCE, 1), _EDGE_SPACE, "")
    return F.when(reply.contains(JSON_FENCE), block).otherwise(reply)


def parsed_reply(reply: Column) -> Column:
    """A struct ``(status, score, issues)`` for each reply."""
    doc = json_document(reply_candidate(reply))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    score_doc = F.try_variant_get(doc, f"$.{SCORE_KEY}", "variant")
    score_is_number = F.coalesce(
        F.schema_of_variant(score_doc).rlike(NUMBER_TYPES),
        F.lit(False))
    return F.struct(
        F.when(is_object, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(is_object & score_is_number,
               F.try_variant_get(doc, f"$.{SCORE_KEY}", "double")).alias("score"),
        F.when(is_object,
               F.try_variant_get(doc, f"$.{ISSUES_KEY}", "array<string>")).alias("issues"),
    )


def score_label(score: Column) -> Column:
    """``7/10`` or ``6.5/10``: the score without trailing zeros; null for null."""
    whole = score == F.floor(score)
    text = F.when(whole, score.cast("long").cast("string")).otherwise(score.cast("string"))
    return F.when(score.isNotNull(), F.concat(text, F.lit("/10")))


def issues_label(issues: Column) -> Column:
    """Issues joined by ``, `` in order, or ``None`` when there are none."""
    return F.when(F.coalesce(F.size(issues), F.lit(-1)) > 0,
                  F.array_join(issues, ", ")).otherwise(F.lit("None"))
