"""Column expressions on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.email import is_valid_email
from marketlens.functions.timestamps import parse_timestamp
from marketlens.functions.verdicts import issues_label, parsed_reply, score_label
from marketlens.operators import quality


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text, expected", [
    ("2017-01-05 10:00:00", dt.datetime(2017, 1, 5, 10)),
    ("2017-01-05", dt.datetime(2017, 1, 5)),
    ("2017-02-30 00:00:00", None),
    ("junk", None),
    ("NaT", None),
    ("13/05/2018 10:22", None),
    ("2017-1-5 10:00:00", None),
    ("2017-01-05 24:00:00", None),
    ("2017-01-05 10:00:00\n", None),
    ("2017", None),
    (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert _one(spark, text, parse_timestamp) == expected


@pytest.mark.parametrize("email, valid", [
    ("a@b.c", True), ("a@b.c@d", True), ("a b@c d.e", True), (" UP@CASE.TEST", True),
    ("ab.c", False), ("a@b", False), ("a@b.", False), ("a@@b@c.d", False), ("@a@b.c", False),
    ("", False), (None, False),
])
def test_email_validity(spark, email, valid):
    assert _one(spark, email, is_valid_email) is valid


@pytest.mark.parametrize("bad, score", [(0, 10), (1, 9), (30, 7), (31, 6), (900, 1), (1000, 1)])
def test_score_formula(spark, bad, score):
    df = spark.createDataFrame([(bad, 1000)], "bad long, rows long")
    assert df.select(quality.score_column(F.col("bad"), F.col("rows"))).first()[0] == score


def test_score_of_empty_table_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "bad long, rows long")
    assert df.select(quality.score_column(F.col("bad"), F.col("rows"))).first()[0] is None


# Model replies below are made up for the test.
@pytest.mark.parametrize("reply, status, score, issues", [
    ('{"quality_score_1_to_10": 7, "issues_found": []}', "OK", 7.0, []),
    ('{"quality_score_1_to_10": 6.5, "issues_found": ["a", "b"]}', "OK", 6.5, ["a", "b"]),
    ('Here you go:\n```json\n {"quality_score_1_to_10": 8} \n```\nBye', "OK", 8.0, None),
    ('```\n{"quality_score_1_to_10": 9}\n```', "ERROR", None, None),
    ("The data looks fine.", "ERROR", None, None),
    ('{"quality_score_1_to_10": 8', "ERROR", None, None),
    ('  \n{"issues_found": ["x"]}\n', "OK", None, ["x"]),
    ("[1, 2]", "ERROR", None, None),
    (None, "ERROR", None, None),
])
def test_parsed_reply(spark, reply, status, score, issues):
    r = _one(spark, reply, parsed_reply)
    assert (r.status, r.score, r.issues) == (status, score, issues)


@pytest.mark.parametrize("score, label", [(7.0, "7/10"), (6.5, "6.5/10"), (10.0, "10/10"),
                                          (None, None)])
def test_score_label(spark, score, label):
    assert _one(spark, score, score_label, "v double") == label


@pytest.mark.parametrize("issues, label", [(["a", "b"], "a, b"), ([], "None"), (None, "None")])
def test_issues_label(spark, issues, label):
    assert _one(spark, issues, issues_label, "v array<string>") == label


@pytest.mark.parametrize("text, bad", [
    ("2017-01-05 10:00:00", False), (None, False), ("2017-01-05", True),
    ("2017-02-30 00:00:00", True), ("junk", True)])
def test_full_time_rule(spark, text, bad):
    from marketlens.functions.timestamps import bad_full_time_sql
    df = spark.createDataFrame([(text,)], "v string")
    assert df.selectExpr(f"{bad_full_time_sql('v')} AS r").first().r is bad
