"""Property checks of the column rules against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.email import is_valid_email
from marketlens.functions.timestamps import parse_timestamp

FULL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
EMAIL = re.compile(r"[^@]+@[^@]+\.[^@]")


def parse_reference(text):
    """Python statement of the time rule."""
    if text is None:
        return None
    try:
        if FULL.fullmatch(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if DATE.fullmatch(text):
            return dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return None
    return None


digits = st.text("0123456789", min_size=1, max_size=5)
times = st.one_of(
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda a, b, c: f"{a}-{b}-{c}", digits, digits, digits),
    st.text(max_size=20),
    st.none(),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(times, min_size=300, max_size=300))
def test_parse_timestamp_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_timestamp(F.col("v")).alias("t")).collect()]
    assert got == [parse_reference(v) for v in values]


emails = st.one_of(
    st.text(alphabet="ab@. \\nX", max_size=12),
    st.builds(lambda a, b, c: f"{a}@{b}.{c}", st.text(max_size=3), st.text(max_size=3),
              st.text(max_size=3)),
    st.none(),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(emails, min_size=300, max_size=300))
def test_email_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_valid_email(F.col("v")).alias("ok")).collect()]
    assert got == [v is not None and EMAIL.match(v) is not None for v in values]
