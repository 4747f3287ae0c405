"""Reading, staging and splitting of tables."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.tables import split_by_keys


def test_rows_are_split_by_keys_without_python(spark):
    keys = [0, 7, -1, 40_000, -(1 << 63), (1 << 63) - 1, *range(100_000, 103_000)]
    others = [*range(1_000_000, 1_004_000), 8, -2]
    rows = [(k, "x") for k in [*keys, *others, 7, None]]
    df = spark.createDataFrame(rows, "id long, bits string")
    wanted = spark.createDataFrame([(k,) for k in keys], "key long")
    among, rest = split_by_keys(df, F.col("id"), wanted)
    assert among.columns == rest.columns == df.columns
    found, left = among.collect(), rest.collect()
    assert sorted(map(str, found + left)) == sorted(map(str, df.collect()))
    assert {*keys, None} <= {r.id for r in found}
    assert len(left) > 0.9 * len(others)
    # One Python worker less in each task that hands these rows to a Python function.
    plan = among.union(rest)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(("before", "most"), [("10000", 512), ("0", 512), ("100", 100)])
def test_pipeline_hands_few_texts_to_python_at_once(spark, before, most):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.range(3000).selectExpr("id as doc_id", "'some words' as text").coalesce(1)
    spark.conf.set(name, before)
    try:
        clean = corpus_pipeline.hide_personal_data(spark, docs, "")
        found = [r.rows for r in clean.mapInArrow(sizes, "rows long").collect()]
    finally:
        spark.conf.unset(name)
    assert max(found) == most
    assert sum(found) == 3000
