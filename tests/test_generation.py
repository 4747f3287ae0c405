"""Generated contacts and planted defects: sizes, reproducibility, rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.functions.email import is_valid_email
from marketlens.operators import quality, sampling, synthetic


def test_generator_sizes(spark):
    assert synthetic.synthetic_contacts_range(spark, 10).count() == 10
    assert synthetic.synthetic_contacts_range(spark, 11).count() == 21
    big = synthetic.synthetic_contacts_range(spark, 1000)
    profile = quality.duplicate_profile({"c": big}).first()
    assert (profile.rows, profile.duplicate_rows) == (1010, 10)


def test_generator_does_not_depend_on_partitioning(spark):
    a = synthetic.generate_contacts(spark.range(500).repartition(7), "id", seed=3)
    b = synthetic.generate_contacts(spark.range(500).coalesce(1), "id", seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    ids = a.select(F.col("customer_id").rlike(quality.UUID_PATTERN).alias("ok"))
    assert ids.where(~F.col("ok")).count() == 0
    assert a.where(~is_valid_email(F.col("email"))).count() == 0


def test_corrupt_emails_rate_and_determinism(spark):
    base = synthetic.generate_contacts(spark.range(20000), "id", seed=5)
    with_null = base.unionByName(spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000000", "N N", None, "x")], base.schema))
    out = synthetic.corrupt_emails(with_null, rate=0.05, seed=9)
    changed = out.where(~F.col("email").contains("@")).count()
    assert abs(changed / 20000 - 0.05) <= 0.01
    assert out.where(F.col("email").isNull()).count() == 1
    again = synthetic.corrupt_emails(with_null.repartition(5), rate=0.05, seed=9)
    assert sorted(out.collect()) == sorted(again.collect())
    dupes = synthetic.corrupt_emails(base.limit(50).unionByName(base.limit(50)), 0.5, 1)
    assert dupes.distinct().count() == 50            # equal rows change alike


def test_inject_duplicates_bounds(spark):
    df = spark.createDataFrame([(str(i), "n", None, "c") for i in range(12)],
                               "customer_id string, name string, email string, city string")
    out = sampling.inject_duplicates(df, k=10)
    assert out.count() == 22
    assert sampling.inject_duplicates(df.limit(10), k=10).count() == 10
    copies = out.groupBy("customer_id").count().where("count = 2")
    assert sorted(r.customer_id for r in copies.collect()) == sorted(str(i) for i in range(12))[:10]


def test_head_rows_match_brute_force_with_nulls_and_copies(spark):
    rows = ([("a", None, 1)] * 7 + [("a", "x", 1)] * 3 + [(None, "y", 2), ("a", "x", None),
            ("b", None, None), ("a", None, 0), ("a", None, 1), (None, None, None)])
    df = spark.createDataFrame(rows, "p string, q string, r int").repartition(3)
    for desc in (False, True):
        order = sampling.all_columns_order(df, desc)
        for n in (1, 2, 3, 5, 8, 20):
            want = [tuple(r) for r in df.dropDuplicates().orderBy(*order).limit(n).collect()]
            got = [tuple(r) for r in sampling.head_rows(df, n, desc)]
            assert got == want, (desc, n)


def test_keyed_head_sample_matches_brute_force_under_skew(spark):
    from pyspark.sql import Window
    hot = [("k1", f"v{i % 40}", i % 7) for i in range(3000)]           # one key holds most rows
    rows = hot + [("k2", "a", 1), ("k2", "a", 1), ("k2", None, 2), (None, "z", 3)]
    df = spark.createDataFrame(rows, "k string, v string, w int").repartition(5)
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted((tuple(r) for r in sampling.keyed_head_sample(df, ["k"], n=4, buckets=8)
                  .collect()), key=key)
    order = sampling.all_columns_order(df)
    w = Window.partitionBy("k").orderBy(*order)
    want = sorted((tuple(r) for r in df.dropDuplicates().withColumn(
        "position", F.row_number().over(w)).where("position <= 4").collect()), key=key)
    assert got == want


def test_model_scores_per_key(spark):
    from marketlens.operators import scoring
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, x int")
    samples = sampling.sample_records_json(
        sampling.keyed_validation_sample({"t": df}, "k", n=5))

    def judge(prompt):  # a made-up model that always answers 8
        return '{"quality_score_1_to_10": 8, "issues_found": []}'

    replies = {r.key: r for r in scoring.model_score(samples, judge).collect()}
    assert set(replies) == {"a", "b"} and replies["a"].reply.endswith("[]}")


def test_keyed_sample_needs_the_key(spark):
    import pytest
    df = spark.createDataFrame([("a", 1)], "k string, x int")
    with pytest.raises(ValueError):
        sampling.keyed_validation_sample({"t": df}, "missing")
