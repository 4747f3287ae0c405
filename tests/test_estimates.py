"""Estimated figures against their exact counterparts."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.plans import dashboard
from marketlens.plans import quality as quality_plans
from marketlens.schemas import ALL_DATASETS
from marketlens.sources.exports import read_exports


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_distinct_estimates_within_two_percent(spark, request, where):
    data = request.getfixturevalue(where)
    est = dashboard.approx_unique_customers(spark, data).first()[0]
    exact = dashboard.kpi_unique_customers(spark, data).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    est = dashboard.approx_unique_sellers(spark, data).first()[0]
    exact = dashboard.kpi_unique_sellers(spark, data).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    approx = {r.month: r for r in dashboard.approx_monthly_distinct_orders(spark, data).collect()}
    for r in dashboard.monthly_trend(spark, data).collect():
        a = approx[r.month]
        assert (a.orders, a.revenue) == (r.orders, r.revenue)
        assert abs(a.distinct_orders_estimate - r.distinct_orders) <= 0.02 * r.distinct_orders


def test_sampled_rate_close_to_exact(spark, sf001):
    datasets = read_exports(spark, sf001, list(ALL_DATASETS))
    est = {r.dataset: r for r in quality_plans.sampled_rule_score(spark, sf001).collect()}
    for name, df in datasets.items():
        flags = list(quality.rule_flags(name, df).values())
        bad = reduce(lambda a, b: a | b, flags)
        exact = df.select(F.avg(bad.cast("double"))).first()[0]
        assert est[name].rows == df.count()
        assert abs(est[name].bad_rate_estimate - exact) <= 0.002


def test_sample_fraction_shrinks_with_size():
    assert quality.sample_fraction(1000) > 0.99
    assert quality.sample_fraction(10**12) < 1e-6


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_fingerprint_grouping_equals_exact(spark, request, where):
    data = request.getfixturevalue(where)
    assert sorted(quality_plans.rule_score(spark, data, fingerprint=True).collect()) == \
        sorted(quality_plans.rule_score(spark, data).collect())
    assert sorted(quality_plans.duplicate_profile(spark, data, fingerprint=True).collect()) == \
        sorted(quality_plans.duplicate_profile(spark, data).collect())


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None)], "a string, b string")
    row = quality.duplicate_profile({"t": df}, fingerprint=True).first()
    assert (row.rows, row.distinct_rows, row.duplicate_rows) == (3, 2, 1)


def test_batch_load_with_fingerprints_gives_the_same_verdicts(spark, sf001, scratch):
    from marketlens.plans import ingest
    exact = ingest.batch_ingest(spark, sf001, f"{scratch}/a").collect()
    fingerprinted = ingest.batch_ingest(spark, sf001, f"{scratch}/b", fingerprint=True).collect()
    assert fingerprinted == exact
