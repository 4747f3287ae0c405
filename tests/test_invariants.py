"""Laws that hold whatever the data: refusals keep old tables, cleaning is
idempotent, and only the external-call operators run Python."""

from __future__ import annotations

import pytest

from marketlens.operators import cleaning
from marketlens.plans import cleaning as cleaning_plans
from marketlens.plans import dashboard, feed, ingest, quality, samples, verdicts
from marketlens.sources.exports import read_export
from marketlens.sources.store import read_stored
from tests.fixtures import hand_tables
from tests.test_gates import clean_tables


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_refused_load_leaves_earlier_tables_intact(spark, scratch):
    good = clean_tables(spark, f"{scratch}/good")
    bad = hand_tables(spark, f"{scratch}/bad")
    store = f"{scratch}/store"
    assert all(r.status == "PASSED" for r in ingest.batch_ingest(spark, good, store).collect())
    before = {t: _sorted(read_stored(spark, store, t).collect())
              for t in ("customers", "orders", "items", "payments")}
    assert ingest.batch_ingest(spark, bad, store).collect()[-1].status == "FAILED"
    assert all(r.status != "PASSED" or r.dataset != "customers"
               for r in ingest.upload_ingest(spark, bad, store).collect())
    after = {t: _sorted(read_stored(spark, store, t).collect()) for t in before}
    assert after == before


@pytest.mark.parametrize("clean", [cleaning.clean_customers, cleaning.clean_payments,
                                   cleaning.drop_exact_duplicates])
def test_cleaning_is_idempotent(spark, odd_dir, clean):
    df = read_export(spark, odd_dir, "customers")
    once = clean(df)
    assert _sorted(clean(once).collect()) == _sorted(once.collect())


def test_orders_cleaning_idempotent(spark, odd_dir):
    once = cleaning.clean_orders_upload(read_export(spark, odd_dir, "orders"))
    assert once.count() == once.distinct().count()


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas")
NO_PYTHON = [dashboard.top_states, dashboard.revenue_by_state, dashboard.monthly_trend,
             dashboard.kpi_overview, dashboard.top_sellers, dashboard.payment_type_share,
             dashboard.approx_monthly_distinct_orders, dashboard.delivery_delay_by_state,
             dashboard.seller_revenue_by_month, quality.rule_score, quality.duplicate_profile,
             quality.null_profile, quality.email_validity, verdicts.parse_verdict,
             verdicts.validation_log, feed.feed_flatten, feed.feed_latest,
             feed.feed_health_by_location, feed.feed_gaps_by_location, samples.inject_duplicates,
             samples.corrupt_emails, samples.synthetic_customers_generate,
             cleaning_plans.clean_orders_upload]


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [dashboard.top_states, dashboard.top_sellers, feed.feed_recent],
                         ids=lambda f: f.__name__)
def test_top_k_is_bounded(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
