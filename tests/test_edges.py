"""Known answers where inputs are unusual: strict JSON, absent tables, other time zones."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.functions.json import json_document
from marketlens.functions.timestamps import wall_seconds
from marketlens.functions.verdicts import parsed_reply
from marketlens.operators import metrics, quality
from marketlens.plans import feed, ingest
from marketlens.plans import quality as quality_plans
from marketlens.schemas import FEED_RESPONSE_SCHEMA

# Made-up replies of a scoring model.
REPLIES = {
    '{"quality_score_1_to_10": 9}': ("OK", 9.0),
    ' {"quality_score_1_to_10": 9} \n': ("OK", 9.0),
    '{"quality_score_1_to_10": 9} but I am unsure': ("ERROR", None),
    '{"quality_score_1_to_10": 9} {"quality_score_1_to_10": 2}': ("ERROR", None),
    '{"quality_score_1_to_10": 9}, {"quality_score_1_to_10": 2}': ("ERROR", None),
    '{"quality_score_1_to_10": 9': ("ERROR", None),
    '{"quality_score_1_to_10": 9, "quality_score_1_to_10": 8}': ("OK", 8.0),
    "": ("ERROR", None),
    "9": ("ERROR", None),
}


def test_only_whole_json_counts(spark):
    rows = spark.createDataFrame([(r,) for r in REPLIES], "reply string").select(
        "reply", parsed_reply(F.col("reply")).alias("v")).collect()
    assert {r.reply: (r.v.status, r.v.score) for r in rows} == REPLIES
    texts = spark.createDataFrame([("[1, 2]",), ("1, 2",), ("null",)], "t string")
    assert [r[0] for r in texts.select(json_document(F.col("t")).cast("string")).collect()] \
        == ["[1,2]", None, None]


def responses(spark, rows):
    return spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_stored_as_a_folder(spark, scratch, files):
    now = datetime(2018, 1, 1, tzinfo=timezone.utc)
    body = '{"latitude": 1.5, "current": {"temperature_2m": 20.5}}'
    landed = responses(spark, [(i, i % 4, 200 if i % 3 else 500, body, now) for i in range(12)])
    landed.repartition(files).write.parquet(f"{scratch}/feed_responses.parquet")
    assert feed.feed_stream(spark, scratch, f"{scratch}/a").count() == 8
    assert feed.feed_unique_stream(spark, scratch, f"{scratch}/b").count() == 8
    latest = feed.feed_latest_stream(spark, scratch, f"{scratch}/c")
    batch = feed.feed_latest(spark, scratch).select(*latest.columns)
    assert sorted(latest.collect()) == sorted(batch.collect())


def test_streams_without_an_accepted_response_are_empty(spark, scratch):
    now = datetime(2018, 1, 1, tzinfo=timezone.utc)
    responses(spark, [(1, 1, 500, None, now)]).write.parquet(f"{scratch}/feed_responses.parquet")
    for stream in (feed.feed_stream, feed.feed_unique_stream, feed.feed_latest_stream):
        assert stream(spark, scratch, f"{scratch}/{stream.__name__}").count() == 0


def test_every_location_is_fetched_and_can_be_streamed(spark, scratch, sf0001):
    locations = spark.read.parquet(f"{sf0001}/feed_locations.parquet")
    feed.feed_fetch(spark, sf0001, lambda lat, lon: (200, "{}"), f"{scratch}/feed_responses.parquet")
    assert feed.feed_stream(spark, scratch, f"{scratch}/store").count() == locations.count()


def test_orders_with_required_columns_only_are_scored(spark):
    orders = spark.createDataFrame(
        [("a" * 32, "b" * 32, "delivered", "2018-01-01 10:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    row = quality.rule_score({"orders": orders}).first()
    assert (row.rows, row.bad_rows, row.score) == (1, 0, 10)


def test_quality_report_skips_tables_that_have_not_landed(spark, scratch):
    assert quality_plans.quality_report(spark, scratch, f"{scratch}/report").count() == 0


def test_incidents_keep_the_run_time_in_any_zone(spark, scratch, sf0001, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        run = datetime(2018, 3, 1, 8, 56, tzinfo=timezone.utc)
        for _ in range(2):
            log = ingest.gate_failure_log(spark, sf0001, scratch, run_at=run, threshold=11)
        rows = log.select("*", F.unix_seconds("run_at").alias("at")).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert "TZ" not in os.environ or os.environ["TZ"] != "America/Sao_Paulo"
    assert {r.at for r in rows} == {int(run.timestamp())}
    assert len(rows) == 10 and len({r.incident_id for r in rows}) == 5
    assert {r.dataset for r in rows} >= {"orders", "customers"} and all(r.score for r in rows)


def test_delivery_days_do_not_depend_on_the_session_zone(spark):
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    # The clocks of Sao Paulo changed in the night to 2017-10-15.
    orders = spark.createDataFrame(
        [("a", "c", "delivered", "2017-10-14 12:00:00", "2017-10-16 12:00:00", None),
         ("b", "c", "delivered", "2017-10-14 12:00:00", "2017-10-16 12:00:00", "2017-10-15 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = metrics.delivery_delay_by_state(customers, orders).first()
            assert (row.delivered_orders, row.avg_delivery_days, row.late_share) == (2, 2.0, 1.0)
            one = spark.sql("SELECT timestamp_ntz'1970-01-02 00:00:01' AS t")
            assert one.select(wall_seconds(F.col("t"))).first()[0] == 86401
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
