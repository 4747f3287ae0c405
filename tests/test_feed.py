"""Feed flattening, and the streams' laws: restart adds nothing, equals batch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlens.operators import feed
from marketlens.schemas import FEED_RESPONSE_SCHEMA
from marketlens.streaming import feed as streams

UTC = dt.timezone.utc
# A weather-service body made up for the test.
GOOD = json.dumps({"latitude": -23.5, "longitude": -46.6,
                   "current": {"temperature_2m": 21.5, "wind_speed_10m": 8.0}})


def _t(hours):
    return dt.datetime(2018, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


def responses(spark, rows):
    return spark.createDataFrame(rows, FEED_RESPONSE_SCHEMA)


def test_flatten_cases(spark):
    rows = [(1, 10, 200, GOOD, _t(0)),
            (2, 10, 200, '{"latitude":-23.5,"longitude":-46.6}', _t(1)),
            (3, 10, 200, "{bad", _t(2)),
            (4, 10, 500, GOOD, _t(3)),
            (5, 10, 200, None, _t(4)),
            (6, 10, 200, '{"latitude":1.0,"current":null}', _t(5))]
    got = {r.response_id: r for r in feed.feed_flatten(responses(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 5, 6}
    assert (got[1].latitude, got[1].temperature_2m, got[1].wind_speed_10m) == (-23.5, 21.5, 8.0)
    assert got[2].latitude == -23.5 and got[2].temperature_2m is None
    assert got[3].latitude is None and got[3].raw_json == "{bad"
    assert got[6].latitude == 1.0 and got[6].temperature_2m is None


def test_latest_prefers_later_landing_then_higher_id(spark):
    rows = [(1, 10, 200, GOOD, _t(5)), (2, 10, 200, "{bad", _t(9)),
            (3, 11, 200, GOOD, _t(1)), (4, 11, 200, GOOD, _t(1)), (5, 11, 503, GOOD, _t(7))]
    got = {r.location_id: r.response_id for r in feed.feed_latest(responses(spark, rows)).collect()}
    assert got == {10: 2, 11: 4}


def _land(spark, folder, name, rows):
    """Land one more file of responses in the landing folder (``name`` is informative)."""
    responses(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _rows_of(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_stream_restart_adds_nothing_and_equals_batch(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/feed", f"{scratch}/ckpt"
    first = [(1, 10, 200, GOOD, _t(0)), (1, 10, 200, GOOD, _t(0)), (2, 11, 500, "x", _t(1))]
    _land(spark, landing, "a.parquet", first)
    streams.wait(streams.start_feed_stream(spark, landing, table, ckpt))
    assert len(_rows_of(spark, table)) == 2          # copies kept, 500 dropped
    streams.wait(streams.start_feed_stream(spark, landing, table, ckpt))
    assert len(_rows_of(spark, table)) == 2          # rerun with no new input
    second = [(3, 10, 200, "{bad", _t(2))]
    _land(spark, landing, "b.parquet", second)
    streams.wait(streams.start_feed_stream(spark, landing, table, ckpt))
    batch = feed.feed_flatten(responses(spark, first + second))
    assert _rows_of(spark, table) == sorted(tuple(r) for r in batch.collect())


def test_unique_stream_drops_copies_across_batches(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/feed", f"{scratch}/ckpt"
    _land(spark, landing, "a.parquet", [(1, 10, 200, GOOD, _t(0)), (1, 10, 200, GOOD, _t(0))])
    streams.wait(streams.start_feed_unique_stream(spark, landing, table, ckpt))
    _land(spark, landing, "b.parquet", [(1, 10, 200, GOOD, _t(0)), (2, 10, 200, GOOD, _t(1))])
    streams.wait(streams.start_feed_unique_stream(spark, landing, table, ckpt))
    assert sorted(r.response_id for r in spark.read.parquet(table).collect()) == [1, 2]


def test_latest_stream_with_late_rows_equals_batch(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/latest", f"{scratch}/ckpt"
    batches = [[(1, 10, 200, GOOD, _t(5)), (2, 11, 200, GOOD, _t(3))],
               [(3, 10, 200, GOOD, _t(4)), (4, 11, 200, "{bad", _t(8))],   # 3 lands late
               [(5, 10, 200, GOOD, _t(5))]]                               # ties on time
    everything = []
    for i, rows in enumerate(batches):
        _land(spark, landing, f"{i}.parquet", rows)
        everything += rows
        streams.wait(streams.start_feed_latest_stream(spark, landing, table, ckpt))
    want = (feed.feed_latest(responses(spark, everything)).drop("raw_json")
            .select(*streams.LATEST_COLUMNS))
    assert _rows_of(spark, table) == sorted(tuple(r) for r in want.collect())
    got = {r.location_id: r.response_id for r in spark.read.parquet(table).collect()}
    assert got == {10: 5, 11: 4}


def test_health_counts(spark):
    rows = [(1, 10, 200, GOOD, _t(0)), (2, 10, 200, "{bad", _t(1)), (3, 10, 429, None, _t(2)),
            (4, 10, 200, '{"current":{}}', _t(3))]
    locations = spark.createDataFrame([(10, "A", 0.0, 0.0, True), (12, "B", 0.0, 0.0, True)],
                                      "location_id long, location_name string, latitude double, "
                                      "longitude double, active boolean")
    got = {r.location_id: r for r in feed.feed_health_by_location(
        responses(spark, rows), locations).collect()}
    a = got[10]
    assert (a.responses, a.accepted, a.rejected, a.unreadable, a.no_temperature) == (4, 3, 1, 1, 1)
    b = got[12]
    assert (b.responses, b.accepted, b.last_ingested_at) == (0, 0, None)
    assert F is not None


def test_day_partitioned_feed_prunes_by_date(spark, scratch, sf0001):
    from marketlens.plans import feed as feed_plans
    store = f"{scratch}/store"
    rows = feed_plans.append_feed(spark, sf0001, store, partition_by_day=True)
    flat = feed.feed_flatten(spark.read.parquet(f"{sf0001}/feed_responses.parquet"))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, flat.collect()))
    day = spark.read.parquet(f"{store}/weather_data").where("ingest_date = DATE'2017-06-01'")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_day_partitioned_stream(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/feed", f"{scratch}/ckpt"
    _land(spark, landing, "a", [(1, 10, 200, GOOD, _t(0)), (2, 10, 200, GOOD, _t(30))])
    streams.wait(streams.start_feed_stream(spark, landing, table, ckpt, partition_by_day=True))
    got = spark.read.parquet(table)
    assert sorted(r.ingest_date.isoformat() for r in got.collect()) == ["2018-01-01", "2018-01-02"]
