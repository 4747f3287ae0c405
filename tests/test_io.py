"""CSV round trip, the table store and the laws of replacement."""

from __future__ import annotations

import pytest
from marketlens.sources.store import read_stored, replace_tables, table_exists, tables_ready


def test_replace_is_idempotent_and_ready_needs_all(spark, scratch):
    store = f"{scratch}/store"
    df = spark.range(5).selectExpr("id", "id * 2 AS twice")
    assert tables_ready(spark, store).first().ready is False
    first = replace_tables({"customers": df, "orders": df}, store)
    second = replace_tables({"customers": df, "orders": df}, store)
    assert first == second == [("customers", 5), ("orders", 5)]
    assert read_stored(spark, store, "orders").count() == 5
    assert table_exists(spark, store, "orders") and not table_exists(spark, store, "items")
    replace_tables({"items": df, "payments": df}, store)
    assert all(r.ready for r in tables_ready(spark, store).collect())


def test_fetch_lands_one_response_per_location(spark, scratch):
    import json

    from marketlens.sources.feed import fetch_responses, land_responses

    locations = spark.createDataFrame(
        [(1, "A", -23.5, -46.6, True), (2, "B", 0.0, 0.0, True), (3, "C", 1.0, 1.0, False)],
        "location_id long, location_name string, latitude double, longitude double, "
        "active boolean")

    def fetch(lat, lon):  # a made-up service: fails at the equator
        if lat == 0.0:
            raise ConnectionError("unreachable")
        return 200, json.dumps({"latitude": lat, "longitude": lon,
                                "current": {"temperature_2m": 20.0, "wind_speed_10m": 3.0}})

    landed = land_responses(spark, fetch_responses(locations, fetch, only_active=True),
                            f"{scratch}/landing")
    assert fetch_responses(locations, fetch).count() == 3
    got = {r.location_id: r for r in landed.collect()}
    assert set(got) == {1, 2}
    assert got[1].status_code == 200 and got[2].status_code == 599
    assert got[1].response_id != got[2].response_id
