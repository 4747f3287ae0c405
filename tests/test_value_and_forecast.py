"""Customer value and forecasts; all rows are made up."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlens.operators import feed, forecast, quality
from marketlens.plans import forecast as forecast_plans
from tests.conftest import data_root
from tests.fixtures import ITEMS, ORDERS, PAYMENTS

START = date(2018, 7, 1)


def _orders(spark, rows):
    return spark.createDataFrame([(o, c, s, t, None, None, None, None) for o, c, s, t in rows], ORDERS)


def test_later_gaps_do_not_remove_an_hourly_forecast(spark):
    def response(number, time, hours, measured=None):
        body = {"current": {"time": time, "temperature_2m": measured}}
        if hours is not None:
            body["hourly"] = {"temperature_2m": hours}
        return number, 7, 200, json.dumps(body), datetime(2018, 1, 1)

    rows = [response(1, "2018-01-01T05:00", [1.5, 2, None, "4"], 10.0),
            response(2, "2018-01-01T01:10", [9, 9, 9], 20.0),
            response(3, "2018-01-01T06:00", [3, None]), response(4, "yesterday", [8]),
            response(5, "2018-01-01T01:59", None, 22), response(6, "2018-01-01T07:00", "none"),
            (7, 7, 200, "no json", datetime(2018, 1, 1))]
    landed = spark.createDataFrame(rows + rows[1:2], "response_id long, location_id long, "
                                   "status_code int, body string, ingested_at timestamp")
    found = sorted(feed.hourly_forecast(landed).selectExpr(
        "hour(hour)", "forecast", "hour(forecast_at)", "measured").collect())
    assert [tuple(r) for r in found] == [(0, 3.0, 6, None), (1, 2.0, 5, 21.0), (2, 9.0, 1, None)]


def test_forecast_follows_growth_and_ignores_a_sale_and_the_future(spark):
    # Ten orders a week more each half year, four of five in SP, and one week of sales.
    placed = [("SP" if i % 5 else "RJ", week) for week in range(-52, 0)
              for i in range(500 if week == -20 else 70 + 10 * (week + 52) // 26)]

    def learned(extra):
        rows = spark.createDataFrame(placed + extra, "customer_state string, week int")
        model = forecast.learn_weekly_orders(rows)
        return forecast.forecast_weekly_orders(model, START).orderBy("customer_state", "week").collect()

    found = learned([("XX", -300)])
    assert found == learned([("XX", -300), ("SP", 0), ("ZZ", 3)])
    assert [r.week for r in found[:8]] == [START + timedelta(weeks=i) for i in range(8)]
    states = {r.customer_state: r for r in found}
    assert states.keys() == {"SP", "RJ", "XX"}
    assert 68 <= states["SP"].forecast <= 80 and 16 <= states["RJ"].forecast <= 21
    assert all(0 <= r.low <= r.forecast <= r.high for r in found)


def test_nothing_is_forecast_from_no_orders(spark):
    none = spark.createDataFrame([], "customer_state string, week int")
    assert forecast.forecast_weekly_orders(forecast.learn_weekly_orders(none), START).isEmpty()


def test_forecast_is_close_to_what_happened(spark):
    found = forecast_plans.sales_forecast(spark, str(data_root() / "sf0.1")).toPandas()
    assert (found.forecast - found.orders).abs().sum() <= 0.16 * found.orders.sum()
    assert 0.7 <= ((found.low <= found.orders) & (found.orders <= found.high)).mean() <= 0.95


@pytest.mark.parametrize("name, schema, key", [
    ("items", ITEMS, {"order_id", "order_item_id"}),
    ("payments", PAYMENTS, {"order_id", "payment_sequential"})])
def test_counting_copies_reads_only_the_key(spark, scratch, name, schema, key):
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    plan = quality.duplicate_profile({name: rows})._jdf.queryExecution().optimizedPlan().toString()
    read = plan[plan.rindex("Project"):].split("]")[0]
    assert {c.split("#")[0].strip() for c in read.split("[")[1].split(",")} == key
