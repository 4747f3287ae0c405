"""Order analysis on hand-built rows whose answers are known; all made up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.functions.formats import parse_format
from marketlens.operators import cleaning, places
from marketlens.plans import orders as plans
from marketlens.plans.stored_reports import csv_load_report
from tests.fixtures import ORDERS, hand_tables


def test_order_facts_keep_every_order_and_count_copies_once(spark, scratch):
    data = hand_tables(spark, scratch)
    facts = {r["order_id"]: r for r in plans.order_facts(spark, data).collect()}
    assert sorted(facts) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    o1 = facts["o1"]
    assert (o1["customer_unique_id"], o1["customer_state"]) == ("u1", "SP")
    assert (o1["items"], o1["sellers"], o1["item_value"], o1["freight_value"]) == (2, 1, 110, 10.5)
    assert (o1["paid_value"], o1["payment_types"]) == (120.5, ["credit_card", "voucher"])
    o6 = facts["o6"]
    assert (o6["items"], o6["item_value"], o6["paid_value"], o6["payment_types"]) == (0, 0, 0, [])
    assert facts["o5"]["purchased_at"] is None


def test_spellings_of_a_city_share_its_commonest_name(spark):
    rows = ["são paulo", "são paulo", "SAO  PAULO", " São Paulo ", "rio", "RIO", None]
    cities = spark.createDataFrame([(r,) for r in rows], "spelling string")
    found = {r[0]: r[1:] for r in places.standard_city_names(cities).collect()}
    assert found == {"são paulo": ("são paulo", 2), "SAO  PAULO": ("são paulo", 1),
                     " São Paulo ": ("são paulo", 1), "rio": ("RIO", 1), "RIO": ("RIO", 1)}


def test_times_are_read_in_each_format_and_unreadable_ones_named(spark):
    row = ("o", "c", "shipped", "2018-03-04 05:06:07", "04/03/2018 05:06", "04-03-2018",
           "31-02-2018", None)
    got, = cleaning.clean_mixed_orders(spark.createDataFrame([row, row], ORDERS)).collect()
    assert got[3:7] == (dt.datetime(2018, 3, 4, 5, 6, 7), dt.datetime(2018, 3, 4, 5, 6),
                        dt.datetime(2018, 3, 4), None)
    assert got["unreadable"] == ["order_delivered_customer_date"]


def test_every_time_of_the_daily_load_is_read_alike(spark, odd_dir):
    from marketlens.plans.cleaning import clean_orders_batch
    daily = clean_orders_batch(spark, odd_dir).where("order_purchase_timestamp is not null")
    mixed = plans.mixed_format_orders(spark, odd_dir)
    columns = ["order_id", "order_purchase_timestamp"]
    assert daily.select(columns).exceptAll(mixed.select(columns)).isEmpty()


def test_a_format_must_name_a_whole_date(spark):
    from pyspark.sql import functions as F
    with pytest.raises(ValueError, match="needs YYYY"):
        parse_format(F.lit("x"), "MM/YYYY")
