"""Loads that replace, merge or refuse: known answers, laws and failures on the way."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.plans import updates
from marketlens.sources.store import (ConflictError, last_commit, read_stored, read_together,
                                      replace_tables)
from marketlens.streaming import feed as streams

ORDERS = ("order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
          "order_delivered_customer_date timestamp_ntz")


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2018, month, number)


def content(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_a_load_that_breaks_off_changes_nothing(spark, scratch):
    old, new = spark.range(3), spark.range(5)
    replace_tables({"a": old, "b": old, "other": old}, scratch)
    broken = new.where(F.raise_error(F.lit("made-up failure")).isNull())
    with pytest.raises(Exception, match="made-up failure"):
        replace_tables({"a": new, "b": broken}, scratch)
    assert [df.count() for df in read_together(spark, scratch, ["a", "b"]).values()] == [3, 3]
    reader = read_together(spark, scratch, ["a", "b"])
    assert replace_tables({"a": new, "b": new}, scratch) == [("a", 5), ("b", 5)]
    assert [df.count() for df in reader.values()] == [3, 3]
    assert read_stored(spark, scratch, "b").count() == 5
    assert read_stored(spark, scratch, "other").count() == 3


def test_a_replaced_table_is_not_overwritten_unseen(spark, scratch):
    replace_tables({"a": spark.range(1)}, scratch)
    read_at, _ = last_commit(spark, scratch)
    replace_tables({"b": spark.range(1)}, scratch)
    replace_tables({"a": read_stored(spark, scratch, "a").union(spark.range(1))}, scratch,
                   read_at=read_at)
    with pytest.raises(ConflictError, match="a"):
        replace_tables({"a": spark.range(9)}, scratch, read_at=read_at)
    assert read_stored(spark, scratch, "a").count() == 2


def test_merge_and_report(spark, scratch):
    stored = spark.createDataFrame([
        ("a", "shipped", day(5, 1), None), ("b", "delivered", day(5, 2), day(5, 9)),
        ("c", "delivered", day(6, 1), day(6, 3)), ("d", "created", None, None)], ORDERS)
    export = spark.createDataFrame([
        ("a", "delivered", day(5, 1), day(7, 2)), ("e", "delivered", day(7, 1), day(7, 5)),
        ("f", None, day(7, 3), None)], ORDERS)
    payments = spark.createDataFrame(
        [("a", 1, 10.5), ("a", 1, 10.5), ("a", 2, None), ("b", 1, 1.0), ("e", 1, 7.0), ("f", 1, 99.0)],
        "order_id string, payment_sequential int, payment_value double").withColumn(
            "payment_value", F.col("payment_value").cast("decimal(18,2)"))
    replace_tables({"orders": stored}, scratch)
    updates.store_monthly_report(spark, payments, scratch)
    report = updates.merge_and_report(spark, export, payments, scratch)
    assert sorted(map(tuple, report.collect())) == [
        ("2018-05", 2, 2, 11.5, "changed"), ("2018-06", 1, 1, 0.0, "same"),
        ("2018-07", 2, 1, 7.0, "new")]
    merged = content(read_stored(spark, scratch, "orders"))
    kept = read_stored(spark, scratch, updates.MONTHLY).drop("change")
    again = updates.merge_and_report(spark, export, payments, scratch)
    assert {r.change for r in again.collect()} == {"same"}
    assert content(read_stored(spark, scratch, "orders")) == merged
    assert content(read_stored(spark, scratch, updates.MONTHLY)) == content(kept)
    updates.store_monthly_report(spark, payments, scratch)
    assert content(read_stored(spark, scratch, updates.MONTHLY)) == content(kept)

    changes = updates.merge_order_export(spark, export, scratch).select("order_id", "change")
    assert dict(map(tuple, changes.collect())) == {
        "a": "updated", "b": "kept", "c": "kept", "d": "kept", "e": "updated", "f": "updated"}
    with pytest.raises(ValueError, match="twice"):
        updates.merge_order_export(spark, export.union(export), scratch)
    assert content(read_stored(spark, scratch, "orders")) == merged


def test_refusals_pass_on_to_dependent_rows(spark, scratch, sf0001):
    def table(name: str, rows: list[dict]) -> None:
        landed = spark.read.parquet(f"{sf0001}/{name}.parquet").schema
        spark.createDataFrame([tuple(r.get(c) for c in landed.names) for r in rows], landed) \
            .write.parquet(f"{scratch}/{name}.parquet")

    # Made-up ids of the right form.
    ids = {c: c * 32 for c in "abcdef0123"}
    times = dict.fromkeys(["order_purchase_timestamp", "order_estimated_delivery_date"],
                          "2018-01-01 00:00:00")
    person = dict(customer_zip_code_prefix="01000", customer_city="x", customer_state="SP")
    table("shop_customers", [
        dict(customer_id=ids[c], customer_unique_id=ids["f"], **{**person, "customer_state": s})
        for c, s in [("a", "SP"), ("a", "SP"), ("b", "sp"), ("c", "SP"), ("c", "RJ")]])
    table("shop_orders", [
        dict(order_id=ids[o], customer_id=ids[c], order_status="created", **times)
        for o, c in [("0", "a"), ("1", "b"), ("2", "c"), ("3", "a"), ("3", "d")]])
    table("order_items", [])
    from decimal import Decimal
    table("order_payments", [
        dict(order_id=ids[o], payment_sequential=1, payment_type="voucher", payment_installments=1,
             payment_value=Decimal(value)) for o, value in [("0", 5), ("1", 5), ("3", -5)]])
    store = f"{scratch}/store"
    refused = updates.quarantine_load(spark, scratch, store)
    short = {v: k for k, v in ids.items()}
    assert sorted((r.dataset, short[r.id], r.part, r.reasons) for r in refused.collect()) == [
        ("customers", "b", None, ["impossible_state"]),
        ("customers", "c", None, ["conflicting_id"]), ("customers", "c", None, ["conflicting_id"]),
        ("orders", "1", None, ["missing_parent"]), ("orders", "2", None, ["missing_parent"]),
        ("orders", "3", None, ["conflicting_id"]),
        ("orders", "3", None, ["conflicting_id", "missing_parent"]),
        ("payments", "1", 1, ["missing_parent"]),
        ("payments", "3", 1, ["missing_parent", "unrealistic_price"])]
    assert [df.count() for df in read_together(
        spark, store, ["customers", "orders", "payments"]).values()] == [1, 1, 1]


def test_every_stored_row_has_its_parent(spark, scratch, odd_dir):
    updates.quarantine_load(spark, odd_dir, scratch)
    stored = read_together(spark, scratch, ["customers", "orders", "items", "payments"])
    for child, parent, key in [("orders", "customers", "customer_id"),
                               ("items", "orders", "order_id"), ("payments", "orders", "order_id")]:
        rows = stored[child].count()
        assert rows > 0 and stored[child].join(stored[parent], key).count() == rows


def test_daily_weather_in_any_order_and_across_restarts(spark, scratch):
    def response(number: int, time: str | None, temperature) -> tuple:
        body = json.dumps({"current": {"time": time, "temperature_2m": temperature,
                                       "wind_speed_10m": number}})
        return number, 1 + number % 2, 200, body, dt.datetime(2018, 1, 9)

    # Made-up responses: late, landed twice, unreadable or without a number.
    batches = [
        [response(1, "2018-01-02T10:00", 5.5), response(2, "2018-01-02T11:00", 1)],
        [response(3, "2018-01-01T23:59", None), response(1, "2018-01-02T10:00", 5.5)],
        [response(5, "2018-01-02T00:00", 0.1), response(7, "2018-02-30T00:00", 9),
         response(9, None, 9), (11, 1, 500, None, dt.datetime(2018, 1, 9)), (13, 2, 200, "{", None)],
        [response(15, "2018-01-02T01:00", "12")]]
    results = []
    for name, order in (("ahead", batches), ("back", batches[::-1]), ("once", [sum(batches, [])])):
        store, landed = f"{scratch}/{name}", f"{scratch}/{name}_landed"
        for rows in order:
            spark.createDataFrame(rows, "response_id long, location_id long, status_code int, "
                                        "body string, ingested_at timestamp") \
                .coalesce(1).write.mode("append").parquet(landed)
            streams.wait(streams.start_feed_daily_stream(spark, landed, store, f"{store}/_progress"))
        results.append(content(read_stored(spark, store, streams.DAILY)))
    assert results[0] == results[1] == results[2]
    found = {(r.location_id, r.day.day): tuple(r)[2:] for r in
             read_stored(spark, store, streams.DAILY).collect()}
    assert found == {(2, 2): (3, 2.8, 0.1, 5.5, 15.0), (1, 2): (1, 1.0, 1.0, 1.0, 2.0),
                     (2, 1): (1, None, None, None, 3.0)}
