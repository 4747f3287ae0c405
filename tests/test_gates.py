"""Gated loads: what is written, what is refused and what is reported."""

from __future__ import annotations

from pathlib import Path

from marketlens.operators import quality
from marketlens.plans import ingest
from marketlens.sources.store import read_stored, table_exists
from tests.fixtures import (CUSTOMERS, ITEMS, ORDERS, PAYMENTS, hand_tables, items, orders,
                            payments, write_tables)

HEX = "0123456789abcdef"


def _hex(i: int) -> str:
    return (HEX[i % 16] * 32)[:31] + HEX[(i // 16) % 16]


def clean_tables(spark, folder, n=40):
    """Well-formed exports, made up for the tests, that pass every rule."""
    cust = [(_hex(i), _hex(i + 1), "01001", "sao paulo", "SP") for i in range(n)]
    ords = [(_hex(i), _hex(i), "delivered", "2017-01-05 10:00:00", "2017-01-05 11:00:00",
             "2017-01-06 10:00:00", "2017-01-09 10:00:00", "2017-01-20 00:00:00") for i in range(n)]
    from decimal import Decimal as D
    its = [(_hex(i), 1, _hex(i + 2), _hex(3), "2017-01-07 10:00:00", D("10.00"), D("1.00"))
           for i in range(n)]
    pays = [(_hex(i), 1, "credit_card", 1, D("11.00")) for i in range(n)]
    return write_tables(spark, folder, {"shop_customers": (cust, CUSTOMERS),
                                        "shop_orders": (ords, ORDERS),
                                        "order_items": (its, ITEMS),
                                        "order_payments": (pays, PAYMENTS)})


def test_failing_dataset_stops_the_load_and_writes_nothing(spark, scratch):
    data = hand_tables(spark, f"{scratch}/data")
    store = f"{scratch}/store"
    result = ingest.batch_ingest(spark, data, store).collect()
    # The hand ids are not 32-hex, so the first dataset already fails.
    assert [r.status for r in result] == ["FAILED"]
    assert result[0].dataset == "customers" and result[0].rows_in == 5 and result[0].rows_out == 4
    assert not table_exists(spark, store, "customers")


def test_passing_load_replaces_all_tables(spark, scratch):
    data = clean_tables(spark, f"{scratch}/data")
    store = f"{scratch}/store"
    result = ingest.batch_ingest(spark, data, store).collect()
    assert [r.status for r in result] == ["PASSED"] * 4
    assert all(r.score == 10 for r in result)
    for name in ("customers", "orders", "items", "payments"):
        assert table_exists(spark, store, name)
    stored = read_stored(spark, store, "orders")
    assert dict(stored.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    before = sorted(stored.collect())
    again = ingest.batch_ingest(spark, data, store).collect()
    assert again == result and sorted(read_stored(spark, store, "orders").collect()) == before


def test_unscored_batch_passes_but_upload_fails(spark, scratch):
    data = hand_tables(spark, f"{scratch}/data")
    batch = ingest.batch_ingest(spark, data, f"{scratch}/a", scorer=None).collect()
    assert [r.status for r in batch] == ["PASSED"] * 4
    upload = ingest.upload_ingest(spark, data, f"{scratch}/b", scorer=None).collect()
    assert [r.status for r in upload] == ["FAILED"] * 4
    assert not table_exists(spark, f"{scratch}/b", "customers")


def test_upload_schema_error_loads_nothing(spark, scratch):
    data = clean_tables(spark, f"{scratch}/data")
    renamed = spark.read.parquet(f"{data}/order_payments.parquet").withColumnRenamed(
        "payment_value", "Payment_Value")
    renamed.write.mode("overwrite").parquet(f"{scratch}/data2/order_payments.parquet")
    for t in ("shop_customers", "shop_orders", "order_items"):
        spark.read.parquet(f"{data}/{t}.parquet").select(
            *reversed(spark.read.parquet(f"{data}/{t}.parquet").columns)).write.parquet(
            f"{scratch}/data2/{t}.parquet")
    store = f"{scratch}/store"
    result = {r.dataset: r for r in ingest.upload_ingest(spark, f"{scratch}/data2", store).collect()}
    assert result["payments"].status == "SCHEMA ERROR"
    assert result["payments"].issues == ["payment_value"]
    assert result["customers"].status == "PASSED"   # reordered columns pass
    assert not table_exists(spark, store, "customers")


def test_upload_parses_before_dedupe(spark, scratch):
    data = hand_tables(spark, f"{scratch}/data")
    result = {r.dataset: r for r in ingest.upload_ingest(spark, data, f"{scratch}/s",
                                                         scorer=None).collect()}
    # The two o5 rows differ only in unparseable time text, so they collapse.
    assert result["orders"].rows_out == 6 and result["orders"].duplicates_removed == 1


def test_model_judge_path(spark, scratch):
    data = clean_tables(spark, f"{scratch}/data")

    def judge(prompt: str) -> str:  # a made-up model that always answers 9
        return 'Sure.\n```json\n{"quality_score_1_to_10": 9, "issues_found": []}\n```'

    result = ingest.batch_ingest(spark, data, f"{scratch}/store", scorer=judge).collect()
    assert [(r.score, r.status) for r in result] == [(9, "PASSED")] * 4


def test_rule_counts_on_planted_rows(spark):
    from decimal import Decimal as D
    rows = [(_hex(1), 1, _hex(2), _hex(3), "2017-01-01 00:00:00", D("0.00"), D("1.00")),
            (_hex(1), 1, _hex(2), _hex(3), "2017-01-01 00:00:00", D("0.00"), D("1.00")),
            (_hex(2), 1, "BAD", _hex(3), "junk", D("5.00"), None)]
    df = spark.createDataFrame(rows, ITEMS)
    t = quality.rule_totals("items", df).first()
    assert (t.rows, t.bad_rows, t.duplicate) == (3, 3, 1)
    assert (t.unrealistic_price, t.malformed_id, t.impossible_state, t.missing_values) == (2, 1, 1, 1)


def test_refresh_all_logs_a_failed_load_and_skips_the_report(spark, scratch):
    data = hand_tables(spark, f"{scratch}/data")
    # No feed responses or contact list landed: those loads fail.
    tasks = {r.task_id: r for r in ingest.refresh_all(spark, data, f"{scratch}/store").collect()}
    assert tasks["order_ingest"].status == "success"
    assert tasks["weather_ingest"].status == "failed"
    assert tasks["quality_report"].status == "skipped"
    log = spark.read.parquet(f"{scratch}/store/load_incidents").collect()
    assert {r.task for r in log} == {"weather_ingest", "synthetic_ingest"}
    assert not Path(f"{scratch}/store/data_quality_report").exists()



def test_upload_from_csv_files(spark, scratch):
    from marketlens.sources.store import query_stored
    data = clean_tables(spark, f"{scratch}/data")
    paths = {}
    for name, table in (("customers", "shop_customers"), ("orders", "shop_orders"),
                        ("items", "order_items"), ("payments", "order_payments")):
        df = spark.read.parquet(f"{data}/{table}.parquet")
        path = f"{scratch}/csv/{name}"
        df.select(*reversed(df.columns)).write.option("header", True).csv(path)
        paths[name] = path
    store = f"{scratch}/store"
    result = ingest.upload_csv(spark, paths, store).collect()
    assert [r.status for r in result] == ["PASSED"] * 4
    stored = read_stored(spark, store, "customers").first()
    assert stored.customer_zip_code_prefix == "01001"
    total = query_stored(spark, store, "SELECT count(*) AS n FROM orders o "
                                       "JOIN payments p ON o.order_id = p.order_id").first().n
    assert total == 40


def test_upload_needs_all_four_and_store_queries_need_all_tables(spark, scratch):
    import pytest
    from marketlens.sources.store import query_stored
    with pytest.raises(ValueError):
        ingest.upload_csv(spark, {"customers": f"{scratch}/x"}, f"{scratch}/store")
    with pytest.raises(RuntimeError):
        query_stored(spark, f"{scratch}/empty", "SELECT 1")


def test_generated_contacts_are_refused_by_rules_and_loaded_unscored(spark, scratch):
    refused = ingest.generate_and_ingest(spark, 1000, store_dir=f"{scratch}/a").first()
    assert (refused.rows, refused.duplicate_rows, refused.status, refused.loaded) == (
        1010, 10, "FAILED", False)
    assert 20 <= refused.invalid_emails <= 90
    assert not table_exists(spark, f"{scratch}/a", "synthetic_customers")
    loaded = ingest.generate_and_ingest(spark, 1000, store_dir=f"{scratch}/b", scorer=None).first()
    assert loaded.loaded and read_stored(spark, f"{scratch}/b", "synthetic_customers").count() == 1010


def test_missing_export_is_skipped_with_a_warning(spark, scratch, caplog):
    import logging
    data = clean_tables(spark, f"{scratch}/data")
    partial = f"{scratch}/partial"
    for t in ("shop_customers", "shop_orders", "order_payments"):
        spark.read.parquet(f"{data}/{t}.parquet").write.parquet(f"{partial}/{t}.parquet")
    with caplog.at_level(logging.WARNING):
        result = ingest.batch_ingest(spark, partial, f"{scratch}/store").collect()
    assert [r.dataset for r in result] == ["customers", "orders", "payments"]
    assert any("items" in m for m in caplog.messages)
    assert table_exists(spark, f"{scratch}/store", "payments")
    assert not table_exists(spark, f"{scratch}/store", "items")


def _csv_files(folder):
    return [p for p in Path(folder).iterdir() if p.suffix == ".csv"]


def test_reports_are_single_headed_csv_files(spark, scratch, sf0001):
    from marketlens.plans import quality as quality_plans
    summary = ingest.summary_report(spark, sf0001, report_path=f"{scratch}/summary")
    files = _csv_files(f"{scratch}/summary")
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0] == "rank,customer_state,total_orders,total_revenue"
    assert len(lines) == 1 + summary.count()
    quality_plans.quality_report(spark, sf0001, report_path=f"{scratch}/quality")
    files = _csv_files(f"{scratch}/quality")
    assert len(files) == 1 and files[0].read_text().startswith(
        "dataset,total_rows,duplicate_rows,invalid_emails,null_states")


def test_successful_daily_run_writes_the_quality_report(spark, scratch, sf0001):
    tasks = {r.task_id: r.status for r in ingest.refresh_all(spark, sf0001,
                                                             f"{scratch}/store").collect()}
    assert tasks == {t: "success" for t in ingest.TASKS}
    assert len(_csv_files(f"{scratch}/store/data_quality_report")) == 1
    assert not table_exists(spark, f"{scratch}/store", "load_incidents")


def test_empty_dataset_is_unscored(spark):
    empty = spark.createDataFrame([], ITEMS)
    rows = {r.dataset: r for r in quality.rule_score({"items": empty}).collect()}
    assert (rows["items"].rows, rows["items"].bad_rows, rows["items"].score,
            rows["items"].issues) == (0, 0, None, [])
