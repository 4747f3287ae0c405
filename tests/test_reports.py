"""Reports on a hand-built order set whose answers are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import cleaning, metrics
from marketlens.plans import dashboard
from marketlens.sources.exports import read_export
from tests.fixtures import hand_tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_state_after_upload_cleaning(spark, scratch):
    data = hand_tables(spark, scratch)
    customers = cleaning.drop_exact_duplicates(read_export(spark, data, "customers"))
    orders = cleaning.clean_orders_upload(read_export(spark, data, "orders"))
    payments = cleaning.clean_payments(read_export(spark, data, "payments"))
    got = _rows(metrics.revenue_by_state(customers, orders, payments)
                .select("customer_state", "total_orders", "total_revenue"))
    # Split payment, the NA state as its own group, unpaid o6 dropped.
    assert got == [("RJ", 1, 200.0), ("SP", 2, 170.5), (None, 1, 10.0)]


def test_batch_order_keeps_both_bad_time_rows(spark, scratch):
    data = hand_tables(spark, scratch)
    orders = cleaning.clean_orders_batch(read_export(spark, data, "orders"))
    assert orders.count() == 7
    customers = cleaning.drop_exact_duplicates(read_export(spark, data, "customers"))
    payments = read_export(spark, data, "payments")
    got = _rows(metrics.revenue_by_state(customers, orders, payments)
                .where(F.col("customer_state").isNull())
                .select("customer_state", "total_orders", "total_revenue"))
    assert got == [(None, 1, 20.0)]


def test_breakdowns(spark, scratch):
    data = hand_tables(spark, scratch)
    orders = cleaning.clean_orders_upload(read_export(spark, data, "orders"))
    assert _rows(metrics.order_status_counts(orders)) == [("delivered", 5), ("canceled", 1)]
    payments = read_export(spark, data, "payments")
    assert _rows(metrics.payment_type_summary(payments)) == [
        ("credit_card", 3, 370.0), ("boleto", 2, 60.0), ("voucher", 1, 20.5)]
    shares = _rows(metrics.payment_type_share(payments))
    assert abs(sum(s for _, _, s in shares) - 1.0) < 1e-12


def test_monthly_trend_counts_payment_rows(spark, scratch):
    data = hand_tables(spark, scratch)
    orders = cleaning.clean_orders_upload(read_export(spark, data, "orders"))
    payments = read_export(spark, data, "payments")
    got = _rows(metrics.monthly_trend(orders.withColumn(
        "order_purchase_timestamp", F.date_format("order_purchase_timestamp",
                                                  "yyyy-MM-dd HH:mm:ss")), payments))
    # January has three payments but two orders; the 2016 order is excluded.
    assert got == [("2017-01", 3, 2, 190.5), ("2017-02", 1, 1, 200.0)]


def test_top_sellers_tie_break_and_kpis(spark, scratch):
    data = hand_tables(spark, scratch)
    assert _rows(dashboard.top_sellers(spark, data)) == [
        (1, "s1", 2, 110.0), (2, "s3", 1, 110.0), (3, "s2", 1, 45.0)]
    kpis = dashboard.kpi_overview(spark, data).collect()[0]
    assert (kpis.total_orders, kpis.unique_customers, kpis.unique_sellers) == (7, 4, 3)
    assert kpis.total_revenue == 450.5


def test_top_states_is_a_bounded_top_k(spark, sf0001):
    plan = dashboard.top_states(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_status_filter_reaches_the_scan(spark, sf0001):
    plan = dashboard.top_states(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan


def test_delivery_delay_against_brute_force(spark, sf001):
    import duckdb  # brute force over the same rows, outside Spark
    from pathlib import Path
    got = {r.customer_state: r for r in dashboard.delivery_delay_by_state(spark, sf001).collect()}
    con = duckdb.connect()
    for t in ("shop_customers", "shop_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(sf001) / (t + '.parquet')}')")
    tok = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"

    def ts(c):
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
                f"THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) END")
    rows = con.execute(f"""
        WITH o AS (
          SELECT order_id, customer_id,
                 epoch({ts('order_delivered_customer_date')}) - epoch({ts('order_purchase_timestamp')}) AS secs,
                 coalesce(CAST({ts('order_delivered_customer_date')} AS DATE)
                          > CAST({ts('order_estimated_delivery_date')} AS DATE), false) AS late
          FROM shop_orders WHERE order_status = 'delivered'),
        c AS (SELECT customer_id, CASE WHEN customer_state IN {tok} THEN NULL ELSE customer_state END AS s
              FROM shop_customers),
        p AS (SELECT c.s, o.order_id, max(secs / 86400.0) AS days, bool_or(late) AS late
              FROM o JOIN c ON o.customer_id = c.customer_id
              WHERE secs >= 0 AND o.order_id NOT IN {tok}
              GROUP BY c.s, o.order_id)
        SELECT s, count(*), avg(days), count(*) FILTER (WHERE late), list(days ORDER BY days)
        FROM p GROUP BY s""").fetchall()
    assert len(rows) == len(got)
    for state, n, avg, late, days in rows:
        r = got[state]
        assert (r.delivered_orders, r.late_orders) == (n, late)
        assert abs(r.avg_delivery_days - avg) < 1e-9
        k = max(0, -(-9 * n // 10) - 1)            # the exact 90th-percentile rank
        assert days[max(0, k - 1)] <= r.p90_delivery_days <= days[min(n - 1, k + 1)]


def test_reports_run_over_the_loaded_store(spark, scratch):
    from marketlens.operators import joins
    from marketlens.plans import ingest
    from marketlens.sources.store import read_stored
    from tests.test_gates import clean_tables
    data = clean_tables(spark, f"{scratch}/data")
    store = f"{scratch}/store"
    assert all(r.status == "PASSED" for r in ingest.batch_ingest(spark, data, store).collect())
    stored = {n: read_stored(spark, store, n) for n in ("customers", "orders", "items", "payments")}
    landed = {n: read_export(spark, data, n) for n in stored}
    assert dict(stored["orders"].dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
    checks = [
        lambda t: metrics.top_states(t["customers"], t["orders"], t["payments"]),
        lambda t: metrics.monthly_trend(t["orders"], t["payments"]),
        lambda t: metrics.delivery_delay_by_state(t["customers"], t["orders"]),
        lambda t: metrics.seller_delivery_performance(t["items"], t["orders"]),
        lambda t: metrics.seller_revenue_by_month(t["items"], t["orders"]),
        lambda t: joins.order_payment_rows(t["orders"], t["payments"]),
    ]
    for check in checks:
        assert sorted(map(tuple, check(stored).collect())) == \
            sorted(map(tuple, check(landed).collect()))
