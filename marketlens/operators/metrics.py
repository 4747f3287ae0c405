"""Dashboard and report metrics over the order tables.

Payment-revenue reports pre-aggregate payments per order before joining, so
the join carries one row per order instead of one per payment, and the
aggregate's hash partitioning on ``order_id`` is reused by the join.
Distinct-order counts are a second aggregation keyed by (group, order),
which stays balanced even when one group (a state, a month) is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.money import money_sum, round_money
from marketlens.functions.text import null_if_token
from marketlens.functions.timestamps import month_label, time_of, year_start, wall_seconds

DELIVERED = "delivered"


def ranked(df: DataFrame, order: list[Column], n: int | None = None,
           rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` by ``order``; keep the first ``n`` when given.

    With ``n`` the plan is a bounded top-k (``TakeOrderedAndProject``), so the
    ranking window only ever sees ``n`` rows. Without ``n`` the input must be
    an already aggregated, small result.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    cols = [F.row_number().over(w).cast("int").alias(rank_col)] + [F.col(c) for c in df.columns]
    return df.select(*cols).orderBy(rank_col)


# ---------------------------------------------------------------- filters

def filter_delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered`` (case and spaces matter)."""
    return orders.where(F.col("order_status") == DELIVERED)


def filter_since_year(orders: DataFrame, min_year: int = 2017) -> DataFrame:
    """Orders whose parsed purchase time is on or after 1 January of ``min_year``.

    The text comparison is implied by the parsed one (well-formed time text
    sorts like time) and lets the Parquet reader skip row groups.
    """
    raw = F.col("order_purchase_timestamp")
    if isinstance(orders.schema["order_purchase_timestamp"].dataType, T.StringType):
        orders = orders.where(raw >= F.lit(f"{int(min_year):04d}"))
    ts = time_of(orders, "order_purchase_timestamp")
    return (orders
            .select("order_id", "customer_id", "order_status",
                    ts.alias("order_purchase_timestamp"))
            .where(F.col("order_purchase_timestamp") >= year_start(min_year)))


# ---------------------------------------------------------------- revenue

def payments_per_order(payments: DataFrame) -> DataFrame:
    """``order_id, payment_rows, order_revenue`` (exact decimal, null if all null)."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("order_revenue"))


def _state_revenue(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    delivered = filter_delivered(orders).select("order_id", "customer_id")
    per_order = payments_per_order(payments).select("order_id", "order_revenue")
    state_orders = (delivered.join(per_order, "order_id")
                    .join(customers.select("customer_id", "customer_state"), "customer_id")
                    .groupBy("customer_state", "order_id")
                    .agg(F.sum("order_revenue").alias("revenue")))
    return state_orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_money(F.sum("revenue")).alias("total_revenue"))


def _state_order() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]


def revenue_by_state(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders and payment revenue per customer state, ranked.

    ``total_orders`` counts distinct orders; ``total_revenue`` sums every
    matching payment row (repeated rows repeat matches), rounded to cents.
    """
    return ranked(_state_revenue(customers, orders, payments), _state_order())


def top_states(customers: DataFrame, orders: DataFrame, payments: DataFrame,
               n: int = 10) -> DataFrame:
    """The ``n`` states with the highest delivered-order payment revenue."""
    return ranked(_state_revenue(customers, orders, payments), _state_order(), n)


# ---------------------------------------------------------------- breakdowns

def order_status_counts(orders: DataFrame) -> DataFrame:
    """Order rows per status as stored, largest first."""
    return (orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("order_status").asc_nulls_last()))


def order_status_share(orders: DataFrame) -> DataFrame:
    """Each status's share of all order rows.

    The total is a window sum over the already aggregated status rows, so no
    second pass over the orders is needed.
    """
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("order_status", "count",
                          F.try_divide(F.col("count").cast("double"), total).alias("share"))
            .orderBy(F.col("count").desc(), F.col("order_status").asc_nulls_last()))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Payment rows and rounded value per payment type, all payments."""
    return (payments.groupBy("payment_type").agg(
                F.count(F.lit(1)).alias("count"),
                money_sum("payment_value").alias("total_value"))
            .orderBy(F.col("total_value").desc_nulls_last(),
                     F.col("payment_type").asc_nulls_last()))


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Each payment type's share of the total of the rounded type totals."""
    totals = payments.groupBy("payment_type").agg(money_sum("payment_value").alias("total_value"))
    denominator = F.sum("total_value").over(Window.partitionBy())
    share = F.when(denominator != 0, F.try_divide(F.col("total_value"), denominator))
    return (totals.select("payment_type", "total_value", share.alias("share"))
            .orderBy(F.col("total_value").desc_nulls_last(),
                     F.col("payment_type").asc_nulls_last()))


# ---------------------------------------------------------------- monthly trend

def _monthly_pairs(orders: DataFrame, payments: DataFrame, min_year: int) -> DataFrame:
    """(month, order_id, payment_rows, order_revenue) per order row since ``min_year``."""
    recent = (filter_since_year(orders, min_year)
              .select(null_if_token(F.col("order_id")).alias("order_id"),
                      month_label(F.col("order_purchase_timestamp")).alias("month")))
    return recent.join(payments_per_order(payments), "order_id")


def monthly_trend(orders: DataFrame, payments: DataFrame, min_year: int = 2017) -> DataFrame:
    """Per purchase month: payment rows, distinct orders and revenue.

    ``orders`` counts joined (order row, payment row) pairs, as the reports
    have always counted them; ``distinct_orders`` counts orders.
    """
    per_order = (_monthly_pairs(orders, payments, min_year)
                 .groupBy("month", "order_id")
                 .agg(F.sum("payment_rows").alias("rows"), F.sum("order_revenue").alias("revenue")))
    return (per_order.groupBy("month").agg(
                F.sum("rows").cast("long").alias("orders"),
                F.count(F.lit(1)).alias("distinct_orders"),
                round_money(F.sum("revenue")).alias("revenue"))
            .orderBy("month"))


# HyperLogLog sketch size: 2^16 buckets give a relative standard error of
# about 0.4%, so a 2% error bound sits about five standard errors out.
SKETCH_LG_K = 16


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-null values (DataSketches HyperLogLog).

    The sketch stays in its compact sparse form while a group is small, so
    partial aggregates shipped through the shuffle are small for small
    groups and bounded (a few tens of KB) for large ones.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_monthly_distinct_orders(orders: DataFrame, payments: DataFrame,
                                   min_year: int = 2017, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The monthly trend with the distinct-order count estimated.

    One aggregation keyed by month instead of a second one keyed by
    (month, order): the order ids never go through a shuffle.
    """
    pairs = _monthly_pairs(orders, payments, min_year)
    return (pairs.groupBy("month").agg(
                F.sum("payment_rows").cast("long").alias("orders"),
                round_money(F.sum("order_revenue")).alias("revenue"),
                distinct_estimate("order_id", lg_k).alias("distinct_orders_estimate"))
            .orderBy("month"))


# ---------------------------------------------------------------- headline figures

def kpi_total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def kpi_unique_customers(customers: DataFrame) -> DataFrame:
    """Exact distinct ``customer_id`` (accounts, not persons)."""
    return customers.agg(F.count_distinct("customer_id").alias("unique_customers"))


def kpi_total_revenue(payments: DataFrame) -> DataFrame:
    return payments.agg(money_sum("payment_value").alias("total_revenue"))


def kpi_unique_sellers(items: DataFrame) -> DataFrame:
    return items.agg(F.count_distinct("seller_id").alias("unique_sellers"))


def kpi_overview(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                 items: DataFrame) -> DataFrame:
    """The four headline figures in one row.

    Each figure is a one-row aggregate with the other three columns null; the
    union of the rows is folded into one with ``max``. This keeps the scans
    independent without joining the figures together. The two exact
    distinct counts share one shuffle of (figure, id) pairs.
    """
    ids = (customers.select(F.lit("c").alias("_k"), F.col("customer_id").alias("_v"))
           .unionByName(items.select(F.lit("s").alias("_k"), F.col("seller_id").alias("_v")))
           .where(F.col("_v").isNotNull())
           .distinct()
           .agg(F.count_if(F.col("_k") == "c").alias("unique_customers"),
                F.count_if(F.col("_k") == "s").alias("unique_sellers")))
    parts = [
        kpi_total_orders(orders),
        ids,
        kpi_total_revenue(payments),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.agg(
        F.max("total_orders").alias("total_orders"),
        F.max("unique_customers").alias("unique_customers"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("unique_sellers").alias("unique_sellers"))


def approx_unique_customers(customers: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ``customer_id``: no shuffle of the ids at all."""
    return customers.agg(
        distinct_estimate("customer_id", lg_k).alias("unique_customers_estimate"))


def approx_unique_sellers(items: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ``seller_id``."""
    return items.agg(distinct_estimate("seller_id", lg_k).alias("unique_sellers_estimate"))


# ---------------------------------------------------------------- sellers

def _seller_order() -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]


def top_sellers(items: DataFrame, n: int = 10) -> DataFrame:
    """Sellers by item revenue (price only, freight excluded), top ``n``."""
    per_seller = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        money_sum("price").alias("revenue"))
    return ranked(per_seller, _seller_order(), n)


# ---------------------------------------------------------------- delivery

def delivery_delay_by_state(customers: DataFrame, orders: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Per customer state: delivered orders, delivery days and the late share.

    Delivered orders (status exactly ``delivered``) with a parsed purchase
    and customer-delivery time, delivered no earlier than purchased, joined
    to their customers. Each (state, order) counts once: its delivery days
    are the longest among its rows and it is late when any row was
    delivered on a later calendar day than estimated. ``late_share`` is over
    the orders with a readable estimate. ``p90_delivery_days``
    comes from a bounded quantile sketch, so a dominant state never gathers
    its values in one task.
    """
    purchase = time_of(orders, "order_purchase_timestamp")
    delivered = time_of(orders, "order_delivered_customer_date")
    estimated = time_of(orders, "order_estimated_delivery_date")
    days = (wall_seconds(delivered) - wall_seconds(purchase)) / 86400.0
    late = F.to_date(delivered) > F.to_date(estimated)
    timed = (filter_delivered(orders)
             .select(null_if_token(F.col("order_id")).alias("order_id"),
                     null_if_token(F.col("customer_id")).alias("customer_id"),
                     days.alias("days"), late.alias("late"))
             .where(F.col("days") >= 0))
    per_order = (timed.join(customers.select("customer_id", "customer_state"), "customer_id")
                 .groupBy("customer_state", "order_id")
                 .agg(F.max("days").alias("days"), F.bool_or("late").alias("late")))
    return (per_order.groupBy("customer_state").agg(
                F.count(F.lit(1)).alias("delivered_orders"),
                F.avg("days").alias("avg_delivery_days"),
                F.percentile_approx("days", 0.9, accuracy).alias("p90_delivery_days"),
                F.count_if("late").alias("late_orders"),
                F.count("late").alias("checked_orders"))
            .withColumn("late_share", F.try_divide("late_orders", "checked_orders"))
            .orderBy(F.col("delivered_orders").desc(), F.col("customer_state").asc_nulls_last()))


def seller_revenue_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: items sold and item revenue (freight excluded).

    An order's month comes from its earliest parseable purchase time, so a
    repeated order row does not double its items. Items of orders without a
    parseable purchase time have no month and are left out. The month
    lookup is an aggregate keyed by ``order_id`` whose partitioning the join
    reuses; the seller aggregate combines map-side, so a seller holding a
    large share of the items does not overload one task.
    """
    order_month = (orders
                   .select(null_if_token(F.col("order_id")).alias("order_id"),
                           time_of(orders, "order_purchase_timestamp").alias("ts"))
                   .groupBy("order_id").agg(F.min("ts").alias("ts"))
                   .where(F.col("ts").isNotNull())
                   .select("order_id", month_label(F.col("ts")).alias("month")))
    return (items.select("order_id", "seller_id", "price")
            .join(order_month, "order_id")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("items_sold"), money_sum("price").alias("revenue")))


def customer_repeat_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer state: persons with a delivered order, and those with several.

    A person is a ``customer_unique_id``; their delivered orders are counted
    as distinct ``order_id`` over all of their accounts in that state.
    ``repeat_share`` is repeat persons over persons. Counting is keyed by
    (state, person), so a dominant state is spread over many tasks.
    """
    delivered = (filter_delivered(orders)
                 .select(null_if_token(F.col("order_id")).alias("order_id"),
                         null_if_token(F.col("customer_id")).alias("customer_id"))
                 .where(F.col("order_id").isNotNull()))
    people = customers.select("customer_id", "customer_state", "customer_unique_id")
    per_person = (delivered.join(people, "customer_id")
                  .groupBy("customer_state", "customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("orders")))
    return (per_person.groupBy("customer_state").agg(
                F.count(F.lit(1)).alias("persons"),
                F.count_if(F.col("orders") > 1).alias("repeat_persons"))
            .withColumn("repeat_share", F.col("repeat_persons") / F.col("persons"))
            .orderBy(F.col("persons").desc(), F.col("customer_state").asc_nulls_last()))


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Per payment type and number of installments: payments, value and value
    per installment (over payments with at least one installment)."""
    per_installment = F.when(F.col("payment_installments") > 0,
                             F.col("payment_value").cast("double")
                             / F.col("payment_installments"))
    return (payments.groupBy("payment_type", "payment_installments").agg(
                F.count(F.lit(1)).alias("payments"),
                money_sum("payment_value").alias("total_value"),
                F.avg(per_installment).alias("avg_installment_value"))
            .orderBy(F.col("payment_type").asc_nulls_last(),
                     F.col("payment_installments").asc_nulls_last()))


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items of delivered orders, mean days from purchase to carrier
    hand-off, and the share handed to the carrier after the shipping limit.

    Each order contributes its earliest parseable purchase and carrier times
    (so a repeated order row does not double its items); items count as
    given. Items without both times are counted in ``delivered_items`` but
    not in the timing figures. Mean days are rounded to 6 places. The
    per-order lookup is an aggregate on ``order_id`` whose partitioning the
    join reuses; the seller aggregate combines map-side, so a dominant
    seller does not overload one task.
    """
    per_order = (filter_delivered(orders)
                 .select(null_if_token(F.col("order_id")).alias("order_id"),
                         time_of(orders, "order_purchase_timestamp").alias("purchased"),
                         time_of(orders, "order_delivered_carrier_date").alias("handed"))
                 .groupBy("order_id")
                 .agg(F.min("purchased").alias("purchased"), F.min("handed").alias("handed")))
    limit = time_of(items, "shipping_limit_date")
    timed = F.col("purchased").isNotNull() & F.col("handed").isNotNull()
    days = (wall_seconds(F.col("handed")) - wall_seconds(F.col("purchased"))) / 86400.0
    late = F.when(F.col("handed").isNotNull() & limit.isNotNull(), F.col("handed") > limit)
    rows = (items.select("order_id", "seller_id", "shipping_limit_date")
            .join(per_order, "order_id")
            .select("seller_id", F.when(timed, days).alias("days"), late.alias("late")))
    return (rows.groupBy("seller_id").agg(
                F.count(F.lit(1)).alias("delivered_items"),
                F.round(F.avg("days"), 6).alias("avg_days_to_carrier"),
                F.count_if("late").alias("late_handoffs"),
                F.count("late").alias("checked_handoffs"))
            .withColumn("late_share", F.try_divide(F.col("late_handoffs"),
                                                   F.col("checked_handoffs"))))
