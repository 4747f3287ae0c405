"""Weekly orders per customer state, forecast from the weeks before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.orders import customer_heads, order_heads

WEEKS_LEARNED = 52
# A week with this many times the orders of the median week is a sale, no trend.
EXCEPTIONAL = 1.5
# Standard errors on each side that hold the true number in 80% of cases.
EIGHTY_PERCENT = 1.2816


def state_orders(customers: DataFrame, orders: DataFrame, start: date) -> DataFrame:
    """``customer_state, week`` of each order with both; week 0 begins on ``start``."""
    days = F.datediff(F.col("purchased_at").cast("date"), F.lit(start))
    return (order_heads(orders).where("purchased_at is not null")
            .join(customer_heads(customers).where("customer_state is not null"), "customer_id")
            .select(F.upper("customer_state").alias("customer_state"),
                    F.floor(days / 7).cast("int").alias("week")))


def learn_weekly_orders(placed: DataFrame) -> DataFrame:
    """A model of the orders before week 0, as one row per state.

    All states grow alike: ``level`` is the expected number of orders of all states
    in week 0 and ``growth`` its logarithm's rise per week, fitted to the last year
    without exceptional weeks. ``share`` is the state's part of the orders of that
    year, ``spread`` the variance of a week's total that chance alone does not
    explain, relative to its square.
    """
    counts = placed.where("week < 0").groupBy("customer_state", "week").agg(
        F.count("*").alias("orders"))
    recent = F.col("week") >= -WEEKS_LEARNED
    weeks = counts.where(recent).groupBy("week").agg(F.sum("orders").alias("orders"))
    usual = F.col("orders") <= EXCEPTIONAL * weeks.agg(F.median("orders")).scalar()
    size = F.log("orders")
    trend = weeks.where(usual).agg(
        F.coalesce(F.regr_slope(size, "week"), F.lit(0.0)).alias("growth"),
        F.coalesce(F.regr_intercept(size, "week"), F.avg(size)).alias("size"),
        F.coalesce(F.regr_syy(size, "week") * (1 - F.coalesce(F.regr_r2(size, "week"), F.lit(0.0)))
                   / F.greatest(F.count("*") - 2, F.lit(1)), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("orders")).alias("chance"))
    # Half an order more for each state keeps those without recent orders above zero.
    states = counts.groupBy("customer_state").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)) + 0.5).alias("weight"))
    total = states.agg(F.sum("weight")).scalar()
    return states.select(
        "customer_state", (F.col("weight") / total).alias("share"),
        F.coalesce(trend.select(F.exp("size")).scalar(), F.lit(0.0)).alias("level"),
        F.coalesce(trend.select("growth").scalar(), F.lit(0.0)).alias("growth"),
        F.coalesce(trend.select(F.greatest(F.col("variance") - F.col("chance"), F.lit(0.0))).scalar(),
                   F.lit(0.0)).alias("spread"))


def forecast_weekly_orders(model: DataFrame, start: date, weeks: int = 8) -> DataFrame:
    """``customer_state, week, forecast, low, high`` for the weeks from ``start`` on."""
    ahead = model.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    expected = F.col("share") * F.col("level") * F.exp(F.col("growth") * F.col("ahead"))
    margin = EIGHTY_PERCENT * F.sqrt(F.col("forecast") + F.col("spread") * F.col("forecast") ** 2)
    return ahead.withColumn("forecast", expected).select(
        "customer_state", F.date_add(F.lit(start), F.col("ahead") * 7).alias("week"), "forecast",
        F.greatest(F.col("forecast") - margin, F.lit(0.0)).alias("low"),
        (F.col("forecast") + margin).alias("high"))
