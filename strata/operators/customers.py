"""Customer analytics over silver orders.

Orders are first reduced to one row per (customer, day) or (customer,
month); per-customer windows then see at most one row per day or month,
however many orders a single account (a guest checkout, say) holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold_lower
from strata.operators.metrics import amount_of, day_of


def _buying(orders: DataFrame) -> DataFrame:
    """Orders with a customer and a valid order day, as (customer_id, order_date, amount)."""
    day = day_of(orders, "order_date")
    return (orders.select("customer_id", day.alias("order_date"), amount_of(orders, "amount").alias("amount"))
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def customer_rfm(orders: DataFrame, reference_day: str | dt.date = "2026-01-01") -> DataFrame:
    """Recency in days, frequency and monetary value per customer as of a day."""
    b = _buying(orders)
    agg = b.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"),
                                       F.count(F.lit(1)).alias("frequency"),
                                       F.sum("amount").alias("monetary"))
    recency = F.datediff(F.lit(reference_day).cast("date"), F.col("last_order_date"))
    return agg.select("customer_id", "last_order_date", recency.alias("recency_days"),
                      "frequency", "monetary")


def customer_first_last_order(orders: DataFrame) -> DataFrame:
    """First and last order day, active days, orders and span per customer."""
    daily = _buying(orders).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    agg = daily.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"),
                                           F.max("order_date").alias("last_order_date"),
                                           F.count(F.lit(1)).alias("active_days"),
                                           F.sum("n").alias("orders"))
    return agg.withColumn("span_days", F.datediff("last_order_date", "first_order_date"))


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order month's customers ordering again k months later."""
    active = (_buying(orders).select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = active.select("customer_id", "month", first.alias("cohort_month"))
    offsets = tagged.select(
        "cohort_month", (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
        .cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_offset") == 0).select(
        F.col("cohort_month").alias("__cohort"), F.col("active_customers").alias("cohort_size"))
    j = counts.join(sizes, counts["cohort_month"] == sizes["__cohort"], "inner")
    return j.select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of buying customers (cancelled orders aside) with two or more orders."""
    cancelled = F.coalesce(fold_lower(F.col("status")) == "cancelled", F.lit(False))
    per_customer = (orders.where(F.col("customer_id").isNotNull() & ~cancelled)
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    agg = per_customer.agg(F.count(F.lit(1)).alias("customers"),
                           F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return agg.withColumn("repeat_rate", F.when(F.col("customers") > 0,
                                                F.col("repeat_customers") / F.col("customers")))


def new_vs_returning_by_day(orders: DataFrame) -> DataFrame:
    """Per order day, new and returning buying customers and their orders."""
    daily = _buying(orders).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    tagged = daily.select("order_date", "n", (F.col("order_date") == first).alias("is_new"))
    return tagged.groupBy("order_date").agg(
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).cast("bigint").alias("new_orders"),
        F.sum(F.when(~F.col("is_new"), F.col("n")).otherwise(0)).cast("bigint").alias("returning_orders"))


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue, ranked, with their names.

    The top-k is taken before the name lookup, so the join sees ``n`` rows.
    """
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"),
                                                F.sum(amount_of(orders, "amount")).alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    names = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("__cid"), "name")
    j = ranked.join(names, ranked["customer_id"] == names["__cid"], "left")
    return j.select("rank", "customer_id", "name", "order_count", "revenue")


def order_sessions(orders: DataFrame, gap_days: int = 7) -> DataFrame:
    """Shopping sessions: a customer's order days split where the gap exceeds ``gap_days``.

    Per customer and session: session number (1, 2, ... in time order),
    first and last day, active days, orders and revenue. The window per
    customer runs over one row per order day.
    """
    daily = (_buying(orders).groupBy("customer_id", "order_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(w))
    starts = daily.withColumn("__new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("order_date").alias("start_date"), F.max("order_date").alias("end_date"),
        F.count(F.lit(1)).alias("active_days"), F.sum("n").alias("orders"), F.sum("revenue").alias("revenue"))
