"""As-of join: facts with the dimension version that was valid on their day.

A dimension is first reduced to the last version of each key and day, then to
one row per key that lists those versions by day. The facts join that row by
plain equality, so a customer with very many orders is split over tasks like
in any other join, and a list never outgrows the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import qcol
from strata.operators.cleaning import clean_strings
from strata.operators.dedup import latest_per_key
from strata.operators.metrics import day_of

MICROSECONDS_A_DAY = 86_400_000_000


def utc_day(timestamp: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / MICROSECONDS_A_DAY).cast("int"))


def versions_by_day(versions: DataFrame, key: str, attributes: list[str], order_by: str = "updated_at") -> DataFrame:
    """One row per key: ``history`` lists the version that closed each day with a change, in date order.

    Versions that tie on ``order_by`` are decided by the remaining columns in
    schema order, greatest first with NULLs last. NULL keys are left out.
    """
    dated = versions.where(qcol(key).isNotNull() & qcol(order_by).isNotNull()).withColumn("__day", utc_day(qcol(order_by)))
    closing = latest_per_key(dated, [key, "__day"], order_by)
    return closing.groupBy(qcol(key).alias(key)).agg(F.array_sort(F.collect_list(
        F.struct("__day", *map(qcol, attributes)))).alias("history"))


def join_as_of(facts: DataFrame, day: Column, versions: DataFrame, key: str, attributes: list[str],
               order_by: str = "updated_at") -> DataFrame:
    """``facts`` with the ``attributes`` of the last version before the end of ``day``.

    They are NULL when the key or the day is NULL, the key has no version, or
    every version is later. A NULL in the valid version stays NULL.
    """
    history = versions_by_day(versions, key, attributes, order_by).withColumnRenamed(key, "__key")
    joined = facts.withColumn("__on", day).join(history, qcol(key) == F.col("__key"), "left")
    valid = F.try_element_at(F.filter("history", lambda v: v["__day"] <= F.col("__on")), F.lit(-1))
    return joined.withColumn("__valid", valid).select(
        *map(qcol, facts.columns), *[F.col("__valid")[a].alias(a) for a in attributes])


def orders_as_of_purchase(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with its customer's and its product's attributes on the day it was placed.

    ``customers`` and ``products`` hold all versions, as delivered.
    """
    placed = orders.select("order_id", "customer_id", "product_id", day_of(orders, "order_date").alias("order_date"))
    day = F.col("order_date")
    with_customer = join_as_of(placed, day, clean_strings(customers), "customer_id", ["segment", "country"])
    return join_as_of(with_customer, day, clean_strings(products), "product_id", ["category", "list_price"])
