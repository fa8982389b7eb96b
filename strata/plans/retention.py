"""Erasing the personal data of customers who have been inactive for long.

Their orders stay, so reports keep their totals; what names or describes the
person goes, in every stored layer and in every stored version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import clean_text, qcol
from strata.operators.metrics import day_of
from strata.plans.layout import Layout
from strata.session import shared_dir
from strata.sources import read_table
from strata.sources.replace import TableChange, finish_changes

# Up to so many ids are sent to every executor, so that no table is shuffled to look them up.
IDS_TO_BROADCAST = 1_000_000

# Columns that hold personal data, per stored table.
PERSONAL_COLUMNS = {
    ("bronze", "customers"): ("name", "email", "address"),
    ("bronze", "orders"): ("note",),
    ("silver", "customers"): ("name", "email", "address"),
    ("silver", "orders"): ("note",),
    ("silver", "orders_enriched"): ("note", "customer_name", "email"),
}


def inactive_customers(customers: DataFrame, orders: DataFrame, limit_day: dt.date) -> DataFrame:
    """Ids of customers created before ``limit_day`` (UTC) whose orders, if any, were all placed before it.

    An order without a valid day keeps its customer active. A NULL id is no customer.
    """
    limit = F.timestamp_seconds(F.lit(int(dt.datetime(*limit_day.timetuple()[:3], tzinfo=dt.timezone.utc).timestamp())))
    day = day_of(orders, "order_date")
    active = orders.where(day.isNull() | (day >= F.lit(limit_day))).select("customer_id").distinct()
    return (customers.where(F.col("customer_id").isNotNull() & (F.col("created_at") < limit))
            .select("customer_id").distinct().join(active, "customer_id", "left_anti"))


def erase(table: DataFrame, ids: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``table`` with ``columns`` NULL on the rows whose customer_id, without spaces around it, is in ``ids``."""
    marked = table.join(ids.select(F.col("customer_id").alias("__id"), F.lit(True).alias("__erase")),
                        clean_text(F.col("customer_id")) == F.col("__id"), "left")
    return marked.select(*[F.when(F.col("__erase").isNull(), qcol(c)).alias(c) if c in columns else qcol(c)
                           for c in table.columns])


def purge_inactive_customers(spark: SparkSession, layout: Layout, limit_day: dt.date) -> DataFrame:
    """Erase the personal data of inactive customers from the bronze and silver tables.

    No row is removed, and the gold tables keep their values. A run that
    stopped loses no table: repeat it. Repeating a finished run changes
    nothing. Returns the silver customers with ``erased``, true for inactive ones.
    """
    shared_dir(spark)
    finish_changes(spark, layout.changes, layout.fmt)
    ids = inactive_customers(read_table(spark, layout.silver("customers"), layout.fmt),
                             read_table(spark, layout.silver("orders"), layout.fmt), limit_day).checkpoint()
    if ids.count() <= IDS_TO_BROADCAST:
        ids = F.broadcast(ids)
    change = TableChange(spark, layout.changes, layout.fmt)
    for (layer, entity), columns in PERSONAL_COLUMNS.items():
        path = layout.path(layer, entity)
        change.stage(path, erase(read_table(spark, path, layout.fmt), ids, columns))
    change.publish()
    customers = read_table(spark, layout.silver("customers"), layout.fmt)
    return customers.join(ids.withColumn("erased", F.lit(True)), "customer_id", "left").select(
        *customers.columns, F.coalesce("erased", F.lit(False)).alias("erased"))
