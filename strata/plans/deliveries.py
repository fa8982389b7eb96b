"""Carrying a later order delivery through every layer, from bronze to the reports.

Only orders that the delivery really changes are worked on: they replace their
old rows in the silver and the enriched table, and the customers and days they
counted for, before or now, are counted anew. All tables change together (see
``strata.sources.replace``), so a run that stopped can simply be repeated, as
can a delivery: its rows no longer change anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import qcol
from strata.operators import metrics
from strata.operators.cleaning import clean_strings
from strata.operators.dedup import changed_rows, replace_rows, without_keys_of
from strata.operators.enrich import enrich_orders
from strata.plans.jobs import gold_tables, quality_report
from strata.plans.layout import GOLD_TABLES, Layout
from strata.session import shared_dir
from strata.sources import add_lineage, read_table, scan_feed, write_table
from strata.sources.replace import TableChange, finish_changes


def append_new_files(spark: SparkSession, path: str, delivery: DataFrame, fmt: str = "parquet") -> str:
    """Append the rows of those source files that the bronze table at ``path`` does not hold yet."""
    known = read_table(spark, path, fmt).select("_source_file").distinct()
    return write_table(delivery.join(known, "_source_file", "left_anti").select(delivery.columns), path, "append", fmt=fmt)


def recount(report: DataFrame, report_key: str, orders: DataFrame, order_key: Column, touched: DataFrame,
            metric: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report`` with the groups in ``touched`` (one column, ``__key``) computed anew from ``orders``."""
    kept = report.join(touched, qcol(report_key).eqNullSafe(F.col("__key")), "left_anti")
    return kept.unionByName(metric(orders.join(touched, order_key.eqNullSafe(F.col("__key")), "left_semi")))


def load_order_delivery(spark: SparkSession, layout: Layout, pattern: str,
                        batch_time: dt.datetime | str | None = None, top_n: int = 20) -> DataFrame:
    """Load the order files that match ``pattern`` into tables that a full refresh has written.

    Appends them to bronze, merges them into the silver orders, and brings the
    enriched orders and the five reports up to date, so that each table holds
    what a refresh from both deliveries would give. Then runs the quality
    report. Returns ``report_totals``.
    """
    shared_dir(spark)
    finish_changes(spark, layout.changes, layout.fmt)
    delivery = add_lineage(scan_feed(spark, layout.input_dir, pattern), batch_time)
    append_new_files(spark, layout.bronze("orders"), delivery, layout.fmt)

    stored = {e: read_table(spark, layout.silver(e), layout.fmt)
              for e in ("orders", "customers", "products", "regions", "orders_enriched")}
    change = TableChange(spark, layout.changes, layout.fmt)
    # Stored as a table, so that each step below reads only the columns that it needs.
    delta = change.keep("changed", changed_rows(stored["orders"], clean_strings(delivery), ["order_id"], replaced="__replaced"))
    changed = delta.drop("__replaced")
    if not changed.isEmpty():
        change.stage(layout.silver("orders"), replace_rows(stored["orders"], changed, ["order_id"]))
        before = stored["orders_enriched"]
        now = enrich_orders(changed, stored["customers"], stored["products"], stored["regions"])
        after = change.stage(layout.silver("orders_enriched"),
                             without_keys_of(before, changed, ["order_id"]).unionByName(now.select(*map(qcol, before.columns))))

        held = delta.schema["__replaced"].dataType.names
        earlier = delta.where(F.col("__replaced").isNotNull()).select(
            *[F.col("__replaced")[c].alias(c) for c in changed.columns if c in held])
        reports = gold_tables(after, top_n)
        for name, key, group in (("customer_lifetime_value", "customer_id", lambda df: F.col("customer_id")),
                                 ("orders_by_date", "order_date", metrics.day_of)):
            touched = earlier.select(group(earlier).alias("__key")).unionByName(
                changed.select(group(changed).alias("__key"))).distinct()
            reports[name] = recount(read_table(spark, layout.gold(name), layout.fmt), key, after, group(after), touched,
                                    getattr(metrics, name))
        for name, report in reports.items():
            change.stage(layout.gold(name), report)
        change.publish()
    quality_report(spark, layout).collect()
    return report_totals(spark, layout)


def report_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """(table_name, rows, revenue) per gold table; revenue is NULL for a table that has none."""
    parts = []
    for name in GOLD_TABLES:
        report = read_table(spark, layout.gold(name), layout.fmt)
        money = next((F.sum(c) for c in ("revenue", "total_revenue") if c in report.columns), F.lit(None))
        parts.append(report.agg(F.count(F.lit(1)).alias("rows"), money.cast("decimal(38,2)").alias("revenue"))
                     .select(F.lit(layout.table_name("gold", name)).alias("table_name"), "rows", "revenue"))
    return reduce(DataFrame.unionByName, parts)
