"""Ready-made queries over a folder of raw retail tables.

Each function takes a session and the folder holding ``raw_customers``,
``raw_products``, ``raw_regions``, ``raw_orders`` and ``raw_order_updates``
and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import (
    approx,
    asof,
    baskets,
    customers,
    graph,
    history,
    metrics,
    profiling,
    quality,
    recommend,
    restatement,
    sales,
)
from strata.operators.cleaning import clean_strings as _clean_strings
from strata.operators.cleaning import coerce_numeric as _coerce_numeric
from strata.operators.dedup import latest_per_key
from strata.plans import deliveries, jobs, retention, upserts
from strata.plans.layout import Layout
from strata.plans.retail import RAW_TABLES, Retail
from strata.session import run_folder, shared_dir
from strata.sources import feeds, tables
from strata.sources.current import CurrentTable
from strata.sources.tables import write_table

# Declared schema of the orders feed (and of its later deliveries).
ORDERS_FEED_SCHEMA = (
    "order_id bigint, customer_id string, product_id string, region_id int, quantity int, "
    "amount string, order_date string, status string, channel string, note string, "
    "updated_at timestamp")


# --- silver layer -----------------------------------------------------------

def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers, one row per cleaned customer_id (latest version)."""
    return Retail(spark, folder).customers


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products, one row per cleaned product_id (latest version)."""
    return Retail(spark, folder).products


def silver_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned regions, one row per region_id (latest version)."""
    return Retail(spark, folder).regions


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders, one row per order_id (latest version)."""
    return Retail(spark, folder).order_rows


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders left-joined to customers, products and regions."""
    return Retail(spark, folder).enriched_rows


# --- gold metrics -----------------------------------------------------------

def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region id of the enriched orders."""
    return metrics.revenue_by_region(Retail(spark, folder).enriched)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products with the highest revenue."""
    return metrics.top_products(Retail(spark, folder).enriched, 20)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue to date per customer."""
    return metrics.customer_lifetime_value(Retail(spark, folder).enriched)


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and distinct customers, one row."""
    return metrics.order_counts(Retail(spark, folder).enriched)


def orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per order day, in date order."""
    return metrics.orders_by_date(Retail(spark, folder).enriched)


def infer_metric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The amount and date columns the metrics pick for the orders feed."""
    return metrics.infer_metric_columns(Retail(spark, folder).raw("raw_orders"))


# --- column operators on raw feeds -----------------------------------------

def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the customers feed trimmed, blanks to NULL."""
    return _clean_strings(Retail(spark, folder).raw("raw_customers"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The orders feed with its amount text read as a double."""
    return _coerce_numeric(Retail(spark, folder).raw("raw_orders"), ["amount"])


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest customer version per stored customer_id (no cleaning)."""
    return latest_per_key(Retail(spark, folder).raw("raw_customers"), ["customer_id"], "updated_at")


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The regions feed with ingestion time and source file columns."""
    return feeds.add_lineage(Retail(spark, folder).raw("raw_regions"))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """One Parquet table, the orders feed, read as it is."""
    return feeds.scan_parquet(spark, f"{folder.rstrip('/')}/raw_orders.parquet")


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All files of the orders feed matched by its file-name pattern."""
    return feeds.scan_feed(spark, folder, "raw_orders*.parquet")


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty rows of the orders feed for a quick look."""
    return tables.preview_table(Retail(spark, folder).raw("raw_orders"), 20)


# --- checks ----------------------------------------------------------------

def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the orders feed against a minimum of one."""
    return quality.check_row_count(Retail(spark, folder).raw("raw_orders"), min_rows=1)


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts and shares per column of the customers feed, limit 1 percent."""
    return quality.check_nulls(Retail(spark, folder).raw("raw_customers"), max_null_pct=1.0)


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows on order_id in the orders feed."""
    return quality.check_duplicates(Retail(spark, folder).raw("raw_orders"), ["order_id"])


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The check suite on the orders feed: key order_id, at least 1 row, 50 percent NULLs."""
    return quality.quality_suite(Retail(spark, folder).raw("raw_orders"), "raw_orders",
                                 key_columns=["order_id"], min_rows=1, max_null_pct=50.0)


# --- sales analytics ---------------------------------------------------------

def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product category."""
    r = Retail(spark, folder)
    return sales.revenue_by_category(r.orders, r.products)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and revenue per customer country."""
    r = Retail(spark, folder)
    return sales.revenue_by_country(r.orders, r.customers)


def revenue_by_segment_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and average order value per segment and channel."""
    r = Retail(spark, folder)
    return sales.revenue_by_segment_channel(r.orders, r.customers)


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue products of each region."""
    return sales.top_products_per_region(Retail(spark, folder).orders, 3)


def revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders and revenue per region."""
    r = Retail(spark, folder)
    return sales.revenue_by_region_month(r.orders, r.regions)


def revenue_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of total revenue."""
    return sales.revenue_share_by_region(Retail(spark, folder).orders)


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders, revenue and share per status."""
    return sales.order_status_summary(Retail(spark, folder).orders)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders returned per product category."""
    r = Retail(spark, folder)
    return sales.return_rate_by_category(r.orders, r.products)


def rolling_7_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing seven-day revenue, every calendar day."""
    return sales.rolling_7_day_revenue(Retail(spark, folder).orders)


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, daily revenue and its running total."""
    return sales.daily_revenue_running_total(Retail(spark, folder).orders)


def product_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and month, revenue against the previous month."""
    return sales.product_month_over_month(Retail(spark, folder).orders)


def revenue_rollup_region_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by region and country, by region, and in total."""
    r = Retail(spark, folder)
    return sales.revenue_rollup_region_country(r.orders, r.customers)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that no order refers to."""
    r = Retail(spark, folder)
    return sales.customers_without_orders(r.customers, r.orders)


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Products that no order refers to."""
    r = Retail(spark, folder)
    return sales.products_never_sold(r.products, r.orders)


# --- customer analytics ------------------------------------------------------

def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest revenue."""
    r = Retail(spark, folder)
    return customers.top_customers(r.orders, r.customers, 100)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of 2026-01-01."""
    return customers.customer_rfm(Retail(spark, folder).orders, "2026-01-01")


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order day, active days and orders per customer."""
    return customers.customer_first_last_order(Retail(spark, folder).orders)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of monthly first-order cohorts."""
    return customers.monthly_cohort_retention(Retail(spark, folder).orders)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buying customers with more than one order."""
    return customers.repeat_purchase_rate(Retail(spark, folder).orders)


def new_vs_returning_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning customers and their orders per day."""
    return customers.new_vs_returning_by_day(Retail(spark, folder).orders)


# --- history -----------------------------------------------------------------

def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customer versions."""
    return history.customer_scd2_history(Retail(spark, folder).raw("raw_customers"))


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute-level changes between consecutive customer versions."""
    versions = history.customer_scd2_history(Retail(spark, folder).raw("raw_customers"))
    return history.customer_change_log(versions)


def order_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its versions across both deliveries."""
    r = Retail(spark, folder)
    return history.order_version_timeline(r.raw("raw_orders"), r.raw("raw_order_updates"))


# --- profiles and audits -----------------------------------------------------

# Business key of each raw feed.
RAW_KEYS = {"raw_customers": "customer_id", "raw_products": "product_id", "raw_regions": "region_id",
            "raw_orders": "order_id", "raw_order_updates": "order_id"}


def null_profile_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank, padded and distinct counts of every column of every raw feed."""
    r = Retail(spark, folder)
    parts = [profiling.null_profile(r.raw(t), t) for t in RAW_TABLES]
    return _union(parts)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and keys per raw feed."""
    r = Retail(spark, folder)
    return _union([profiling.duplicate_key_report(r.raw(t), t, RAW_KEYS[t]) for t in RAW_TABLES])


def feed_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The orders feed's columns against its declared schema."""
    return profiling.schema_differences(Retail(spark, folder).raw("raw_orders"), ORDERS_FEED_SCHEMA)


def orphan_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and unmatched foreign keys of the silver orders."""
    r = Retail(spark, folder)
    return profiling.orphan_key_counts(r.orders, [("customer_id", r.customers, "customer_id"),
                                                  ("product_id", r.products, "product_id"),
                                                  ("region_id", r.regions, "region_id")])


def stale_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the later delivery older than what the first already holds."""
    r = Retail(spark, folder)
    return profiling.stale_update_report(r.raw("raw_orders"), r.raw("raw_order_updates"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Region, customer and daily reports against the silver orders' revenue."""
    r = Retail(spark, folder)
    e = r.enriched
    return profiling.revenue_reconciliation(r.orders, metrics.revenue_by_region(e),
                                            metrics.customer_lifetime_value(e),
                                            metrics.orders_by_date(e))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that arrived at least a day after rows with later update times."""
    return profiling.late_arrival_report(Retail(spark, folder).raw("raw_orders"), 24.0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- layer jobs ----------------------------------------------------------------
# These write real tables, under a new run folder inside the shared folder
# named by spark.checkpoint.dir, and return what they report.

def _layout(spark: SparkSession, folder: str, label: str) -> Layout:
    return Layout.under(run_folder(spark, label), folder)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four feeds as bronze tables; rows written per feed."""
    return jobs.bronze_ingest(spark, _layout(spark, folder, "bronze_ingest"))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then write the five silver tables; rows per table."""
    layout = _layout(spark, folder, "silver_build")
    jobs.bronze_ingest(spark, layout).collect()
    return jobs.silver_build(spark, layout)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and refine, then write the five gold tables; rows per table."""
    layout = _layout(spark, folder, "gold_build")
    jobs.bronze_ingest(spark, layout).collect()
    jobs.silver_build(spark, layout).collect()
    return jobs.gold_build(spark, layout)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and refine, then check silver customers and enriched orders."""
    layout = _layout(spark, folder, "quality_report")
    jobs.bronze_ingest(spark, layout).collect()
    jobs.silver_build(spark, layout).collect()
    return jobs.quality_report(spark, layout)


def quality_report_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer, then check each gold table on its natural key."""
    layout = _layout(spark, folder, "quality_report_gold")
    jobs.bronze_ingest(spark, layout).collect()
    jobs.silver_build(spark, layout).collect()
    jobs.gold_build(spark, layout).collect()
    return jobs.quality_report_gold(spark, layout)


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every job from raw feeds to gold; the gold revenue by region read back."""
    return jobs.full_refresh_run(spark, _layout(spark, folder, "full_refresh_run"))


def bronze_append_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Append the later order delivery, with lineage, to the bronze orders table."""
    layout = _layout(spark, folder, "bronze_append_delivery")
    path = write_table(feeds.add_lineage(feeds.scan_feed(spark, folder, "raw_orders*.parquet")),
                       layout.bronze("orders"))
    delivery = feeds.add_lineage(feeds.scan_feed(spark, folder, "raw_order_updates*.parquet"))
    upserts.append_delivery(spark, path, delivery)
    return tables.read_table(spark, path)


# Key buckets of the stored silver orders table that the daily sales refresh merges into.
ORDER_BUCKETS = 16


def silver_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later order delivery into a stored silver orders table, bucketed by ranges of order_id."""
    r = Retail(spark, folder)
    orders = r.raw("raw_orders")
    path = _layout(spark, folder, "silver_orders_upsert").silver("orders")
    table = CurrentTable(spark, path, orders.schema, ["order_id"])
    table.merge(orders, 0)
    table.merge(r.raw("raw_order_updates"), 1)
    return table.read()


def gold_refresh_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later delivery, then refresh the stored daily sales table for the touched days."""
    r = Retail(spark, folder)
    layout = _layout(spark, folder, "gold_refresh_after_upsert")
    silver, gold = layout.silver("orders"), layout.gold("orders_by_date")
    delivery = r.raw("raw_order_updates")
    upserts.write_bucketed(r.order_rows, silver, ["order_id"], ORDER_BUCKETS)
    write_table(metrics.orders_by_date(upserts.read_bucketed(spark, silver)), gold)
    shared_dir(spark)
    before = upserts.touched_rows(upserts.read_bucketed(spark, silver), delivery, ["order_id"]).checkpoint(eager=True)
    upserts.upsert_table(spark, silver, delivery, ["order_id"], buckets=ORDER_BUCKETS)
    after = upserts.read_bucketed(spark, silver)
    upserts.refresh_daily_table(spark, gold, before, upserts.touched_rows(after, delivery, ["order_id"]), after)
    return tables.read_table(spark, gold).orderBy(F.col("order_date").asc_nulls_first())


def incremental_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """After a full refresh, load the later order delivery into every layer; totals of the gold tables."""
    layout = _layout(spark, folder, "incremental_refresh_run")
    jobs.full_refresh_run(spark, layout)
    return deliveries.load_order_delivery(spark, layout, "raw_order_updates*.parquet")


def configured_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh under a deployment's own table names; every table written, with its rows."""
    root, entities = run_folder(spark, "configured_refresh_run"), ("customers", "orders", "products", "regions")
    reports = ("revenue_by_region", "top_products", "customer_lifetime_value", "order_counts", "orders_by_date")
    return jobs.configured_refresh_run(spark, {
        "input": folder, "feeds": {e: f"raw_{e}*.parquet" for e in entities},
        "bronze": {"folder": f"{root}/landing", "tables": {e: f"landing_{e}" for e in entities}},
        "silver": {"folder": f"{root}/core", "tables": {e: f"core_{e}" for e in (*entities, "orders_enriched")}},
        "gold": {"folder": f"{root}/mart", "tables": {e: f"mart_{e}" for e in reports}}})


def customer_retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Build bronze and silver, then erase customers inactive since before 2024; the silver customers."""
    layout = _layout(spark, folder, "customer_retention_purge")
    jobs.bronze_ingest(spark, layout).collect()
    jobs.silver_build(spark, layout).collect()
    return retention.purge_inactive_customers(spark, layout, dt.date(2024, 1, 1)).drop(*feeds.LINEAGE_COLUMNS)


# --- approximate aggregates and sampling -----------------------------------------

def approx_unique_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and estimated distinct customers per order day (HyperLogLog)."""
    return approx.approx_unique_customers_by_day(Retail(spark, folder).orders)


def approx_amount_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per region."""
    return approx.approx_amount_quantiles_by_region(Retail(spark, folder).orders, 10_000)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of the orders, from mergeable counters."""
    return approx.approx_top_products(Retail(spark, folder).orders, 0.01, 0.001)


def sample_orders_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """About one percent of the orders of each region, reproducible by seed."""
    return approx.sample_orders_by_region(Retail(spark, folder).orders, 0.01, 42)


# --- links, baskets and models ---------------------------------------------------

def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped by chains of shared e-mail addresses."""
    return graph.customer_identity_resolution(Retail(spark, folder).raw("raw_customers"))


def product_co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought by one customer on one day, in at least two baskets."""
    return baskets.product_co_purchase_pairs(Retail(spark, folder).orders, 2)


# --- further reports -------------------------------------------------------------

def revenue_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders and revenue per sales channel."""
    return sales.revenue_by_channel_month(Retail(spark, folder).orders)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive order versions, both deliveries."""
    r = Retail(spark, folder)
    return history.order_status_transitions(r.raw("raw_orders"), r.raw("raw_order_updates"))


def order_sessionization(spark: SparkSession, folder: str) -> DataFrame:
    """Customer shopping sessions separated by more than seven days without an order."""
    return customers.order_sessions(Retail(spark, folder).orders, 7)


def orders_as_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the customer and product attributes that were valid on the day it was placed."""
    r = Retail(spark, folder)
    return asof.orders_as_of_purchase(r.orders, r.raw("raw_customers"), r.raw("raw_products"))


def revenue_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the later order delivery changes the daily sales reported from the first one."""
    r = Retail(spark, folder)
    return restatement.revenue_restatement(r.orders, r.merged_orders)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer that they had not bought by 2025-10-02, learned from orders up to then."""
    return recommend.recommend_products(Retail(spark, folder).orders, dt.date(2025, 10, 3), 10)
