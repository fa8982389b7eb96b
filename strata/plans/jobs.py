"""The layer jobs: ingest, refine, report and check, each a full refresh.

Every job reads what the previous one wrote, overwrites its own tables, and
returns a lazy report over the tables it wrote. A rerun after a stop
replaces any partly written table; no job overwrites a table its own plan
reads (the writer refuses).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import entities, metrics, quality
from strata.operators.enrich import enrich_orders
from strata.plans.layout import GOLD_TABLES, Layout
from strata.sources import add_lineage, read_table, scan_feed, write_table

SILVER_ENTITIES = {
    "customers": entities.silver_customers,
    "products": entities.silver_products,
    "regions": entities.silver_regions,
    "orders": entities.silver_orders,
}


def _count_rows(spark: SparkSession, label_col: str, tables: list[tuple[str, str]], fmt: str) -> DataFrame:
    parts = [read_table(spark, path, fmt).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(label).alias(label_col), "rows") for label, path in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_ingest(spark: SparkSession, layout: Layout,
                  batch_time: dt.datetime | str | None = None) -> DataFrame:
    """Write every feed, unchanged and with lineage, as a bronze table.

    Returns (feed, rows) over the written tables. A feed whose pattern
    matches no file fails the job.
    """
    written = []
    for entity, pattern in layout.feeds.items():
        feed = add_lineage(scan_feed(spark, layout.input_dir, pattern), batch_time)
        written.append((entity, write_table(feed, layout.bronze(entity), fmt=layout.fmt)))
    return _count_rows(spark, "feed", written, layout.fmt)


def silver_build(spark: SparkSession, layout: Layout) -> DataFrame:
    """Clean and deduplicate the bronze tables and write the five silver tables.

    The star join reads the written silver entities, so each entity is
    cleaned and deduplicated once. Returns (table_name, rows).
    """
    written = []
    for entity, refine in SILVER_ENTITIES.items():
        bronze = read_table(spark, layout.bronze(entity), layout.fmt)
        written.append((layout.table_name("silver", entity),
                        write_table(refine(bronze), layout.silver(entity), fmt=layout.fmt)))
    stored = {e: read_table(spark, layout.silver(e), layout.fmt) for e in SILVER_ENTITIES}
    enriched = enrich_orders(stored["orders"], stored["customers"], stored["products"], stored["regions"])
    written.append((layout.table_name("silver", "orders_enriched"),
                    write_table(enriched, layout.silver("orders_enriched"), fmt=layout.fmt)))
    return _count_rows(spark, "table_name", written, layout.fmt)


def gold_tables(enriched: DataFrame, top_n: int = 20) -> dict[str, DataFrame]:
    """The five reporting tables over the enriched orders."""
    return {
        "revenue_by_region": metrics.revenue_by_region(enriched),
        "top_products": metrics.top_products(enriched, top_n),
        "customer_lifetime_value": metrics.customer_lifetime_value(enriched),
        "order_counts": metrics.order_counts(enriched),
        "orders_by_date": metrics.orders_by_date(enriched),
    }


def gold_build(spark: SparkSession, layout: Layout, top_n: int = 20) -> DataFrame:
    """Compute and write the five gold tables; returns (table_name, rows)."""
    enriched = read_table(spark, layout.silver("orders_enriched"), layout.fmt)
    written = []
    for name, table in gold_tables(enriched, top_n).items():
        written.append((layout.table_name("gold", name), write_table(table, layout.gold(name), fmt=layout.fmt)))
    return _count_rows(spark, "table_name", written, layout.fmt)


def quality_report(spark: SparkSession, layout: Layout, min_rows: int = 0,
                   max_null_pct: float = 100.0) -> DataFrame:
    """Check suites on silver customers (key customer_id) and enriched orders (key order_id)."""
    customers = read_table(spark, layout.silver("customers"), layout.fmt)
    enriched = read_table(spark, layout.silver("orders_enriched"), layout.fmt)
    suites = [quality.quality_suite(table, layout.table_name("silver", entity), [key], min_rows, max_null_pct=max_null_pct)
              for entity, key, table in (("customers", "customer_id", customers), ("orders_enriched", "order_id", enriched))]
    return suites[0].unionByName(suites[1])


# Natural key of each gold table; order counts is one row and has none.
GOLD_KEYS = {"revenue_by_region": ["region"], "top_products": ["product_id"],
             "customer_lifetime_value": ["customer_id"], "order_counts": None,
             "orders_by_date": ["order_date"]}


def quality_report_gold(spark: SparkSession, layout: Layout, min_rows: int = 1,
                        max_null_pct: float = 100.0) -> DataFrame:
    """Check suites on every gold table with its natural key."""
    parts = [quality.quality_suite(read_table(spark, layout.gold(name), layout.fmt), layout.table_name("gold", name),
                                   GOLD_KEYS[name], min_rows, max_null_pct=max_null_pct)
             for name in GOLD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh_run(spark: SparkSession, layout: Layout,
                     batch_time: dt.datetime | str | None = None) -> DataFrame:
    """Run ingest, refine, report and quality jobs in order; return gold revenue by region.

    Each report is evaluated before the next job starts, so the quality
    report sees the finished silver tables.
    """
    bronze_ingest(spark, layout, batch_time).collect()
    silver_build(spark, layout).collect()
    gold_build(spark, layout).collect()
    quality_report(spark, layout).collect()
    return read_table(spark, layout.gold("revenue_by_region"), layout.fmt)


def written_tables(spark: SparkSession, layout: Layout) -> DataFrame:
    """(layer, entity, table_name, rows) of every table of a full refresh, as read back from its place."""
    parts = [read_table(spark, layout.path(layer, entity), layout.fmt).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(entity).alias("entity"),
                     F.lit(layout.table_name(layer, entity)).alias("table_name"), "rows")
             for layer, entity in layout.entities()]
    return reduce(DataFrame.unionByName, parts)


def configured_refresh_run(spark: SparkSession, settings: dict,
                           batch_time: dt.datetime | str | None = None) -> DataFrame:
    """A full refresh with a deployment's own folders, file patterns and table names; lists the tables.

    See ``Layout.from_settings`` for the settings.
    """
    layout = Layout.from_settings(settings)
    full_refresh_run(spark, layout, batch_time)
    return written_tables(spark, layout)
