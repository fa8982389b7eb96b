"""The retail data model: raw feed tables and the silver frames derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators import entities
from strata.operators.cleaning import clean_strings
from strata.operators.dedup import latest_copy_per_key, latest_per_key
from strata.operators.enrich import enrich_orders

# The raw feeds, one Parquet table each.
RAW_TABLES = ("raw_customers", "raw_products", "raw_regions", "raw_orders", "raw_order_updates")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (e.g. ``raw_orders``) from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Retail:
    """Raw tables of one folder and the lazily built silver frames over them.

    Nothing is computed here: each property is a logical plan that Spark
    optimises together with whatever consumes it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @cached_property
    def customers(self) -> DataFrame:
        return entities.silver_customers(self.raw("raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        return entities.silver_products(self.raw("raw_products"))

    @cached_property
    def regions(self) -> DataFrame:
        return entities.silver_regions(self.raw("raw_regions"))

    @cached_property
    def orders(self) -> DataFrame:
        """Silver orders for reports: a query reads and shuffles only the columns that it uses."""
        # The order system stamps every change, so rows of one order and update time are copies.
        return latest_copy_per_key(clean_strings(self.raw("raw_orders")), ["order_id"], "updated_at")

    @cached_property
    def order_rows(self) -> DataFrame:
        """The same orders for whoever needs whole rows: each is shuffled as one value."""
        return latest_per_key(clean_strings(self.raw("raw_orders")), ["order_id"], "updated_at")

    @cached_property
    def merged_orders(self) -> DataFrame:
        """Silver orders after merging the later delivery: latest version per order over both."""
        both = self.raw("raw_orders").unionByName(self.raw("raw_order_updates"))
        return latest_per_key(clean_strings(both), ["order_id"], "updated_at")

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_orders(self.orders, self.customers, self.products, self.regions)

    @cached_property
    def enriched_rows(self) -> DataFrame:
        return enrich_orders(self.order_rows, self.customers, self.products, self.regions)
