"""Silver entities: cleaned text and one row per business key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.cleaning import clean_strings
from strata.operators.dedup import dedup_by_key

# Business key candidates per entity: its own id, else a generic ``id``.
ENTITY_KEYS = {
    "customers": ("customer_id", "id"),
    "products": ("product_id", "id"),
    "regions": ("region_id", "id"),
    "orders": ("order_id", "id"),
}


def refine_entity(df: DataFrame, key_candidates: tuple[str, ...], order_by: str = "updated_at",
                  tie_break: list[str] | None = None) -> DataFrame:
    """Clean every text column, then keep the latest row per business key.

    Cleaning comes first, so ' c1' and 'c1' are one key and blank keys join
    the NULL group. Without a key column the cleaned rows are all kept.
    """
    cleaned = clean_strings(df)
    key = next((k for k in key_candidates if k in cleaned.columns), None)
    if key is None:
        return cleaned
    return dedup_by_key(cleaned, [key], order_by, tie_break)


def silver_customers(bronze: DataFrame, order_by: str = "updated_at") -> DataFrame:
    """Customer dimension: one row per cleaned customer_id, its latest version."""
    return refine_entity(bronze, ENTITY_KEYS["customers"], order_by)


def silver_products(bronze: DataFrame, order_by: str = "updated_at") -> DataFrame:
    """Product dimension: one row per cleaned product_id, its latest version."""
    return refine_entity(bronze, ENTITY_KEYS["products"], order_by)


def silver_regions(bronze: DataFrame, order_by: str = "updated_at") -> DataFrame:
    """Region dimension: one row per region_id, its latest version."""
    return refine_entity(bronze, ENTITY_KEYS["regions"], order_by)


def silver_orders(bronze: DataFrame, order_by: str = "updated_at") -> DataFrame:
    """Order fact: one row per order_id, its latest version."""
    return refine_entity(bronze, ENTITY_KEYS["orders"], order_by)
