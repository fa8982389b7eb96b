"""Gold reporting metrics over the enriched orders.

The operators adapt to the columns present: the measure is the first
amount-like column (text amounts are read as DECIMAL(18,2), so sums are exact
DECIMAL(28,2) and independent of partitioning), and the day key is the first
date-like column. Each metric reads at most three columns, which column
pruning carries down to the Parquet scan, and aggregates partially before
its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import amount_value, infer_amount_column, infer_date_column, parse_day, qcol


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def amount_of(df: DataFrame, amount_column: str | None = None) -> Column | None:
    """The measure expression of ``df``, or None when it has no amount-like column."""
    name = infer_amount_column(df, amount_column)
    if name is None:
        return None
    return amount_value(qcol(name), _types(df)[name])


def day_of(df: DataFrame, date_column: str | None = None) -> Column | None:
    """The day expression of ``df``, or None when it has no date-like column."""
    name = infer_date_column(df, date_column)
    if name is None:
        return None
    return parse_day(qcol(name), _types(df)[name])


def infer_metric_columns(df: DataFrame, amount_column: str | None = None,
                         date_column: str | None = None) -> DataFrame:
    """One row naming the amount and date columns the metrics would use."""
    row = [(infer_amount_column(df, amount_column), infer_date_column(df, date_column))]
    return df.sparkSession.createDataFrame(row, "amount_column string, date_column string")


def revenue_by_region(df: DataFrame, amount_column: str | None = None) -> DataFrame:
    """Revenue per region: ``region_id`` if present, else ``region_name``.

    Without a measure the result is ``region, order_count``; without a region
    column it is empty.
    """
    region = "region_id" if "region_id" in df.columns else (
        "region_name" if "region_name" in df.columns else None)
    if region is None:
        return df.sparkSession.createDataFrame([], "region string, revenue decimal(28,2)")
    grouped = df.groupBy(qcol(region).alias("region"))
    measure = amount_of(df, amount_column)
    if measure is None:
        return grouped.agg(F.count(F.lit(1)).alias("order_count"))
    return grouped.agg(F.sum(measure).alias("revenue"))


def top_products(df: DataFrame, top_n: int = 20, amount_column: str | None = None) -> DataFrame:
    """The ``top_n`` products by revenue (by order count without a measure).

    NULL product is a group; ties are broken by product_id ascending, NULL
    last, so the set at the cut is fixed. Spark plans this as a partial
    aggregate, one shuffle, and a bounded top-k (no global sort).
    """
    if "product_id" not in df.columns:
        return df.sparkSession.createDataFrame([], "product_id string, revenue decimal(28,2)")
    measure = amount_of(df, amount_column)
    value = F.count(F.lit(1)) if measure is None else F.sum(measure)
    per_product = df.groupBy("product_id").agg(value.alias("revenue"))
    return (per_product
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
            .limit(top_n))


def customer_lifetime_value(df: DataFrame, amount_column: str | None = None) -> DataFrame:
    """Orders and revenue to date per customer_id (NULL and unmatched ids kept)."""
    if "customer_id" not in df.columns:
        return df.sparkSession.createDataFrame(
            [], "customer_id string, order_count bigint, total_revenue decimal(28,2)")
    measure = amount_of(df, amount_column)
    total = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"),
                                         total.alias("total_revenue"))


def order_counts(df: DataFrame) -> DataFrame:
    """One row: orders, and exact distinct non-NULL customers when known."""
    if "customer_id" in df.columns:
        return df.agg(F.count(F.lit(1)).alias("total_orders"),
                      F.count_distinct("customer_id").alias("unique_customers"))
    return df.agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_date(df: DataFrame, date_column: str | None = None,
                   amount_column: str | None = None) -> DataFrame:
    """Orders and revenue per day, ascending with the NULL day first.

    Days are strict ``YYYY-MM-DD`` text (NULL otherwise); days without
    orders are absent. Without a date column the result is one row,
    ``total_orders``.
    """
    day = day_of(df, date_column)
    if day is None:
        return df.agg(F.count(F.lit(1)).alias("total_orders"))
    measure = amount_of(df, amount_column)
    aggs = [F.count(F.lit(1)).alias("order_count")]
    if measure is not None:
        aggs.append(F.sum(measure).alias("revenue"))
    return df.groupBy(day.alias("order_date")).agg(*aggs).orderBy(F.col("order_date").asc_nulls_first())
