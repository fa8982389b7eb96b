"""Approximate aggregates with stated error bounds, and reproducible sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import sketches
from strata.operators.metrics import amount_of, day_of


def approx_unique_customers_by_day(orders: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Exact orders and estimated distinct customers per valid order day.

    Each day has one HyperLogLog sketch with at most 2 ** ``lg_buckets``
    buckets, merged across partitions, so memory per day is bounded however
    many orders it has. Small days are kept sparsely and so are near exact; at
    14 the relative standard error is under 1 percent. A day whose customers
    are all NULL has 0.
    """
    day = day_of(orders, "order_date")
    dated = orders.where(day.isNotNull()).select(day.alias("order_date"), "customer_id")
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_buckets))
    return dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(customers, F.lit(0)).cast("double").alias("estimated_customers"))


def approx_amount_quantiles_by_region(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile amount per region.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy``; each
    result is one of the region's amounts.
    """
    amount = amount_of(orders, "amount").cast("double")
    qs = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    agg = (orders.where(amount.isNotNull()).groupBy("region_id")
           .agg(F.count(F.lit(1)).alias("n"), qs.alias("q")))
    return agg.select("region_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values holding at least ``support`` of the non-NULL rows, with estimated counts.

    Each partition keeps a Misra-Gries summary of ceil(1/error) counters;
    summaries are merged by summing and reduced again (a mergeable summary),
    so estimates fall short by at most ``error`` x N. Every value with at
    least ``support`` x N rows is reported; none with under
    (``support`` - 2 x ``error``) x N is.
    """
    k = math.ceil(1.0 / error)
    values = df.select(column).where(F.col(column).isNotNull())
    partial = values.mapInPandas(sketches.misra_gries(column, k),
                                 f"{column} {values.schema[column].dataType.simpleString()}, count long")
    merged = partial.groupBy(column).agg(F.sum("count").alias("count"))
    top = merged.where(F.col(column).isNotNull()).orderBy(F.col("count").desc(), F.col(column)).limit(k + 1)
    bounded = top.unionByName(merged.where(F.col(column).isNull()))
    everything = Window.partitionBy()
    present = F.col(column).isNotNull()
    n = F.max(F.when(~present, F.col("count"))).over(everything)
    counters = F.count(F.when(present, F.lit(1))).over(everything)
    cut = F.when(counters > k, F.min(F.when(present, F.col("count"))).over(everything)).otherwise(0)
    summary = bounded.select(column, (F.col("count") - cut).alias("estimate"), n.alias("n"))
    threshold = (F.lit(support) - F.lit(1.0) / (k + 1)) * F.col("n")
    return summary.where(present & (F.col("estimate") > 0) & (F.col("estimate") >= threshold)).select(
        column, F.col("estimate").cast("bigint").alias("estimated_orders"))


def approx_top_products(orders: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products holding at least ``support`` of the orders with a product."""
    return heavy_hitters(orders, "product_id", support, error)


def sample_by_hash(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row is taken with probability ``fraction``, decided by a
    hash of its key and the seed, so the sample does not depend on partitioning and
    each stratum is sampled at the same rate."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2**31)).cast("double") / float(2**31)
    return df.where(u < F.lit(fraction))


def sample_orders_by_region(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the orders of each region, reproducible by seed."""
    return sample_by_hash(orders, "order_id", fraction, seed)
