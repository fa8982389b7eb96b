"""Sales analytics over silver orders and their dimensions.

Orders are aggregated before they meet a dimension wherever the grouping
allows it, so a join sees one row per group instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold_lower, fold_upper
from strata.operators.metrics import amount_of, day_of


def _amount(orders: DataFrame) -> Column:
    return amount_of(orders, "amount")


def _day(orders: DataFrame) -> Column:
    return day_of(orders, "order_date")


def _status(orders: DataFrame) -> Column:
    return fold_lower(F.col("status"))


def _attribute(dim: DataFrame, key: str, column: Column, name: str) -> DataFrame:
    return dim.where(F.col(key).isNotNull()).select(F.col(key).alias(f"__{key}"), column.alias(name))


def _with_attribute(orders: DataFrame, dim: DataFrame, key: str, column: Column, name: str) -> DataFrame:
    side = _attribute(dim, key, column, name)
    return orders.join(side, orders[key] == side[f"__{key}"], "left").drop(f"__{key}")


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per lower-case product category (NULL: no category)."""
    j = _with_attribute(orders, products, "product_id", fold_lower(F.col("category")), "category")
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("order_count"),
                                     F.sum(F.col("quantity").cast("bigint")).alias("units"),
                                     F.sum(_amount(j)).alias("revenue"))


def revenue_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, distinct buyers and revenue per upper-case customer country."""
    j = _with_attribute(orders, customers, "customer_id", fold_upper(F.col("country")), "country")
    return j.groupBy("country").agg(F.count(F.lit(1)).alias("order_count"),
                                    F.count_distinct("customer_id").alias("customers"),
                                    F.sum(_amount(j)).alias("revenue"))


def revenue_by_segment_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per customer segment and channel."""
    j = _with_attribute(orders, customers, "customer_id", fold_lower(F.col("segment")), "segment")
    amount = _amount(j)
    agg = j.groupBy("segment", "channel").agg(F.count(F.lit(1)).alias("order_count"),
                                             F.sum(amount).alias("revenue"),
                                             F.count(amount).alias("__priced"))
    return agg.select("segment", "channel", "order_count", "revenue",
                      F.when(F.col("__priced") > 0,
                             F.col("revenue").cast("double") / F.col("__priced")).alias("avg_order_value"))


def top_products_per_region(orders: DataFrame, per_region: int = 3) -> DataFrame:
    """The highest-revenue products of each region, ranked 1..n (ties: product_id).

    Spark applies the rank limit on each map partition before the shuffle,
    so a region never carries more than ``per_region`` rows per partition.
    """
    pairs = (orders.where(F.col("product_id").isNotNull())
             .groupBy("region_id", "product_id").agg(F.sum(_amount(orders)).alias("revenue"))
             .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("region_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_region)
    return ranked.select("region_id", "rank", "product_id", "revenue")


def revenue_by_region_month(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and revenue per region and calendar month, with the region name."""
    monthly = orders.groupBy("region_id", F.trunc(_day(orders), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(_amount(orders)).alias("revenue"))
    names = _attribute(regions, "region_id", F.col("region_name"), "region_name")
    j = monthly.join(names, monthly["region_id"] == names["__region_id"], "left")
    return j.select("region_id", "month", "region_name", "order_count", "revenue")


def revenue_share_by_region(orders: DataFrame) -> DataFrame:
    """Revenue per region and its share of the total in percent.

    The total is a window over the per-region result, whose size is the
    number of regions, not the number of orders.
    """
    per_region = orders.groupBy("region_id").agg(F.sum(_amount(orders)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue").cast("double") * 100.0 / total.cast("double"))
    return per_region.select("region_id", "revenue", share.alias("share_pct"))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of all orders per lower-case status."""
    per_status = orders.groupBy(_status(orders).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_amount(orders)).alias("revenue"))
    total = F.sum("orders").over(Window.partitionBy())
    return per_status.select("status", "orders", "revenue",
                             (F.col("orders") * 100.0 / total).alias("share_pct"))


def return_rate_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, returned orders and return rate per lower-case product category."""
    j = _with_attribute(orders, products, "product_id", fold_lower(F.col("category")), "category")
    agg = j.groupBy("category").agg(F.count(F.lit(1)).alias("orders"),
                                    F.count_if(_status(j) == "returned").alias("returned_orders"))
    return agg.withColumn("return_rate", F.col("returned_orders") / F.col("orders"))


def rolling_7_day_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per calendar day and over the trailing seven days, gaps filled.

    Each day's totals are spread to the six following days and summed per
    target day, so no window has to see the whole calendar in one task.
    """
    valid = orders.select(_day(orders).alias("order_date"), _amount(orders).alias("amount"))
    daily = (valid.where(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("day_revenue"),
                  F.count(F.lit(1)).alias("orders")))
    calendar = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date"))
    spread = (daily.select("order_date", "day_revenue", "orders",
                           F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__k"))
              .select(F.date_add("order_date", F.col("__k")).alias("d"), "day_revenue", "orders"))
    trailing = spread.groupBy("d").agg(F.sum("day_revenue").alias("revenue_7d"),
                                       F.sum("orders").alias("orders_7d"))
    out = (calendar.join(daily, "order_date", "left")
           .join(trailing, calendar["order_date"] == trailing["d"], "left"))
    return out.select(
        "order_date",
        F.coalesce("day_revenue", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("day_revenue"),
        F.coalesce("revenue_7d", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue_7d"),
        F.coalesce("orders_7d", F.lit(0).cast("bigint")).alias("orders_7d"))


def daily_revenue_running_total(orders: DataFrame) -> DataFrame:
    """Per region, each order day's revenue and the running total up to it."""
    daily = (orders.select("region_id", _day(orders).alias("order_date"), _amount(orders).alias("amount"))
             .where(F.col("order_date").isNotNull())
             .groupBy("region_id", "order_date")
             .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("day_revenue")))
    w = Window.partitionBy("region_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("region_id", "order_date", "day_revenue",
                        F.sum("day_revenue").over(w).cast("decimal(38,2)").alias("running_revenue"))


def product_month_over_month(orders: DataFrame) -> DataFrame:
    """Per product and month: revenue, the previous calendar month's, and growth in percent.

    The previous month is found by an equi-join on (product, month + 1), so
    each product's history is spread over tasks by month.
    """
    day = _day(orders)
    monthly = (orders.where(F.col("product_id").isNotNull() & day.isNotNull())
               .groupBy("product_id", F.trunc(day, "month").alias("month"))
               .agg(F.sum(_amount(orders)).alias("revenue")))
    prev = monthly.select(F.col("product_id").alias("__pid"),
                          F.add_months("month", 1).alias("__next"),
                          F.col("revenue").alias("prev_revenue"))
    j = monthly.join(prev, (monthly["product_id"] == prev["__pid"]) & (monthly["month"] == prev["__next"]),
                     "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") * 100.0
                    / F.col("prev_revenue").cast("double"))
    return j.select("product_id", "month", "revenue", "prev_revenue", growth.alias("growth_pct"))


def revenue_rollup_region_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by (region, country), by region, and in total, in one table.

    ``level`` tells the grouping apart from a NULL that is a group value.
    """
    j = _with_attribute(orders, customers, "customer_id", fold_upper(F.col("country")), "country")
    rolled = j.rollup("region_id", "country").agg(F.count(F.lit(1)).alias("orders"),
                                                   F.sum(_amount(j)).alias("revenue"),
                                                   F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, "region_country").when(F.col("__gid") == 1, "region")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "region_id", "country", "orders", "revenue")


def never_referenced(dim: DataFrame, facts: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Dimension rows with a non-NULL key that no fact row refers to.

    The fact keys are made distinct first, so a hot key reaches the anti
    join as one row.
    """
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    return dim.where(F.col(key).isNotNull()).join(used, key, "left_anti").select(*columns)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers that no order refers to."""
    return never_referenced(customers, orders, "customer_id", ["customer_id", "name", "created_at"])


def products_never_sold(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products that no order refers to."""
    return never_referenced(products, orders, "product_id",
                            ["product_id", "name", "category", "list_price"])



def revenue_by_channel_month(orders: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel and calendar month (NULL month: no valid day)."""
    return orders.groupBy("channel", F.trunc(_day(orders), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(_amount(orders)).alias("revenue"))
