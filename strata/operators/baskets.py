"""Products bought together: pairs counted over customer-day baskets.

A basket is the set of distinct products one customer bought on one day.
Pairs are generated per basket, but a large basket is first cut into blocks
of at most ``block_size`` products; each task then pairs two blocks, so no
task holds more than two blocks whatever the basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.metrics import day_of

# The guest-checkout account: its orders come from unrelated buyers.
GUEST_ACCOUNT = "C0000000000"


def baskets(orders: DataFrame, exclude_customers: tuple[str, ...] = (GUEST_ACCOUNT,)) -> DataFrame:
    """Distinct (customer_id, order_date, product_id) of orders with all three known."""
    day = day_of(orders, "order_date")
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & day.isNotNull())
    if exclude_customers:
        rows = rows.where(~F.col("customer_id").isin(*exclude_customers))
    return rows.select("customer_id", day.alias("order_date"), "product_id").distinct()


def co_purchase_pairs(items: DataFrame, min_baskets: int = 2, block_size: int = 512) -> DataFrame:
    """Pairs (product_a < product_b) in at least ``min_baskets`` baskets, with baskets and customers."""
    basket = ["customer_id", "order_date"]
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("__n"))
    sized = items.join(sizes, basket)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(block_size))).cast("int")
    tagged = sized.select(*basket, "product_id", blocks.alias("__nb"),
                          F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("__b"))

    def side(prefix: str) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.col("__nb") - 1)).alias("__j")
        spread = tagged.select(*basket, "product_id", "__b", other)
        return spread.select(*[F.col(c).alias(f"{prefix}{c}") for c in basket],
                             F.col("product_id").alias(f"{prefix}product"),
                             F.col("__b").alias(f"{prefix}block"),
                             F.least("__b", "__j").alias(f"{prefix}lo"),
                             F.greatest("__b", "__j").alias(f"{prefix}hi"))

    left, right = side("l_"), side("r_")
    cond = ((F.col("l_customer_id") == F.col("r_customer_id")) & (F.col("l_order_date") == F.col("r_order_date"))
            & (F.col("l_lo") == F.col("r_lo")) & (F.col("l_hi") == F.col("r_hi")))
    joined = left.join(right, cond).where(
        (F.col("l_product") < F.col("r_product"))
        & (F.least("l_block", "r_block") == F.col("l_lo"))
        & (F.greatest("l_block", "r_block") == F.col("l_hi")))
    pairs = joined.groupBy(F.col("l_product").alias("product_a"), F.col("r_product").alias("product_b")).agg(
        F.count(F.lit(1)).alias("baskets"), F.count_distinct("l_customer_id").alias("customers"))
    return pairs.where(F.col("baskets") >= min_baskets)


def product_co_purchase_pairs(orders: DataFrame, min_baskets: int = 2, block_size: int = 512) -> DataFrame:
    """Product pairs bought by one customer on one day, over all such baskets."""
    return co_purchase_pairs(baskets(orders), min_baskets, block_size)
