"""Product recommendations: what customers buy next, backed by what most of them buy.

From the order histories of all customers the model learns how often one
product follows another, and how many customers buy each product. A product is
scored by the share of customers who went on to it from what this customer
bought last, less what chance explains, plus its share of all purchases.

No customer is compared with the whole catalogue. Products are ranked once per
preceding product and once overall. A customer who has bought b products finds
n new ones among the first n + b of each ranking, so only these are looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.baskets import GUEST_ACCOUNT
from strata.operators.metrics import day_of
from strata.session import shared_dir

CANDIDATES_PER_TASK = 500_000
EVERYONE = ""  # the ranking that does not depend on the last purchase; cleaned product ids are never empty


def purchases(orders: DataFrame, before: dt.date, exclude_customers: tuple[str, ...] = (GUEST_ACCOUNT,)) -> DataFrame:
    """(customer_id, product_id, day, order_id) of orders placed before a day, where all of it is known."""
    rows = orders.select("customer_id", "product_id", day_of(orders, "order_date").alias("day"), "order_id")
    return rows.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("day") < F.lit(before))
                      & ~F.col("customer_id").isin(*exclude_customers))


def _rankings(bought: DataFrame, days: DataFrame, longest: int, chance: int) -> DataFrame:
    """(after, place, product_id, score): the ``longest`` best products after each product, and for everyone."""
    share = bought.groupBy("product_id").count().select("product_id", (F.col("count") / F.lit(bought.count())).alias("share"))
    by_day = Window.partitionBy("customer_id").orderBy("day")  # a customer has at most one row a day here
    steps = (days.select(F.lag("last").over(by_day).alias("after"), F.col("first").alias("product_id"))
             .where("after is not null").groupBy("after", "product_id").count())
    left = steps.groupBy("after").agg(F.sum("count").alias("all"))
    follows = (steps.where(F.col("count") > chance).join(left, "after").join(share, "product_id")
               .select("after", "product_id", ((F.col("count") - chance) / F.col("all") + F.col("share")).alias("score")))
    scored = follows.unionByName(share.select(F.lit(EVERYONE).alias("after"), "product_id", F.col("share").alias("score")))
    place = F.row_number().over(Window.partitionBy("after").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("place", place).where(F.col("place") <= longest)


def recommend_products(orders: DataFrame, before: dt.date, n: int = 10, chance: int = 3) -> DataFrame:
    """(customer_id, rank, product_id): the ``n`` best products that each customer has not bought yet.

    Learned from the orders placed before the day ``before`` only. A customer
    gets fewer than ``n`` only if fewer products are left. Up to ``chance``
    customers going from one product to another count as coincidence. Ties go
    to the smaller product_id.
    """
    shared_dir(orders.sparkSession)
    rows = purchases(orders, before).checkpoint()
    bought = rows.select("customer_id", "product_id").distinct()
    days = rows.groupBy("customer_id", "day").agg(
        F.min_by("product_id", "order_id").alias("first"), F.max_by("product_id", "order_id").alias("last"))
    customers = bought.groupBy("customer_id").agg(F.count("*").cast("int").alias("b")).join(
        days.groupBy("customer_id").agg(F.max_by("last", "day").alias("last")), "customer_id").checkpoint()
    most, looked_up = customers.agg(F.max("b"), F.sum(2 * (F.col("b") + n))).first()
    most, tasks = most or 0, max(orders.sparkSession.sparkContext.defaultParallelism, (looked_up or 0) // CANDIDATES_PER_TASK)

    wanted = customers.select("customer_id", F.explode(F.array(F.lit(EVERYONE), "last")).alias("after"), "b").select(
        "customer_id", "after", F.explode(F.sequence(F.lit(1), F.col("b") + n)).alias("place"))
    found = wanted.join(_rankings(bought, days, most + n, chance), ["after", "place"]).select("customer_id", "product_id", "score")
    held = bought.select("customer_id", "product_id", F.lit(None).cast("double").alias("score"))
    # A few bytes of shuffled candidates take much memory once grouped, so their number decides how many tasks there are.
    new = (found.unionByName(held).repartition(tasks, "customer_id", "product_id").groupBy("customer_id", "product_id")
           .agg(F.max("score").alias("score"), F.max(F.col("score").isNull()).alias("held")).where(~F.col("held")).drop("held"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", "product_id")
