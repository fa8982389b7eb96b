"""How a later state of the orders changes sales that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.metrics import amount_of, day_of


def _daily_facts(orders: DataFrame, name: str) -> DataFrame:
    return orders.select("order_id", F.struct(day_of(orders, "order_date").alias("day"), F.coalesce(
        amount_of(orders, "amount"), F.lit(0)).cast("decimal(18,2)").alias("amount")).alias(name))


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per order day in both states, and what new orders and corrections changed.

    Both tables have one row per order_id. On every day, revenue_after is
    revenue_before plus new_revenue, of orders that ``before`` lacks, plus
    corrected_revenue, which covers all other changes: amounts, days, and
    orders that went away. Orders without a valid day share the NULL day, and
    an amount that is no number counts as 0.
    """
    both = _daily_facts(before, "b").join(_daily_facts(after, "a"), "order_id", "full_outer")
    zero, one = F.lit(0).cast("decimal(18,2)"), F.lit(1)

    def entry(state, orders_before, orders_after, revenue_before, revenue_after, new):
        return F.when(F.col(state).isNotNull(), F.struct(
            F.col(state)["day"].alias("day"), orders_before.alias("n_before"), orders_after.alias("n_after"),
            revenue_before.alias("before"), revenue_after.alias("after"), new.alias("new")))

    amount = F.col("a")["amount"]
    entries = F.array(entry("b", one, F.lit(0), F.col("b")["amount"], zero, zero),
                      entry("a", F.lit(0), one, zero, amount, F.when(F.col("b").isNull(), amount).otherwise(zero)))
    totals = both.select(F.inline(F.array_compact(entries))).groupBy("day").agg(
        F.sum("n_before").alias("orders_before"), F.sum("n_after").alias("orders_after"),
        *[F.sum(x).alias(x) for x in ("before", "after", "new")])
    return totals.select(
        F.col("day").alias("order_date"), "orders_before", "orders_after", F.col("before").alias("revenue_before"),
        F.col("after").alias("revenue_after"), F.col("new").alias("new_revenue"),
        (F.col("after") - F.col("before") - F.col("new")).cast("decimal(28,2)").alias("corrected_revenue"))
