"""As-of joins, restated revenue and recommendations on small made-up histories and held-out purchases."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import recommend
from strata.operators.asof import join_as_of, utc_day
from strata.operators.recommend import purchases, recommend_products
from strata.operators.restatement import revenue_restatement
from strata.plans.retail import Retail


def test_as_of_join_equals_a_lookup_with_a_hot_key(spark):
    """One key holds most facts and very many versions."""
    chance, start = np.random.default_rng(8), dt.datetime(2024, 1, 1)
    versions = [("hot" if chance.random() < 0.7 else f"k{chance.integers(5)}", start + dt.timedelta(hours=int(chance.integers(0, 24 * 60))),
                 None if chance.random() < 0.2 else int(chance.integers(100))) for _ in range(900)]
    facts = [(i, ["hot", "hot", "k1", "k9", None][i % 5], None if i % 17 == 0 else (start + dt.timedelta(days=int(chance.integers(-2, 65)))).date())
             for i in range(2000)]
    found = join_as_of(spark.createDataFrame(facts, "id long, k string, d date"), F.col("d"),
                       spark.createDataFrame(versions, "k string, updated_at timestamp, v long"), "k", ["v"])
    by_key = defaultdict(list)
    for k, at, v in versions:
        by_key[k].append((at, v is not None, v))

    def valid(key, day):
        known = [x for x in by_key.get(key, ()) if day and x[0].date() <= day]
        return max(known)[2] if known else None

    assert sorted(map(tuple, found.collect())) == [(i, k, d, valid(k, d)) for i, k, d in facts]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_days_are_utc_days_in_every_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [-1, 0, 86_400_000_000 * 19_000 - 1, 86_400_000_000 * 19_000]
        rows = spark.createDataFrame([(m,) for m in micros], "m long").select(F.unix_date(utc_day(F.timestamp_micros("m")))).collect()
        assert [r[0] for r in rows] == [-1, 0, 18_999, 19_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_restated_revenue_adds_up_for_new_moved_corrected_and_missing_orders(spark):
    schema = "order_id long, order_date string, amount string"
    before = spark.createDataFrame([(1, "2024-01-01", "10.00"), (2, "2024-01-01", "5.00"), (3, "unknown", "n/a"), (4, "2024-01-02", "7")], schema)
    after = spark.createDataFrame([(1, "2024-01-02", "10.00"), (2, "2024-01-01", "6.50"), (3, None, "1"), (5, "2024-01-03", "2.00")], schema)
    rows = {str(r[0]): tuple(r)[1:] for r in revenue_restatement(before, after).collect()}

    def money(*amounts):
        return tuple(map(Decimal, amounts))

    assert rows == {"2024-01-01": (2, 1, *money("15", "6.5", "0", "-8.5")), "2024-01-02": (1, 1, *money("7", "10", "0", "3")),
                    "2024-01-03": (0, 1, *money("0", "2", "2", "0")), "None": (1, 1, *money("0", "1", "0", "1"))}


def popular(history, n=10):
    """Each customer's ``n`` most bought products that they lack."""
    top = [p for p, _ in Counter(p for _, p in history).most_common()]
    bought = defaultdict(set)
    for customer, product in history:
        bought[customer].add(product)
    return {c: [p for p in top if p not in has][:n] for c, has in bought.items()}, bought, len(top)


def test_recommendations_find_held_out_purchases_as_often_as_popularity(spark, sf001):
    orders, cut = Retail(spark, sf001).orders, dt.date(2025, 10, 3)
    history = {(r[0], r[1]) for r in purchases(orders, cut).collect()}
    future = {(r[0], r[1]) for r in purchases(orders, cut + dt.timedelta(days=90)).where(F.col("day") >= F.lit(cut)).collect()}
    rows = recommend_products(orders, cut).collect()
    baseline, bought, catalogue = popular(sorted(history))
    places = defaultdict(list)
    for r in rows:
        places[r["customer_id"]].append(r["rank"])
    assert {c: sorted(p) for c, p in places.items()} == {c: list(range(1, 1 + min(10, catalogue - len(b)))) for c, b in bought.items()}
    found = {(r["customer_id"], r["product_id"]) for r in rows}
    assert len(found) == len(rows) and not found & history and {p for _, p in found} <= {p for _, p in history}
    assert len(found & future) >= 0.8 * sum((c, p) in future for c, products in baseline.items() for p in products)
    later = orders.where(F.col("order_date") >= "2025-10-03").withColumn("product_id", F.lit("P"))
    again = recommend_products(orders.where(F.col("order_date") < "2025-10-03").unionByName(later), cut)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_what_follows_the_last_purchase_comes_first(spark):
    """Made-up customers who buy B soon after A, while everyone buys the staples."""
    rows = []
    for c in range(200):
        items = ["s1", "A", "B"] if c < 60 else ["s1", "s2", f"x{c % 30}"]
        rows += [(f"c{c}", p, f"2024-01-{i + 1:02d}", 1000 * c + i) for i, p in enumerate(items)]
    rows += [("new", "A", "2024-02-01", 1), ("all", "A", "2024-02-01", 2)] + [("all", p, "2024-01-01", 3 + i) for i, p in enumerate(["B", "s1"])]
    orders = spark.createDataFrame(rows, "customer_id string, product_id string, order_date string, order_id long")
    best = {r["customer_id"]: r["product_id"] for r in recommend_products(orders, dt.date(2025, 1, 1), 1).collect()}
    assert best["new"] == "B" and best["all"] == "s2" and best["c0"] == "s2"


def test_recommendations_group_more_candidates_in_more_tasks(spark, monkeypatch):
    """Made-up customers with three purchases each, so that each looks up 2 * (3 + 1) candidates."""
    rows = [(f"c{c}", f"p{(c + i) % 9}", f"2024-01-0{i + 1}", 10 * c + i) for c in range(100) for i in range(3)]
    orders = spark.createDataFrame(rows, "customer_id string, product_id string, order_date string, order_id long")
    monkeypatch.setattr(recommend, "CANDIDATES_PER_TASK", 20)
    plan = recommend_products(orders, dt.date(2025, 1, 1), 1)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+, product_id#\d+, 40\), REPARTITION_BY_NUM", plan)
