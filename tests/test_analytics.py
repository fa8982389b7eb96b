"""Queries without a SQL statement, checked against brute force, stated bounds or held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import approx, baskets, graph, profiling
from strata.plans.retail import Retail


def test_approx_unique_customers_within_five_percent(spark, sf001):
    r = Retail(spark, sf001)
    est = approx.approx_unique_customers_by_day(r.orders)
    day = F.try_to_date(F.trim("order_date"), "yyyy-MM-dd")
    truth = (r.orders.where(day.isNotNull()).groupBy(day.alias("order_date"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("exact")))
    j = est.join(truth, "order_date").collect()
    assert len(j) == est.count() == truth.count()
    for row in j:
        assert row[1] == row["orders"]
        if row["exact"] == 0:
            assert row["estimated_customers"] == 0
        else:
            assert abs(row["estimated_customers"] - row["exact"]) / row["exact"] <= 0.05


def test_approx_quantiles_within_rank_error(spark, sf001):
    r = Retail(spark, sf001)
    got = {row["region_id"]: row for row in approx.approx_amount_quantiles_by_region(r.orders).collect()}
    amounts = r.orders.select("region_id", F.trim("amount").try_cast("decimal(18,2)").cast("double").alias("a")) \
        .where("a IS NOT NULL").toPandas()
    for region, grp in amounts.groupby("region_id", dropna=False):
        key = None if pd.isna(region) else int(region)
        values = sorted(grp["a"])
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_meet_their_bounds(spark):
    # Made-up skewed column: a few hot values and a long tail.
    values = [f"hot{i}" for i in range(5) for _ in range(300 * (i + 1))]
    values += [f"warm{i}" for i in range(40) for _ in range(40)]
    values += [f"tail{i}" for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "product_id string").repartition(6)
    n = len(values)
    exact = Counter(values)
    got = {r["product_id"]: r["estimated_orders"] for r in approx.heavy_hitters(df, "product_id").collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_sample_is_reproducible_and_near_the_fraction(spark, sf001):
    orders = Retail(spark, sf001).orders
    a = approx.sample_orders_by_region(orders, 0.01, 7)
    b = approx.sample_orders_by_region(orders.repartition(5), 0.01, 7)
    assert sorted(r[0] for r in a.select("order_id").collect()) == sorted(r[0] for r in b.select("order_id").collect())
    sizes = {r[0]: r[1] for r in orders.groupBy("region_id").count().collect()}
    taken = {r[0]: r[1] for r in a.groupBy("region_id").count().collect()}
    for region, n in sizes.items():
        k = taken.get(region, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def _union_find(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in nodes}


def test_identity_resolution_matches_union_find(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    got = {r[0]: (r[1], r[2]) for r in graph.customer_identity_resolution(raw).collect()}
    pdf = raw.select("customer_id", "email").toPandas()
    ids, by_email = set(), defaultdict(set)
    for cid, email in pdf.itertuples(index=False):
        cid = None if cid is None else cid.strip(" ") or None
        if cid is None:
            continue
        ids.add(cid)
        e = None if email is None else email.strip(" ").lower() or None
        if e is not None:
            by_email[e].add(cid)
    pairs = [(min(g), x) for g in by_email.values() for x in g]
    root = _union_find(pairs, ids)
    size = Counter(root.values())
    assert got == {x: (root[x], size[root[x]]) for x in ids}


def test_components_follow_long_chains_and_hubs(spark):
    # Made-up graph: a 300-link chain, a hub with 200 spokes, and a lone pair.
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    hub = [("h0000", f"s{i:04d}") for i in range(200)]
    pairs = chain + hub + [("z1", "z2")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    got = {r[0]: r[1] for r in graph.connected_components(edges).collect()}
    nodes = {x for p in pairs for x in p}
    assert got == _union_find(pairs, nodes)


def _brute_pairs(items):
    per_basket = defaultdict(set)
    for c, d, p in items:
        per_basket[(c, d)].add(p)
    count, custs = Counter(), defaultdict(set)
    for (c, _d), prods in per_basket.items():
        ps = sorted(prods)
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                count[(ps[i], ps[j])] += 1
                custs[(ps[i], ps[j])].add(c)
    return {k: (v, len(custs[k])) for k, v in count.items() if v >= 2}


def test_co_purchase_pairs_split_large_baskets_exactly(spark):
    import datetime as dt
    day = dt.date(2024, 1, 1)
    # Made-up baskets: one large basket, repeated smaller ones, and repeats of one product.
    items = [("big", day, f"p{i:02d}") for i in range(23)]
    items += [(f"c{k}", day, f"p{(k + j) % 9:02d}") for k in range(12) for j in range(4)]
    items += [("c0", day, "p00")]
    df = spark.createDataFrame(items, "customer_id string, order_date date, product_id string").distinct()
    expected = _brute_pairs(set(items))
    for block in (512, 4, 1):
        got = {(r[0], r[1]): (r[2], r[3]) for r in baskets.co_purchase_pairs(df, 2, block).collect()}
        assert got == expected


@pytest.mark.parametrize("table", ["raw_customers", "raw_products", "raw_regions", "raw_orders",
                                   "raw_order_updates"])
def test_null_profile_matches_pandas(spark, table):
    from tests.conftest import odd_dir
    folder = odd_dir() or None
    if folder is None:
        pytest.skip("no odd-row tables")
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    got = {r["column_name"]: r for r in profiling.null_profile(raw, table).collect()}
    pdf = raw.toPandas()
    for col in pdf.columns:
        s = pdf[col]
        assert got[col]["rows"] == len(s)
        assert got[col]["null_count"] == int(s.isna().sum())
        assert got[col]["distinct_count"] == s.dropna().nunique()
        if s.dtype == object:
            vals = s.dropna()
            blank = vals.map(lambda v: v.strip(" ") == "")
            padded = vals.map(lambda v: v.strip(" ") != "" and (v.startswith(" ") or v.endswith(" ")))
            assert got[col]["blank_count"] == int(blank.sum())
            assert got[col]["padded_count"] == int(padded.sum())


def test_duplicate_key_report_matches_pandas(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    got = profiling.duplicate_key_report(raw, "raw_customers", "customer_id").first()
    pdf = raw.toPandas().astype(object).where(lambda d: d.notna(), None)
    rows = [tuple(r) for r in pdf.itertuples(index=False)]
    distinct_rows = set(rows)

    def norm(k):
        return None if k is None or k.strip(" ") == "" else k.strip(" ")
    keys = Counter(norm(r[0]) for r in rows)
    variants = Counter(norm(r[0]) for r in distinct_rows)
    assert got["rows"] == len(rows)
    assert got["exact_copies"] == len(rows) - len(distinct_rows)
    assert got["distinct_keys"] == len(keys)
    assert got["surplus_keys"] == len(rows) - len(keys)
    assert got["versioned_keys"] == sum(1 for v in variants.values() if v >= 2)


def test_late_arrival_report_matches_a_running_maximum(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    got = profiling.late_arrival_report(feed, 24.0, block_rows=1000)
    pdf = feed.select("order_id", "updated_at", F.col("_metadata.row_index").alias("pos")).toPandas()
    pdf = pdf.sort_values("pos")
    prior = pdf["updated_at"].cummax().shift(1)
    lag = (prior - pdf["updated_at"]).dt.total_seconds() / 3600
    expected = sorted(pdf.loc[lag >= 24, "pos"].tolist())
    assert sorted(r[0] for r in got.select("row_index").collect()) == expected
