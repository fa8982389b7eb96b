"""Unit tests of the column, dedup, join, metric and check operators on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import infer_amount_column, infer_date_column
from strata.operators import metrics, quality
from strata.operators.cleaning import clean_strings, coerce_numeric
from strata.operators.dedup import any_per_key, latest_per_key
from strata.operators.enrich import enrich_orders
from strata.operators.entities import refine_entity

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_clean_strings_trims_only_spaces(spark):
    df = spark.createDataFrame(
        [(" a ", "\tb\t", " c", "   ", "", None, 5)],
        "p string, q string, r string, s string, t string, u string, n int")
    out = clean_strings(df)
    assert rows(out) == [("a", "\tb\t", " c", None, None, None, 5)]
    assert out.schema == clean_strings(out).schema and rows(clean_strings(out)) == rows(out)
    assert rows(clean_strings(df, ["p", "missing", "n"])) == [("a", "\tb\t", " c", "   ", "", None, 5)]
    assert clean_strings(df, []).columns == df.columns


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(" 7 ",), ("1e3",), ("abc",), ("",), (None,), ("-3.10",)], "a string")
    assert [r[0] for r in coerce_numeric(df, ["a"]).collect()] == [7.0, 1000.0, None, None, None, -3.1]
    assert coerce_numeric(df).schema == df.schema
    assert coerce_numeric(df, ["zzz"]).schema == df.schema


def test_latest_per_key_ties_nulls_and_composite_keys(spark):
    df = spark.createDataFrame([
        ("a", 1, T1, "x"), ("a", 1, T2, "y"), ("a", 1, T2, "b"), ("a", 2, None, "z"), ("a", 2, T1, None),
        (None, None, T1, "n1"), (None, None, T2, "n2"), ("b", 1, None, "p"), ("b", 1, None, "q"),
    ], "k1 string, k2 int, ts timestamp, v string")
    out = rows(latest_per_key(df, ["k1", "k2"], "ts"), ["k1", "k2"])
    assert out == [(None, None, T2, "n2"), ("a", 1, T2, "y"), ("a", 2, T1, None), ("b", 1, None, "q")]
    assert latest_per_key(df, ["k1", "k2"], "ts").columns == df.columns


def test_latest_per_key_carries_maps_and_keeps_user_columns(spark):
    df = spark.createDataFrame([("a", T1, {"x": 1}, 7), ("a", T2, {"y": 2}, 8)],
                               "k string, ts timestamp, m map<string,int>, _rn int")
    out = latest_per_key(df, ["k"], "ts").collect()
    assert out[0]["m"] == {"y": 2} and out[0]["_rn"] == 8


def test_any_per_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    out = any_per_key(df, ["k"])
    assert out.count() == 3
    assert rows(out.where("k = 1")) == [(1, "a")]


def test_refine_entity_id_fallback_and_trim_before_dedup(spark):
    df = spark.createDataFrame([(" c1", T1, "old"), ("c1", T2, "new"), ("  ", T1, "blank"), (None, T2, "null")],
                               "id string, updated_at timestamp, v string")
    out = rows(refine_entity(df, ("customer_id", "id")), ["id"])
    assert out == [(None, T2, "null"), ("c1", T2, "new")]
    no_key = spark.createDataFrame([(" x ",)], "v string")
    assert rows(refine_entity(no_key, ("customer_id", "id"))) == [("x",)]


def _star(spark):
    orders = spark.createDataFrame([
        (1, "c1", "p1", 1, "10.00"), (2, "c9", "p1", 99, "5.00"), (3, None, None, None, "n/a"),
    ], "order_id bigint, customer_id string, product_id string, region_id int, amount string")
    customers = spark.createDataFrame([("c1", "Ann", "a@x", "US", "consumer"), (None, "Nobody", None, None, None)],
                                      "customer_id string, name string, email string, country string, segment string")
    products = spark.createDataFrame([("p1", "Pen", "B", "office", 1.5), ("p1x", "Ink", "B", "office", 2.0)],
                                     "product_id string, name string, brand string, category string, list_price double")
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    return orders, customers, products, regions


def test_star_join_names_orphans_and_missing_legs(spark):
    orders, customers, products, regions = _star(spark)
    e = enrich_orders(orders, customers, products, regions)
    assert e.columns == ["order_id", "customer_id", "product_id", "region_id", "amount", "customer_name", "email",
                         "country", "segment", "product_name", "brand", "category", "list_price", "region_name"]
    got = {r["order_id"]: r for r in e.collect()}
    assert got[1]["customer_name"] == "Ann" and got[1]["product_name"] == "Pen" and got[1]["region_name"] == "North"
    assert got[2]["customer_name"] is None and got[2]["region_name"] is None and got[2]["product_name"] == "Pen"
    assert got[3]["customer_name"] is None
    partial = enrich_orders(orders.drop("product_id", "region_id"), customers, products, regions)
    assert partial.columns == ["order_id", "customer_id", "amount", "customer_name", "email", "country", "segment"]
    bare = enrich_orders(orders.drop("customer_id", "product_id", "region_id"), customers, products, regions)
    assert bare.columns == ["order_id", "amount"]


def test_metric_column_inference(spark):
    cols = ["quantity", "revenue", "Amount", "date", "created_at"]
    df = spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))
    assert infer_amount_column(df) == "revenue"
    assert infer_date_column(df) == "date"
    assert infer_amount_column(df.drop("revenue")) == "quantity"
    assert infer_amount_column(df.drop("revenue", "quantity")) is None
    assert infer_date_column(df, "created_at") == "created_at"


def test_metric_branches(spark):
    orders, customers, products, regions = _star(spark)
    e = enrich_orders(orders, customers, products, regions)
    assert rows(metrics.revenue_by_region(e), ["region"]) == [(None, None), (1, Decimal("10.00")),
                                                             (99, Decimal("5.00"))]
    assert metrics.revenue_by_region(e.drop("region_id")).columns == ["region", "revenue"]
    assert metrics.revenue_by_region(e.drop("amount")).columns == ["region", "order_count"]
    assert metrics.revenue_by_region(e.drop("region_id", "region_name")).count() == 0
    assert rows(metrics.top_products(e, 5)) == [("p1", Decimal("15.00")), (None, None)]
    assert rows(metrics.top_products(e.drop("amount"), 1)) == [("p1", 2)]
    assert metrics.top_products(e.drop("product_id")).count() == 0
    assert rows(metrics.customer_lifetime_value(e), ["customer_id"]) == [
        (None, 1, None), ("c1", 1, Decimal("10.00")), ("c9", 1, Decimal("5.00"))]
    assert metrics.customer_lifetime_value(e.drop("customer_id")).count() == 0
    assert rows(metrics.order_counts(e)) == [(3, 2)]
    assert metrics.order_counts(e.drop("customer_id")).columns == ["total_orders"]
    dated = e.withColumn("order_date", F.lit("2024-01-05"))
    assert rows(metrics.orders_by_date(dated)) == [(dt.date(2024, 1, 5), 3, Decimal("15.00"))]
    assert metrics.orders_by_date(dated.drop("amount")).columns == ["order_date", "order_count"]
    assert rows(metrics.orders_by_date(e)) == [(3,)]


def test_top_products_tie_at_the_cut_is_fixed(spark):
    df = spark.createDataFrame([("b", "1.00"), ("a", "1.00"), ("c", "2.00"), (None, "1.00")],
                               "product_id string, amount string")
    assert rows(metrics.top_products(df, 2)) == [("c", Decimal("2.00")), ("a", Decimal("1.00"))]


def test_orders_by_date_bad_dates_are_one_null_day(spark):
    df = spark.createDataFrame([("2024-01-02", "1.00"), ("unknown", "2.00"), ("2024-02-30", None), ("", "3.00")],
                               "order_date string, amount string")
    assert rows(metrics.orders_by_date(df)) == [(None, 3, Decimal("5.00")), (dt.date(2024, 1, 2), 1, Decimal("1.00"))]


def test_row_count_boundaries(spark):
    df = spark.range(3)
    assert rows(quality.check_row_count(df, 3).select("passed", "value")) == [(True, 3)]
    assert rows(quality.check_row_count(df, 4).select("passed", "value")) == [(False, 3)]
    assert rows(quality.check_row_count(df.limit(0), 0).select("passed", "value")) == [(True, 0)]


def test_null_share_multiplies_first_and_limit_is_inclusive(spark):
    df = spark.createDataFrame([(None if i < 7 else "x", float("nan"), "") for i in range(100)],
                               "a string, b double, c string")
    out = rows(quality.check_nulls(df, max_null_pct=7.0))
    assert out == [("a", 7, 7.0, True), ("b", 0, 0.0, True), ("c", 0, 0.0, True)]
    assert quality.check_nulls(df.limit(0)).count() == 0
    assert rows(quality.check_nulls(df, ["zz", "a"], 6.99).select("passed")) == [(False,)]


def test_duplicates_count_surplus_rows_with_null_as_a_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), (None, 2), ("b", 2)], "k string, j int")
    assert rows(quality.check_duplicates(df, ["k"]).select("value", "passed")) == [(3, False)]
    assert rows(quality.check_duplicates(df, ["k", "j"]).select("value")) == [(3,)]
    assert rows(quality.check_duplicates(df.limit(0), ["k"]).select("value", "passed")) == [(0, True)]


def test_quality_suite_rows_and_empty_table(spark):
    parts = [("bolt", 4), ("bolt", 7), ("nut", None), ("pin", 2), ("cap", 9), ("rod", 1)]
    df = spark.createDataFrame(parts, "part string, bin int")
    out = {r["check_name"]: r for r in quality.quality_suite(df, "parts", ["part"]).collect()}
    assert set(out) == {"row_count", "nulls", "duplicates"}
    assert out["row_count"]["value"] == 6.0 and out["duplicates"]["value"] == 1.0
    assert out["nulls"]["value"] == pytest.approx(100 / 6)
    assert "16.67%" in out["nulls"]["message"]
    no_key = quality.quality_suite(df, "parts", ["missing"])
    assert [r["check_name"] for r in no_key.collect()] == ["row_count", "nulls"]
    empty = {r["check_name"]: r for r in quality.quality_suite(df.limit(0), "e", ["part"], 1).collect()}
    assert empty["nulls"]["passed"] and empty["nulls"]["value"] is None and not empty["row_count"]["passed"]
    none_checked = {r["check_name"]: r for r in quality.quality_suite(df, "c", null_columns=[]).collect()}
    assert none_checked["nulls"]["value"] == 0.0
