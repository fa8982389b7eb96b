"""Worked examples small enough to check by hand: padded keys, returns, unreadable values and ties."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import metrics, quality
from strata.operators.cleaning import clean_strings
from strata.operators.dedup import latest_per_key
from strata.operators.enrich import enrich_orders
from strata.operators.entities import silver_customers, silver_orders
from strata.functions.parse import to_double
from strata.sources import add_lineage, preview_table


def customers(spark):
    """Made-up accounts: a padded key, an empty name and a missing key."""
    return spark.createDataFrame(
        [("K-10 ", " Nordlicht GmbH", "DE"), ("K-11", "", "fr"), (None, "Walk-in", None), ("K-12", "Ōsaka Tea", " JP ")],
        "customer_id string, name string, country string")


def orders(spark):
    """Made-up orders: a return, a missing buyer, an unreadable amount and an impossible day."""
    return spark.createDataFrame(
        [(7, "K-10", "19.90", "2025-02-28"), (8, "K-10", "-19.90", "2025-03-01"), (9, None, "4.05", "2025-03-01"),
         (10, "K-12", "n/a", "2025-02-30"), (11, "K-12", " 310.00", "2025-03-01")],
        "order_id long, customer_id string, amount string, order_date string")


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_cleaning_trims_text_and_drops_blanks(spark):
    assert set(rows(clean_strings(customers(spark)))) == {
        ("K-10", "Nordlicht GmbH", "DE"), ("K-11", None, "fr"), (None, "Walk-in", None), ("K-12", "Ōsaka Tea", "JP")}


def test_latest_version_per_key_with_ties_and_missing_times(spark):
    df = spark.createDataFrame([("s1", 30, "late"), ("s1", 4, "early"), ("s2", None, "undated"), ("s2", 1, "dated"),
                                ("s3", 9, "a"), ("s3", 9, "b"), (None, 2, "no key")], "sku string, at long, note string")
    assert set(rows(latest_per_key(df, ["sku"], "at"))) == {
        ("s1", 30, "late"), ("s2", 1, "dated"), ("s3", 9, "b"), (None, 2, "no key")}


def test_ingestion_time_orders_versions_without_update_time(spark):
    early, late = dt.datetime(2025, 6, 1, 8), dt.datetime(2025, 6, 2, 8)
    df = spark.createDataFrame([("K-1", "old name", early), ("K-1 ", "new name", late), ("K-1", "old name", early)],
                               "customer_id string, name string, _ingestion_ts timestamp")
    assert rows(silver_customers(df)) == [("K-1", "new name", late)]


def test_metrics_with_returns_and_unreadable_values(spark):
    o = silver_orders(orders(spark))
    assert set(rows(metrics.customer_lifetime_value(o))) == {
        ("K-10", 2, Decimal("0.00")), (None, 1, Decimal("4.05")), ("K-12", 2, Decimal("310.00"))}
    assert rows(metrics.order_counts(o)) == [(5, 2)]
    days = {r[0]: r[1:] for r in rows(metrics.orders_by_date(o))}
    assert days[dt.date(2025, 3, 1)] == (3, Decimal("294.15"))


def test_only_decimal_text_is_a_number(spark):
    texts = ["NaN", "Infinity", "12.5d", "1f", "0x10", "", None, " 12.50 ", "-3", ".5", "2e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_double(F.col("t"))).collect()] == [None] * 7 + [12.5, -3.0, 0.5, 2000.0]


def test_checks_on_the_small_tables(spark):
    c = customers(spark)
    assert rows(quality.check_row_count(c, 4).select("passed", "value")) == [(True, 4)]
    assert rows(quality.check_row_count(c, 5).select("passed", "value")) == [(False, 4)]
    assert rows(quality.check_nulls(c, ["country"], 20.0)) == [("country", 1, 25.0, False)]
    repeats = spark.createDataFrame([(k,) for k in (5, 5, 5, 6, 6, 7)], "k long")
    assert rows(quality.check_duplicates(repeats, ["k"]).select("value", "passed")) == [(3, False)]


def test_preview_returns_rows_of_the_table(spark):
    table = orders(spark)
    assert preview_table(table, 0).count() == 0
    assert set(rows(preview_table(table, 2))) < set(rows(table)) and preview_table(table, 2).count() == 2
    assert sorted(rows(preview_table(table, 99)), key=repr) == sorted(rows(table), key=repr)


def test_lineage_names_each_source_file(spark):
    folder = tempfile.mkdtemp(prefix="strata-lineage-")
    customers(spark).limit(2).coalesce(1).write.parquet(f"{folder}/customers_a.parquet")
    customers(spark).limit(1).coalesce(1).write.parquet(f"{folder}/customers_b.parquet")
    df = add_lineage(spark.read.parquet(f"{folder}/customers_*.parquet"), "2024-01-01 00:00:00")
    per_file = {r[0].split("/")[-2]: r[1] for r in df.groupBy("_source_file").count().collect()}
    assert per_file == {"customers_a.parquet": 2, "customers_b.parquet": 1}


def test_nested_strings_are_left_alone(spark):
    df = spark.createDataFrame([(" a ", (" b ",), [" c "])], "s string, t struct<x:string>, l array<string>")
    assert rows(clean_strings(df)) == [("a", (" b ",), [" c "])]


def test_repeated_dimension_key_multiplies_orders(spark):
    o = orders(spark)
    twice = spark.createDataFrame([("K-10", "Nordlicht", "DE"), ("K-10", "Nordlicht AG", "AT")],
                                  "customer_id string, name string, country string")
    empty_products = spark.createDataFrame([], "product_id string, name string")
    empty_regions = spark.createDataFrame([], "region_id int, region_name string")
    e = enrich_orders(o, twice, empty_products, empty_regions)
    assert e.count() == 7
    assert e.columns[-2:] == ["customer_name", "country"]


def test_decimal_amount_text_sums_exactly(spark):
    df = spark.createDataFrame([("r", "0.10"), ("r", "0.20"), ("r", " n/a ")], "region_id string, amount string")
    assert rows(metrics.revenue_by_region(df)) == [("r", Decimal("0.30"))]


def test_version_numbers_across_days_match_a_plain_count(spark):
    from strata.operators.history import number_versions
    base = dt.datetime(2024, 1, 1)
    # Made-up versions: one busy key with several versions on some days, and a quiet key.
    times = [base + dt.timedelta(hours=h) for h in (0, 1, 5, 30, 31, 80, 200, 201, 202)]
    data = [("busy", t) for t in times] + [("quiet", base + dt.timedelta(days=3))]
    df = spark.createDataFrame(data, "k string, ts timestamp")
    got = sorted((r["k"], r["ts"], r["version"], r["valid_to"]) for r in number_versions(df, "k", "ts").collect())
    expected = [("busy", t, i + 1, times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)]
    expected.append(("quiet", base + dt.timedelta(days=3), 1, None))
    assert got == sorted(expected)
