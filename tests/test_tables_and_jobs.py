"""Table sinks, layer jobs and upserts, through real writes in fresh folders."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import metrics
from strata.plans import jobs, upserts
from strata.plans.layout import Layout
from strata.plans.retail import Retail
from strata.sources import (
    SchemaMismatchError,
    SelfOverwriteError,
    add_lineage,
    read_table,
    scan_feed,
    write_table,
)
from tests.conftest import assert_same_rows, spark_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="strata-test-")


def test_scan_feed_reads_matching_files_only(spark, sf0001):
    out = fresh()
    orders = spark.read.parquet(f"{sf0001}/raw_orders.parquet")
    orders.limit(10).write.parquet(f"{out}/orders_a.parquet")
    orders.limit(5).write.parquet(f"{out}/orders_b.parquet")
    orders.limit(7).write.parquet(f"{out}/other.parquet")
    assert scan_feed(spark, out, "orders*.parquet").count() == 15
    with pytest.raises(Exception):
        scan_feed(spark, out, "nothing*.parquet").count()


def test_lineage_is_added_once_with_a_fixed_batch_time(spark, sf0001):
    df = add_lineage(spark.read.parquet(f"{sf0001}/raw_regions.parquet"), "2024-01-01 00:00:00")
    again = add_lineage(df, "2024-01-02 00:00:00")
    assert again.columns.count("_ingestion_ts") == 1
    row = again.select("_ingestion_ts", "_source_file").first()
    assert str(row[0]) == "2024-01-02 00:00:00" and row[1].endswith("raw_regions.parquet")


def test_overwrite_append_and_schema_guards(spark, sf0001):
    path = f"{fresh()}/products"
    products = spark.read.parquet(f"{sf0001}/raw_products.parquet")
    assert write_table(products, path) == path
    write_table(products.where(F.col("product_id").isNotNull()), path)
    assert read_table(spark, path).count() == products.where(F.col("product_id").isNotNull()).count()
    with pytest.raises(SelfOverwriteError):
        write_table(read_table(spark, path), path)
    assert read_table(spark, path).count() > 0
    write_table(products, path, mode="append")
    with pytest.raises(SchemaMismatchError):
        write_table(products.drop("brand"), path, mode="append")
    with pytest.raises(SchemaMismatchError):
        write_table(products.select("product_id"), path, replace_schema=False)
    write_table(products.select("product_id"), path)
    assert read_table(spark, path).columns == ["product_id"]


def test_full_refresh_twice_gives_the_same_tables(spark, sf0001):
    layout = Layout.under(fresh(), sf0001)
    first = spark_rows(jobs.full_refresh_run(spark, layout, "2024-01-01 00:00:00"))
    silver = spark_rows(read_table(spark, layout.silver("orders_enriched")))
    second = spark_rows(jobs.full_refresh_run(spark, layout, "2024-01-01 00:00:00"))
    assert_same_rows(first, second)
    assert_same_rows(silver, spark_rows(read_table(spark, layout.silver("orders_enriched"))))
    r = Retail(spark, sf0001)
    assert_same_rows(first, spark_rows(metrics.revenue_by_region(r.enriched)))
    report = {(row["dataset"], row["check_name"]): row for row in jobs.quality_report(spark, layout).collect()}
    assert report[("silver_orders_enriched", "duplicates")]["value"] == 0.0
    gold = jobs.quality_report_gold(spark, layout).collect()
    assert len(gold) == 14 and all(row["passed"] for row in gold)


def test_enrichment_keeps_order_count_and_revenues_agree(spark, sf0001):
    r = Retail(spark, sf0001)
    assert r.enriched.count() == r.orders.count()
    totals = [metrics.revenue_by_region(r.enriched).agg(F.sum("revenue")).first()[0],
              metrics.customer_lifetime_value(r.enriched).agg(F.sum("total_revenue")).first()[0],
              metrics.orders_by_date(r.enriched).agg(F.sum("revenue")).first()[0]]
    assert len(set(totals)) == 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    r = Retail(spark, sf0001)
    base = spark_rows(metrics.customer_lifetime_value(r.enriched))
    shuffled = r.orders.repartition(7, "customer_id")
    again = metrics.customer_lifetime_value(shuffled)
    assert_same_rows(base, spark_rows(again))


def test_merging_deliveries_in_any_split_equals_one_build(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_customers.parquet")
    whole = Retail(spark, sf0001).customers
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    merged = upserts.merge_deliveries(parts, ["customer_id"])
    reversed_order = upserts.merge_deliveries(list(reversed(parts)), ["customer_id"])
    assert_same_rows(spark_rows(whole), spark_rows(merged))
    assert_same_rows(spark_rows(whole), spark_rows(reversed_order))
    replayed = upserts.merge_latest(merged, parts[0], ["customer_id"])
    assert_same_rows(spark_rows(whole), spark_rows(replayed))


@pytest.mark.parametrize("buckets", [None, 4])
def test_stored_upsert_and_refresh_by_days_equal_full_rebuild(spark, sf0001, buckets):
    r = Retail(spark, sf0001)
    root = fresh()
    silver, gold = f"{root}/silver_orders", f"{root}/gold_daily"
    delivery = r.raw("raw_order_updates")
    if buckets:
        upserts.write_bucketed(r.orders, silver, ["order_id"], buckets)
    else:
        write_table(r.orders, silver)

    def stored():
        return upserts.read_bucketed(spark, silver)

    write_table(metrics.orders_by_date(stored()), gold)
    before = upserts.touched_rows(stored(), delivery, ["order_id"]).checkpoint(eager=True)
    upserts.upsert_table(spark, silver, delivery, ["order_id"], buckets=buckets)
    assert_same_rows(spark_rows(stored()), spark_rows(r.merged_orders))
    upserts.upsert_table(spark, silver, delivery, ["order_id"], buckets=buckets)
    assert_same_rows(spark_rows(stored()), spark_rows(r.merged_orders))
    after = stored()
    upserts.refresh_daily_table(spark, gold, before, upserts.touched_rows(after, delivery, ["order_id"]), after)
    assert_same_rows(spark_rows(read_table(spark, gold)), spark_rows(metrics.orders_by_date(r.merged_orders)))


def test_ingest_fails_on_a_feed_without_files(spark, sf0001):
    layout = Layout.under(fresh(), sf0001, feeds={"orders": "raw_orders*.parquet", "returns": "returns*.parquet"})
    with pytest.raises(Exception):
        jobs.bronze_ingest(spark, layout).collect()


def test_schema_differences_name_every_kind(spark):
    from strata.operators.profiling import schema_differences
    found = spark.createDataFrame([], "order_id bigint, amount double, extra string")
    rows = {r[0]: (r[1], r[2], r[3]) for r in schema_differences(found, "order_id bigint, amount string, "
                                                                          "status string").collect()}
    assert rows == {"order_id": ("bigint", "bigint", "ok"), "amount": ("string", "double", "type_changed"),
                    "status": ("string", None, "missing"), "extra": (None, "string", "extra")}


def test_metric_columns_of_the_orders_feed(spark, sf0001):
    from strata.plans import queries
    assert [tuple(r) for r in queries.infer_metric_columns(spark, sf0001).collect()] == [("amount", "order_date")]


@pytest.mark.parametrize("form", ["relative", "space", "uri"])
def test_self_overwrite_is_refused_for_every_form_of_path(spark, tmp_path, monkeypatch, form):
    monkeypatch.chdir(tmp_path)
    folder = tmp_path / ("a table" if form == "space" else "table")
    path = {"relative": os.path.relpath(folder, os.getcwd()), "space": str(folder), "uri": f"file://{folder}"}[form]
    if form == "relative":  # Spark resolves relative paths against the folder its JVM started in
        path = os.path.relpath(folder, spark._jvm.System.getProperty("user.dir"))
    spark.range(5).write.parquet(str(folder))
    with pytest.raises(SelfOverwriteError):
        write_table(spark.read.parquet(path).where("id > 2"), path)
    assert spark.read.parquet(str(folder)).count() == 5


def test_revenue_by_region_reads_only_the_columns_it_needs(spark, sf0001):
    plan = metrics.revenue_by_region(Retail(spark, sf0001).orders)._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<([^>]*)>", plan)[1]))
    assert read == {"order_id", "region_id", "amount", "updated_at"}
