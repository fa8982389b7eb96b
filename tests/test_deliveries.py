"""Runs that change several stored tables: equal to a rebuild, repeatable, and safe to stop anywhere."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from strata.operators.dedup import changed_rows, replace_rows
from strata.operators.enrich import enrich_orders
from strata.plans import deliveries, jobs, retention
from strata.plans.layout import GOLD_TABLES, Layout
from strata.plans.retail import Retail
from strata.sources import read_table, replace
from strata.sources.feeds import LINEAGE_COLUMNS
from tests.conftest import assert_same_rows, spark_rows

UPDATES = "raw_order_updates*.parquet"


class Stopped(RuntimeError):
    """Stands for a run that is killed."""


def stop_at_write(monkeypatch, number: int):
    """From now on the ``number``-th write of a table change fails; an overwrite leaves an empty table behind."""
    real, count = replace.write_rows, itertools.count(1)

    def write(rows, path, fmt="parquet", mode="errorifexists"):
        if next(count) == number:
            if mode == "overwrite":
                real(rows.limit(0), path, fmt, mode)
            raise Stopped(path)
        real(rows, path, fmt, mode)

    monkeypatch.setattr(replace, "write_rows", write)


def small_copy(spark, folder: str, rows: int = 1500) -> str:
    """The raw tables in a new folder, with only the orders of the smallest ids."""
    out = tempfile.mkdtemp(prefix="strata-test-raw-")
    ids = spark.read.parquet(f"{folder}/raw_orders.parquet").select("order_id").orderBy("order_id")
    last = ids.limit(rows).agg(F.max("order_id")).first()[0]
    for name in ("raw_customers", "raw_products", "raw_regions", "raw_orders", "raw_order_updates"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.where(F.col("order_id") <= last) if "order_id" in table.columns else table).coalesce(1).write.parquet(
            f"{out}/{name}.parquet")
    return out


def assert_tables_equal_a_rebuild(spark, layout, folder):
    r = Retail(spark, folder)
    enriched = enrich_orders(r.merged_orders, r.customers, r.products, r.regions)
    for path, expected in ((layout.silver("orders"), r.merged_orders), (layout.silver("orders_enriched"), enriched),
                           *((layout.gold(name), table) for name, table in jobs.gold_tables(enriched).items())):
        found = read_table(spark, path).drop(*LINEAGE_COLUMNS)
        assert_same_rows(spark_rows(found.select(expected.columns)), spark_rows(expected))


@pytest.mark.parametrize("stop", [None, 2, 8, 12])
def test_delivery_equals_a_rebuild_after_a_stop_and_a_repeat(spark, sf0001, monkeypatch, stop):
    folder = small_copy(spark, sf0001)
    layout = Layout.under(tempfile.mkdtemp(prefix="strata-test-"), folder)
    jobs.full_refresh_run(spark, layout)
    if stop:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at_write(patch, stop)
            deliveries.load_order_delivery(spark, layout, UPDATES)
    first = spark_rows(deliveries.load_order_delivery(spark, layout, UPDATES))
    assert_tables_equal_a_rebuild(spark, layout, folder)
    both = sum(spark.read.parquet(f"{folder}/{n}.parquet").count() for n in ("raw_orders", "raw_order_updates"))
    assert read_table(spark, layout.bronze("orders")).count() == both
    if not stop:
        before = spark_rows(read_table(spark, layout.silver("orders")))
        assert spark_rows(deliveries.load_order_delivery(spark, layout, UPDATES)) == first
        assert_same_rows(spark_rows(read_table(spark, layout.silver("orders"))), before)
        assert read_table(spark, layout.bronze("orders")).count() == both


def test_only_newer_rows_count_as_changed(spark):
    schema = "id long, v string, updated_at timestamp, _ingestion_ts timestamp"
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    stored = spark.createDataFrame([(1, "b", t[1], t[0]), (2, "b", t[1], t[0]), (3, "b", t[1], t[0]), (None, "b", t[1], t[0])], schema)
    delivery = spark.createDataFrame([(1, "a", t[1], t[3]), (1, "b", t[1], t[3]), (2, "c", t[1], t[3]), (3, "z", t[0], t[3]),
                                      (None, None, t[2], t[3]), (4, "n", None, t[3])], schema)
    changed = changed_rows(stored, delivery, ["id"])
    assert_same_rows([r[:2] for r in spark_rows(changed)], [(2, "c"), (None, None), (4, "n")])
    merged = replace_rows(stored, changed, ["id"])
    assert_same_rows([r[:2] for r in spark_rows(merged)], [(1, "b"), (2, "c"), (3, "b"), (None, None), (4, "n")])


def test_changed_rows_bring_the_values_that_they_replace(spark):
    schema = "id long, v string, updated_at timestamp"
    t = [dt.datetime(2024, 1, d) for d in range(1, 3)]
    stored = spark.createDataFrame([(1, "old", t[0]), (2, "kept", t[1]), (None, None, None)], schema)
    delivery = spark.createDataFrame([(1, "new", t[1]), (2, "stale", t[0]), (3, "first", t[0]), (None, "n", t[0])], schema)
    changed = changed_rows(stored, delivery, ["id"], replaced="was")
    found = changed.select("id", "v", F.col("was").isNull(), "was.v", "was.updated_at")
    assert_same_rows(spark_rows(found), [(1, "new", False, "old", t[0]), (3, "first", True, None, None), (None, "n", False, None, None)])


@pytest.mark.parametrize("stop", [None, 3, 9])
def test_purge_erases_everywhere_and_loses_nothing_when_stopped(spark, sf0001, monkeypatch, stop):
    folder = small_copy(spark, sf0001)
    layout = Layout.under(tempfile.mkdtemp(prefix="strata-test-"), folder)
    jobs.full_refresh_run(spark, layout)
    paths = [layout.path(*table) for table in retention.PERSONAL_COLUMNS]
    before = {p: spark_rows(read_table(spark, p)) for p in paths}
    gold = {n: spark_rows(read_table(spark, layout.gold(n))) for n in GOLD_TABLES}
    limit = dt.date(2024, 7, 1)
    if stop:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at_write(patch, stop)
            retention.purge_inactive_customers(spark, layout, limit)
    customers = retention.purge_inactive_customers(spark, layout, limit)
    erased = {r["customer_id"] for r in customers.where("erased").collect()}
    assert erased and None not in erased and customers.where("not erased").count() > 0

    for (layer, entity), columns in retention.PERSONAL_COLUMNS.items():
        table = read_table(spark, layout.path(layer, entity))
        at, key = [table.columns.index(c) for c in columns], table.columns.index("customer_id")
        expected = [tuple(None if i in at and (row[key] or "").strip(" ") in erased else v for i, v in enumerate(row))
                    for row in before[layout.path(layer, entity)]]
        assert_same_rows(spark_rows(table), expected)
    after = {p: spark_rows(read_table(spark, p)) for p in paths}
    again = retention.purge_inactive_customers(spark, layout, limit)
    assert {r["customer_id"] for r in again.where("erased").collect()} == erased
    for p in paths:
        assert_same_rows(spark_rows(read_table(spark, p)), after[p])
    for name, rows in gold.items():
        assert_same_rows(spark_rows(read_table(spark, layout.gold(name))), rows)


def test_a_customer_is_active_with_one_late_or_undated_order(spark):
    day = dt.datetime(2023, 5, 1)
    customers = spark.createDataFrame([(c, day) for c in ("none", "old", "late", "undated", None)] + [("new", dt.datetime(2024, 1, 1))],
                                      "customer_id string, created_at timestamp")
    orders = spark.createDataFrame([("old", "2023-12-31"), ("late", "2023-06-01"), ("late", "2024-01-01"), ("undated", "2023-06-01"),
                                    ("undated", "unknown"), (None, "2023-01-01")], "customer_id string, order_date string")
    found = retention.inactive_customers(customers, orders, dt.date(2024, 1, 1)).collect()
    assert sorted(r[0] for r in found) == ["none", "old"]


def settings(root, folder):
    return {"input": folder, "feeds": {"orders": "raw_orders.parquet"}, "bronze": {"folder": f"{root}/all", "tables": {"orders": "landed"}},
            "silver": {"folder": f"{root}/all"}, "gold": {"folder": f"{root}/all", "tables": {"order_counts": "counts"}}}


def test_settings_with_mistakes_are_refused(tmp_path):
    with pytest.raises(ValueError, match="unknown settings: inputs, gold.names"):
        Layout.from_settings({**settings("r", "f"), "inputs": "x", "gold": {"folder": "g", "names": {}}})
    with pytest.raises(ValueError, match="same name"):
        Layout.from_settings({**settings("r", "f"), "silver": {"folder": "r/all", "tables": {"orders": "landed"}}})


def test_purge_looks_up_few_ids_without_shuffling_the_tables(spark, sf0001, monkeypatch):
    layout = Layout.under(tempfile.mkdtemp(prefix="strata-test-"), sf0001)
    jobs.bronze_ingest(spark, layout)
    jobs.silver_build(spark, layout)
    plans, stage = [], replace.TableChange.stage

    def noted(self, path, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stage(self, path, rows)

    monkeypatch.setattr(replace.TableChange, "stage", noted)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were too large to be broadcast
    try:
        retention.purge_inactive_customers(spark, layout, dt.date(2024, 1, 1))
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) == 5 and all("BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p for p in plans)
