"""Physical plans: single scans where promised, no Python in batch plans, pruned joins."""

from __future__ import annotations

import contextlib
import io
import re

from strata.operators import metrics, quality
from strata.plans import queries
from strata.plans.retail import Retail


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_quality_suite_scans_the_table_once(spark, sf001):
    df = quality.quality_suite(Retail(spark, sf001).raw("raw_orders"), "raw_orders", ["order_id"], 1)
    assert len(re.findall(r"FileScan parquet", plan_text(df))) == 1


def test_batch_queries_run_no_python(spark, sf001):
    names = ["orders_enriched", "revenue_by_region", "top_products", "customer_lifetime_value", "orders_by_date",
             "monthly_cohort_retention", "rolling_7_day_revenue", "null_profile_raw_feeds", "quality_suite",
             "customer_identity_resolution", "product_co_purchase_pairs"]
    for name in names:
        text = plan_text(getattr(queries, name)(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_unused_dimensions_are_not_joined(spark, sf001):
    text = plan_text(metrics.revenue_by_region(Retail(spark, sf001).enriched))
    assert "Join" not in text
    assert len(re.findall(r"FileScan parquet", text)) == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = Retail(spark, sf001).raw("raw_orders").where("order_id > 5").select("order_id", "status")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id,5)]" in text
    assert "ReadSchema: struct<order_id:bigint,status:string>" in text
