"""Tables of the latest row per key: any order of deliveries, repeats, stops, and untouched buckets."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.sources.current import CurrentTable
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = "id long, v string, updated_at timestamp"


def deliveries(spark, key: str):
    """Made-up versions; one key holds a third of all rows, some are NULL."""
    chance, start = np.random.default_rng(6), dt.datetime(2024, 1, 1)
    for _ in range(4):
        ids = [None if n == 0 else 7 if n % 3 == 0 else int(n) for n in chance.integers(0, 60, 80)]
        rows = [(i, [None, "a", "b"][chance.integers(3)], start + dt.timedelta(hours=int(chance.integers(0, 30)))) for i in ids]
        yield spark.createDataFrame(rows, SCHEMA).withColumn("id", F.col("id").cast(key))


@pytest.mark.parametrize("key", ["long", "string"])
def test_merged_deliveries_equal_one_build_also_when_repeated(spark, key):
    parts = list(deliveries(spark, key))
    table = CurrentTable(spark, tempfile.mkdtemp(prefix="strata-current-"), parts[0].schema, ["id"], keys_per_bucket=10, hash_buckets=4)
    assert table.read().count() == 0
    together = None
    for version, part in enumerate(parts):
        together = part if together is None else together.unionByName(part)
        seen = []
        for _ in range(2):  # a restarted run repeats its last merge
            table.merge(part, version, lambda old, new: seen.append((spark_rows(old), spark_rows(new))))
        assert_same_rows(spark_rows(table.read()), spark_rows(latest_per_key(together, ["id"], "updated_at")))
        assert_same_rows(seen[0][0], seen[1][0])
        assert_same_rows(seen[0][1], seen[1][1])
        assert {r[0] for r in seen[0][0]} <= {r[0] for r in seen[0][1]}
    before = spark_rows(table.read())
    table.merge(parts[0], 9)  # stale by now
    assert_same_rows(spark_rows(table.read()), before)


def test_a_merge_that_stops_changes_nothing(spark):
    first, second, *_ = deliveries(spark, "long")
    table = CurrentTable(spark, tempfile.mkdtemp(prefix="strata-current-"), first.schema, ["id"], keys_per_bucket=10)
    table.merge(first, 0)
    before = spark_rows(table.read())
    broken = second.withColumn("v", F.when(F.col("id") > 50, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        table.merge(broken, 1)
    assert_same_rows(spark_rows(table.read()), before)
    table.merge(second, 1)
    assert_same_rows(spark_rows(table.read()), spark_rows(latest_per_key(first.unionByName(second), ["id"], "updated_at")))


def test_recent_rows_rewrite_only_their_buckets(spark):
    path = Path(tempfile.mkdtemp(prefix="strata-current-"))
    rows = spark.range(1000).select("id", F.lit("a").alias("v"), F.lit(dt.datetime(2024, 1, 1)).alias("updated_at"))
    table = CurrentTable(spark, str(path), rows.schema, ["id"], keys_per_bucket=100)
    table.merge(rows, 0)

    def files():
        return {f: f.stat().st_mtime_ns for f in path.glob("rows/*/*/*.parquet")}

    before = files()
    table.merge(rows.where("id >= 950").withColumn("updated_at", F.lit(dt.datetime(2024, 1, 2))), 1)
    assert {f.parent.name for f, t in files().items() if before.get(f) != t} == {"bucket=9"}
    assert table.read().count() == 1000 and len({f.parent.name for f in map(Path, table.read().inputFiles())}) == 10
