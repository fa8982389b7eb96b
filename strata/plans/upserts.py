"""Merging later deliveries into silver tables (upsert by business key).

A merge is the latest-per-key aggregate over the stored rows and the cleaned
delivery. Because "latest" is a maximum, merging is associative and
idempotent: the result equals the silver build over all deliveries at once,
in any order and any split, and replaying a delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import clean_strings
from strata.operators.dedup import latest_per_key
from strata.operators.metrics import day_of, orders_by_date
from strata.session import shared_dir
from strata.sources import read_table, stored_schema, write_table


def merge_latest(current: DataFrame, delivery: DataFrame, key_columns: list[str],
                 order_by: str = "updated_at") -> DataFrame:
    """Stored rows merged with a delivery: newer versions win, new keys are inserted.

    A stale version (older than the stored one) changes nothing; ties on
    ``order_by`` are broken by the remaining columns, greatest first.
    """
    incoming = clean_strings(delivery).select(*current.columns)
    return latest_per_key(current.unionByName(incoming), key_columns, order_by)


def merge_deliveries(deliveries: list[DataFrame], key_columns: list[str],
                     order_by: str = "updated_at") -> DataFrame:
    """Merge deliveries one after another into an initially empty table."""
    if not deliveries:
        raise ValueError("no delivery to merge")
    table = latest_per_key(clean_strings(deliveries[0]), key_columns, order_by)
    for delivery in deliveries[1:]:
        table = merge_latest(table, delivery, key_columns, order_by)
    return table


def refresh_days(gold_daily: DataFrame, merged_orders: DataFrame, days: DataFrame) -> DataFrame:
    """Recompute only the given order days of the daily sales table.

    Untouched days are kept from ``gold_daily``; touched days are rebuilt
    from ``merged_orders``. The NULL day is matched NULL-safely. The result
    equals a full rebuild whenever ``days`` covers every changed day.
    """
    keep = gold_daily.join(days, gold_daily["order_date"].eqNullSafe(days["d"]), "left_anti")
    rebuilt_orders = merged_orders.join(
        days, day_of(merged_orders).eqNullSafe(days["d"]), "left_semi")
    rebuilt = orders_by_date(rebuilt_orders)
    return keep.unionByName(rebuilt).orderBy(F.col("order_date").asc_nulls_first())


# Partition column of bucketed upsert tables: a hash of the business key.
BUCKET_COLUMN = "key_bucket"


def key_bucket(key_columns: list[str], buckets: int) -> Column:
    """The bucket of a row: a hash of its (cleaned) key modulo ``buckets``; NULL keys share one."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key_columns]), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, key_columns: list[str], buckets: int,
                   fmt: str = "parquet") -> str:
    """Write a table partitioned by key bucket, so an upsert can replace only some buckets."""
    return write_table(df.withColumn(BUCKET_COLUMN, key_bucket(key_columns, buckets)), path, fmt=fmt,
                       partition_by=[BUCKET_COLUMN])


def read_bucketed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A bucketed table without its bucket column."""
    return read_table(spark, path, fmt).drop(BUCKET_COLUMN)


def upsert_table(spark: SparkSession, path: str, delivery: DataFrame, key_columns: list[str],
                 order_by: str = "updated_at", fmt: str = "parquet", buckets: int | None = None) -> str:
    """Merge a delivery into the stored table at ``path`` (created when absent).

    With ``buckets``, the table is partitioned by key bucket and only the
    buckets the delivery touches are read and replaced (dynamic partition
    overwrite), so the cost follows the delivery, not the table. Without it
    the whole table is rewritten. The merged rows are checkpointed to the
    shared checkpoint folder first, so the write does not read the files it
    replaces. Plain Parquet has no atomic replace: a stop during the final
    write needs the merge rerun from the previous copy of the table.
    """
    incoming = latest_per_key(clean_strings(delivery), key_columns, order_by)
    shared_dir(spark)
    if buckets is None:
        if stored_schema(spark, path, fmt) is None:
            merged = incoming
        else:
            merged = merge_latest(read_table(spark, path, fmt), incoming, key_columns, order_by)
        return write_table(merged.checkpoint(eager=True), path, fmt=fmt)
    if stored_schema(spark, path, fmt) is None:
        return write_bucketed(incoming, path, key_columns, buckets, fmt)
    incoming = incoming.withColumn(BUCKET_COLUMN, key_bucket(key_columns, buckets)).checkpoint(eager=True)
    touched = [r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect()]
    stored = read_table(spark, path, fmt).where(F.col(BUCKET_COLUMN).isin(touched))
    merged = latest_per_key(stored.unionByName(incoming), key_columns + [BUCKET_COLUMN], order_by)
    (merged.checkpoint(eager=True).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COLUMN).save(path))
    return path


def touched_rows(table: DataFrame, delivery: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of ``table`` whose (cleaned) key occurs in ``delivery``."""
    keys = clean_strings(delivery).select(*key_columns).distinct()
    return table.join(keys, key_columns, "left_semi")


def append_delivery(spark: SparkSession, path: str, delivery: DataFrame, fmt: str = "parquet") -> str:
    """Append a delivery to a stored table after checking names and types match.

    Nothing is deduplicated: appending the same delivery twice adds its rows twice.
    """
    return write_table(delivery, path, mode="append", fmt=fmt)


def refresh_daily_table(spark: SparkSession, gold_path: str, before_touched: DataFrame,
                        after_touched: DataFrame, after: DataFrame, fmt: str = "parquet") -> str:
    """Rewrite the daily sales table for the days a merge changed.

    ``before_touched`` and ``after_touched`` are the rows of the merged keys
    before and after the merge; their days are the affected days, which are
    rebuilt from ``after`` (the whole order table after the merge). Other
    days are kept as stored.
    """
    days = (before_touched.select(day_of(before_touched).alias("d"))
            .unionByName(after_touched.select(day_of(after_touched).alias("d"))).distinct())
    refreshed = refresh_days(read_table(spark, gold_path, fmt), after, days)
    shared_dir(spark)
    return write_table(refreshed.checkpoint(eager=True), gold_path, fmt=fmt)
