"""Profiles and audits of raw feeds and of the star's references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.functions import clean_text, fold_lower, qcol
from strata.operators.metrics import amount_of


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank text, space-padded text and exact distinct values.

    All figures come from one aggregate over one scan.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(f.dataType, StringType):
            blank = F.trim(c) == ""
            padded = ~blank & (c.startswith(" ") | c.endswith(" "))
            aggs.append(F.count_if(blank).alias(f"__b{i}"))
            aggs.append(F.count_if(padded).alias(f"__p{i}"))
        aggs.append(F.count_distinct(c).alias(f"__d{i}"))
    counted = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    entries = []
    for i, f in enumerate(fields):
        text = isinstance(f.dataType, StringType)
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__n{i}").alias("null_count"),
            (F.col(f"__b{i}") if text else zero).alias("blank_count"),
            (F.col(f"__p{i}") if text else zero).alias("padded_count"),
            F.col(f"__d{i}").alias("distinct_count")))
    return counted.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
                          F.inline(F.array(*entries))).select(
        "table_name", "column_name", "rows", "null_count", "blank_count", "padded_count",
        "distinct_count")


def duplicate_key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Repeated rows and repeated business keys of one feed, before cleaning.

    Rows are first grouped by all columns (exact copies collapse, NULL equal
    to NULL), then by the trimmed key with blank and NULL as one value.
    """
    field = next(f for f in df.schema.fields if f.name == key)
    norm = clean_text(qcol(key)) if isinstance(field.dataType, StringType) else qcol(key)
    distinct_rows = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = distinct_rows.groupBy(norm.alias("__key")).agg(
        F.count(F.lit(1)).alias("__variants"), F.sum("__copies").alias("__rows"))
    agg = per_key.agg(F.sum("__rows").alias("rows"), F.sum("__variants").alias("__distinct_rows"),
                      F.count(F.lit(1)).alias("distinct_keys"),
                      F.count_if(F.col("__variants") >= 2).alias("versioned_keys"))
    return agg.select(F.lit(table_name).alias("table_name"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.col("rows") - F.col("__distinct_rows"), F.lit(0)).cast("bigint")
                      .alias("exact_copies"),
                      "distinct_keys",
                      F.coalesce(F.col("rows") - F.col("distinct_keys"), F.lit(0)).cast("bigint")
                      .alias("surplus_keys"),
                      "versioned_keys")


def schema_differences(df: DataFrame, declared: StructType | str) -> DataFrame:
    """Each column of the declared or the found schema with its status.

    ``ok`` when types agree, ``missing`` when only declared, ``extra`` when
    only found, ``type_changed`` otherwise. Only the schema is read.
    """
    spark = df.sparkSession
    if isinstance(declared, str):
        declared = spark.createDataFrame([], declared).schema
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = [f.name for f in declared.fields] + [f.name for f in df.schema.fields if f.name not in want]
    rows = []
    for name in names:
        d, h = want.get(name), have.get(name)
        status = ("missing" if h is None else "extra" if d is None
                  else "ok" if d == h else "type_changed")
        rows.append((name, d, h, status))
    return spark.createDataFrame(
        rows, "column_name string, declared_type string, found_type string, status string")


def orphan_key_counts(orders: DataFrame, dims: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per foreign key: orders, NULL keys, keys matching no dimension row, distinct such keys.

    ``dims`` holds (foreign key, dimension, dimension key). Orders are counted
    per key value before the join, so a hot key meets the dimension once.
    """
    parts = []
    for fk, dim, dim_key in dims:
        per_key = orders.groupBy(F.col(fk).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        keys = dim.where(F.col(dim_key).isNotNull()).select(
            F.col(dim_key).alias("__dk"), F.lit(True).alias("__hit")).distinct()
        j = per_key.join(keys, per_key["__k"] == keys["__dk"], "left")
        orphan = F.col("__k").isNotNull() & F.col("__hit").isNull()
        parts.append(j.agg(
            F.sum("__n").alias("orders"),
            F.sum(F.when(F.col("__k").isNull(), F.col("__n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(orphan, F.col("__n")).otherwise(0)).alias("orphan_keys"),
            F.count_if(orphan).alias("distinct_orphans"))
            .select(F.lit(fk).alias("foreign_key"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("orders", "null_keys", "orphan_keys", "distinct_orphans")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_update_report(first: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of a later delivery not newer than the first delivery's latest for that order."""
    current = first.groupBy("order_id").agg(F.max("updated_at").alias("current_ts"))
    j = later.join(current, "order_id", "inner").where(F.col("updated_at") <= F.col("current_ts"))
    return j.select("order_id", F.col("updated_at").alias("update_ts"), "current_ts",
                    F.lower(F.trim("status")).alias("status"))


def revenue_reconciliation(orders: DataFrame, by_region: DataFrame, by_customer: DataFrame,
                           by_day: DataFrame) -> DataFrame:
    """Check that region, customer and daily reports add up to the orders' revenue.

    The four sources are stacked into one long table and summed by label in
    a single aggregate.
    """
    money = "decimal(38,2)"
    zero = F.lit(0).cast("bigint")
    stacked = (
        orders.select(F.lit("orders").alias("src"), amount_of(orders, "amount").cast(money).alias("v"),
                      F.lit(1).cast("bigint").alias("n"))
        .unionByName(by_region.select(F.lit("region").alias("src"), F.col("revenue").cast(money).alias("v"),
                                      zero.alias("n")))
        .unionByName(by_customer.select(F.lit("customer").alias("src"),
                                        F.col("total_revenue").cast(money).alias("v"), zero.alias("n")))
        .unionByName(by_day.select(F.lit("daily").alias("src"), F.col("revenue").cast(money).alias("v"),
                                   F.col("order_count").cast("bigint").alias("n"))))

    def total(label):
        return F.sum(F.when(F.col("src") == label, F.col("v"))).cast(money)

    def rows(label):
        return F.coalesce(F.sum(F.when(F.col("src") == label, F.col("n"))), zero)

    agg = stacked.agg(total("orders").alias("orders_total"), total("region").alias("region_total"),
                      total("customer").alias("customer_total"), total("daily").alias("daily_total"),
                      rows("orders").alias("order_rows"), rows("daily").alias("daily_rows"))
    totals = [F.col(c) for c in ("region_total", "customer_total", "daily_total")]
    passed = F.lit(True)
    for t in totals:
        passed = passed & t.eqNullSafe(F.col("orders_total"))
    passed = passed & (F.col("order_rows") == F.col("daily_rows"))
    return agg.withColumn("passed", passed)


def late_arrival_report(feed: DataFrame, min_lag_hours: float = 24.0,
                        block_rows: int = 1 << 20) -> DataFrame:
    """Rows that reached the feed long after rows with later update times.

    Arrival order is the file and row position of each row in the feed
    (``_metadata``), so apply this directly to a file scan. For every row the
    greatest ``updated_at`` among the rows that arrived before it is found in
    two distributed passes: a running maximum inside fixed-size blocks of
    rows, and a prefix maximum over the per-block maxima (one row per
    block). Rows whose update time lags that maximum by at least
    ``min_lag_hours`` are reported with the lag and a lag band.
    """
    rows = feed.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.row_index").alias("__row"))
    rows = rows.withColumn("__block", F.floor(F.col("__row") / F.lit(block_rows)))
    block_order = Window.orderBy("__file", "__block")
    blocks = (rows.groupBy("__file", "__block").agg(F.max("updated_at").alias("__bmax"))
              .select("__file", "__block",
                      F.max("__bmax").over(block_order.rowsBetween(Window.unboundedPreceding, -1))
                      .alias("__before")))
    inside = Window.partitionBy("__file", "__block").orderBy("__row").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = rows.select("*", F.max("updated_at").over(inside).alias("__inside"))
    j = seen.join(blocks, ["__file", "__block"], "left")
    prior = F.greatest(F.col("__inside"), F.col("__before"))
    lag_hours = (F.unix_micros(prior) - F.unix_micros("updated_at")) / F.lit(3_600_000_000.0)
    out = j.select("order_id", "updated_at", prior.alias("seen_max_updated_at"),
                   lag_hours.alias("lag_hours"), F.col("__file").alias("source_file"),
                   F.col("__row").alias("row_index"), "status")
    out = out.where(F.col("lag_hours") >= F.lit(min_lag_hours))
    band = (F.when(F.col("lag_hours") < 24 * 7, "1-7 days").when(F.col("lag_hours") < 24 * 30, "7-30 days")
            .otherwise("30+ days"))
    return out.select("order_id", "updated_at", "seen_max_updated_at", "lag_hours",
                      (F.col("lag_hours") / 24.0).alias("lag_days"), band.alias("lag_band"),
                      fold_lower(F.col("status")).alias("status"), "source_file", "row_index")
