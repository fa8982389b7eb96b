"""Version history: type 2 customer history, attribute change log, order timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import clean_strings

# Customer attributes whose changes the history tracks.
TRACKED_CUSTOMER_COLUMNS = ("name", "email", "country", "segment", "address")


def distinct_versions(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Cleaned rows with a key, one per (key, order value).

    Rows sharing both collapse to the greatest when the remaining columns are
    compared in schema order, NULLs last (an aggregate, so partial on the
    map side).
    """
    cleaned = clean_strings(df).where(F.col(key).isNotNull())
    rest = [c for c in cleaned.columns if c not in (key, order_by)]
    packed = cleaned.groupBy(key, order_by).agg(F.max(F.struct(*rest)).alias("__v"))
    return packed.select(*[F.col(c) if c in (key, order_by) else F.col("__v")[c].alias(c)
                           for c in cleaned.columns])


def number_versions(versions: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add ``version`` (1, 2, ... in time order) and ``valid_to`` (the next version's time).

    Versions are ranked inside (key, day) and offset by the number of the
    key's versions on earlier days, a prefix sum over one row per day with
    versions. So no window holds all versions of a key, however many a
    single key has.
    """
    day = F.to_date(order_by).alias("__day")
    with_day = versions.select("*", day)
    inside = Window.partitionBy(key, "__day").orderBy(order_by)
    ranked = with_day.select("*", F.row_number().over(inside).alias("__r"),
                             F.lead(order_by).over(inside).alias("__next"))
    days = with_day.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__n"), F.min(order_by).alias("__first"))
    across = Window.partitionBy(key).orderBy("__day")
    offsets = days.select(
        key, "__day",
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__before"),
        F.lead("__first").over(across).alias("__next_day"))
    j = ranked.join(offsets, [key, "__day"])
    return j.select(*versions.columns, (F.col("__before") + F.col("__r")).cast("int").alias("version"),
                    F.coalesce("__next", "__next_day").alias("valid_to"))


def customer_scd2_history(raw_customers: DataFrame) -> DataFrame:
    """Each distinct customer version with the period during which it was current."""
    versions = distinct_versions(raw_customers, "customer_id", "updated_at")
    numbered = number_versions(versions, "customer_id", "updated_at")
    return numbered.select("customer_id", "version", *TRACKED_CUSTOMER_COLUMNS,
                           F.col("updated_at").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def customer_change_log(history: DataFrame) -> DataFrame:
    """One row per tracked column that differs between consecutive versions.

    Consecutive versions are matched by an equi-join on (customer, version),
    which spreads a customer with many versions over many tasks.
    """
    prev = history.select(F.col("customer_id").alias("__cid"), (F.col("version") + 1).alias("__next"),
                          *[F.col(c).alias(f"__old_{c}") for c in TRACKED_CUSTOMER_COLUMNS])
    j = history.join(prev, (history["customer_id"] == prev["__cid"]) & (history["version"] == prev["__next"]),
                     "inner")
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").alias("old_value"),
                                 F.col(c).alias("new_value")) for c in TRACKED_CUSTOMER_COLUMNS])
    exploded = j.select("customer_id", F.col("valid_from").alias("changed_at"), F.inline(changes))
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def order_version_timeline(*deliveries: DataFrame) -> DataFrame:
    """Per order: distinct versions, first and last time and status over all deliveries.

    A version is a distinct (order_id, updated_at, status) triple with status
    trimmed and in lower case; at a shared time the status sorting first wins.
    """
    rows = None
    for d in deliveries:
        part = d.select("order_id", "updated_at", F.lower(F.trim("status")).alias("status"))
        rows = part if rows is None else rows.unionByName(part)
    versions = rows.distinct()
    latest_first = F.struct((-F.unix_micros("updated_at")).alias("t"), F.col("status"))
    agg = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_ts"), F.max("updated_at").alias("last_ts"),
        F.min(F.struct("updated_at", "status")).alias("__first"),
        F.min(latest_first).alias("__last"))
    return agg.select("order_id", "versions", "first_ts", "last_ts",
                      F.col("__first.status").alias("first_status"),
                      F.col("__last.status").alias("last_status"))


def order_status_transitions(*deliveries: DataFrame) -> DataFrame:
    """How often orders move from one status to the next across their versions.

    Versions are as in ``order_version_timeline``; consecutive versions of an
    order (by time, then status) are paired, and identical statuses in a row
    are not a transition. A window per order sees only that order's versions.
    """
    rows = None
    for d in deliveries:
        part = d.select("order_id", "updated_at", F.lower(F.trim("status")).alias("status"))
        rows = part if rows is None else rows.unionByName(part)
    w = Window.partitionBy("order_id").orderBy("updated_at", "status")
    steps = rows.distinct().select("order_id", F.lag("status").over(w).alias("from_status"),
                                   F.col("status").alias("to_status"))
    moved = steps.where(F.col("from_status").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"),
                                                         F.count_distinct("order_id").alias("orders"))
