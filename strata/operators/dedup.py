"""One row per business key.

The latest row per key is found with an aggregate, ``max(struct(order,
rest...))``, instead of a window: Spark aggregates partially on the map side,
so even a key holding a large share of all rows is reduced to one row per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType, ArrayType

from strata.functions import qcol
from strata.sources.feeds import LINEAGE_COLUMNS

_PACK = "__latest"


def _orderable(t: DataType) -> bool:
    if isinstance(t, MapType):
        return False
    if isinstance(t, StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    if isinstance(t, ArrayType):
        return _orderable(t.elementType)
    return True


def latest_per_key(df: DataFrame, key_columns: list[str], order_by: str,
                   tie_break: list[str] | None = None) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key.

    NULL keys form one group; NULL order values rank last. Rows tied on
    ``order_by`` are decided by ``tie_break`` (default: the remaining columns
    in schema order), greatest first with NULLs last, so exact copies
    collapse and the result does not depend on partitioning. Columns that
    cannot be ordered (maps) are carried but do not break ties.
    """
    keys = list(key_columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in keys and c != order_by]
    ties = [c for c in (rest if tie_break is None else tie_break) if _orderable(types[c])]
    ordering = [order_by] + ties
    carried = [c for c in rest if c not in ordering]
    if not carried:
        packed = F.max(F.struct(*[qcol(c) for c in ordering]))
    else:
        packed = F.max_by(F.struct(*[qcol(c) for c in ordering + carried]),
                          F.struct(*[qcol(c) for c in ordering]))
    grouped = df.groupBy(*[qcol(k) for k in keys]).agg(packed.alias(_PACK))
    return grouped.select(*[qcol(c) if c in keys else F.col(_PACK)[c].alias(c) for c in df.columns])


def latest_copy_per_key(df: DataFrame, key_columns: list[str], order_by: str) -> DataFrame:
    """``latest_per_key`` for tables whose rows of equal key and ``order_by`` are copies.

    Each column is an aggregate of its own, so a query that needs few columns
    reads, sorts and shuffles only those.
    """
    latest = [F.max_by(qcol(c), F.struct(qcol(order_by))).alias(c) for c in df.columns if c not in key_columns]
    return df.groupBy(*[qcol(k) for k in key_columns]).agg(*latest).select(*[qcol(c) for c in df.columns])


def _join_keys(df: DataFrame, other: DataFrame, keys: list[str], how: str, *columns) -> DataFrame:
    """Join on equal keys, where NULL equals NULL; ``other`` brings its keys, renamed, and ``columns``."""
    side = other.select(*[qcol(k).alias(f"__key{i}") for i, k in enumerate(keys)], *columns)
    return df.join(side, [qcol(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)], how)


def changed_rows(stored: DataFrame, delivery: DataFrame, keys: list[str], order_by: str = "updated_at",
                 replaced: str | None = None) -> DataFrame:
    """The delivery's latest row per key, where it is newer than the stored one or has none.

    Both tables hold cleaned text. Rows that tie on ``order_by`` are compared
    by their other columns, greatest first with NULLs last. Lineage columns do
    not count, so the same rows delivered again change nothing. ``replaced``
    names a further column for the values of the stored row, NULL for a new key.
    """
    values = [order_by, *(c for c in stored.columns if c not in (*keys, order_by, *LINEAGE_COLUMNS))]
    incoming = latest_per_key(delivery.select(*map(qcol, stored.columns)), keys, order_by)
    both = _join_keys(incoming, stored, keys, "left", F.struct(*map(qcol, values)).alias("__held"))
    held = [F.col("__held").alias(replaced)] if replaced else []
    return (both.where(F.col("__held").isNull() | (F.struct(*map(qcol, values)) > F.col("__held")))
            .select(*map(qcol, stored.columns), *held))


def with_keys_of(df: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose key occurs in ``rows``."""
    return _join_keys(df, rows, keys, "left_semi")


def without_keys_of(df: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose key does not occur in ``rows``."""
    return _join_keys(df, rows, keys, "left_anti")


def replace_rows(stored: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the rows of the same key replaced by, and new keys added from, ``rows``."""
    return without_keys_of(stored, rows, keys).unionByName(rows.select(*map(qcol, stored.columns)))


def any_per_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one arbitrary row per key (NULL is one key value)."""
    return df.dropDuplicates(list(key_columns))


def dedup_by_key(df: DataFrame, key_columns: list[str], order_by: str = "updated_at",
                 tie_break: list[str] | None = None) -> DataFrame:
    """Latest row per key by ``order_by``, else by ingestion time; any row per key when neither column exists."""
    for column in (order_by, "_ingestion_ts"):
        if column in df.columns:
            return latest_per_key(df, key_columns, column, tie_break)
    return any_per_key(df, key_columns)
