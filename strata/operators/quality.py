"""Data-quality checks that report and never block.

Each check is a lazy DataFrame. A suite computes every figure it needs in
one aggregate over one scan (row count, a NULL count per column and the
distinct key count), then unpivots the figures into one report row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import qcol

REPORT_COLUMNS = ("dataset", "check_name", "passed", "value", "message")


def _null_pct(nulls: Column, rows: Column) -> Column:
    # Multiply before dividing, so that 7 NULLs in 100 rows is exactly 7.0.
    return F.when(rows > 0, (nulls * 100) / rows)


def _worst(shares: list[Column]) -> Column:
    if not shares:
        return F.lit(0.0)
    return shares[0] if len(shares) == 1 else F.greatest(*shares)


def check_row_count(df: DataFrame, min_rows: int = 0) -> DataFrame:
    """One row: the row count against an inclusive minimum."""
    counted = df.agg(F.count(F.lit(1)).alias("value"))
    return counted.select(
        F.lit("row_count").alias("check_name"),
        (F.col("value") >= F.lit(min_rows)).alias("passed"),
        F.col("value"),
        F.format_string("row count %d, minimum %d", F.col("value"), F.lit(min_rows)).alias("message"))


def check_nulls(df: DataFrame, columns: list[str] | None = None,
                max_null_pct: float = 100.0) -> DataFrame:
    """Per column, in table order: NULL count, NULL share in percent, and verdict.

    Empty or all-space text and NaN are values, not NULL. Unknown names are
    skipped. An empty table gives no rows (the check passes).
    """
    names = [c for c in (df.columns if columns is None else columns) if c in df.columns]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, null_count bigint, null_pct double, passed boolean")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(qcol(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)]
    counted = df.agg(*aggs)
    rows = F.col("__rows")
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                        _null_pct(F.col(f"__n{i}"), rows).alias("null_pct"))
               for i, c in enumerate(names)]
    per_column = counted.where(rows > 0).select(F.inline(F.array(*entries)))
    return per_column.withColumn("passed", F.col("null_pct") <= F.lit(float(max_null_pct)))


def check_duplicates(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """One row: surplus rows on the key (rows minus distinct keys, NULL one value)."""
    keys = F.struct(*[qcol(k) for k in key_columns])
    counted = df.agg((F.count(F.lit(1)) - F.count_distinct(keys)).alias("value"))
    return counted.select(
        F.lit("duplicates").alias("check_name"),
        (F.col("value") == 0).alias("passed"),
        F.col("value"),
        F.format_string("%d surplus rows on key [%s]", F.col("value"),
                        F.lit(", ".join(key_columns))).alias("message"))


def quality_suite(df: DataFrame, name: str, key_columns: list[str] | None = None,
                  min_rows: int = 0, null_columns: list[str] | None = None,
                  max_null_pct: float = 100.0) -> DataFrame:
    """Row-count, NULL and duplicate-key checks of one dataset, one row each.

    The duplicate check runs only when key columns are given and all exist.
    ``value`` is the row count, the worst NULL share in percent (0 with no
    checked column, NULL on an empty table), and the surplus key rows.
    There is no overall verdict row.
    """
    names = [c for c in (df.columns if null_columns is None else null_columns) if c in df.columns]
    with_keys = bool(key_columns) and all(k in df.columns for k in key_columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(qcol(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)]
    if with_keys:
        aggs.append(F.count_distinct(F.struct(*[qcol(k) for k in key_columns])).alias("__keys"))
    counted = df.agg(*aggs)
    rows = F.col("__rows")
    worst = F.when(rows > 0, _worst([_null_pct(F.col(f"__n{i}"), rows) for i in range(len(names))]))
    limit = float(max_null_pct)
    checks = [
        F.struct(F.lit("row_count").alias("check_name"),
                 (rows >= F.lit(min_rows)).alias("passed"),
                 rows.cast("double").alias("value"),
                 F.format_string("row count %d, minimum %d", rows, F.lit(min_rows)).alias("message")),
        F.struct(F.lit("nulls").alias("check_name"),
                 F.coalesce(worst <= F.lit(limit), F.lit(True)).alias("passed"),
                 worst.cast("double").alias("value"),
                 F.when(rows > 0, F.format_string("worst NULL share %.2f%%, limit %.2f%%", worst,
                                                  F.lit(limit)))
                 .otherwise(F.lit("no rows")).alias("message")),
    ]
    if with_keys:
        surplus = rows - F.col("__keys")
        checks.append(
            F.struct(F.lit("duplicates").alias("check_name"),
                     (surplus == 0).alias("passed"),
                     surplus.cast("double").alias("value"),
                     F.format_string("%d surplus rows on key [%s]", surplus,
                                     F.lit(", ".join(key_columns))).alias("message")))
    report = counted.select(F.inline(F.array(*checks)))
    return report.select(F.lit(name).alias("dataset"), "check_name", "passed", "value", "message")
