"""Feed scans and lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_ingestion_ts", "_source_file")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or folder; the schema comes from the files."""
    return spark.read.parquet(path)


def scan_feed(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read every file under ``folder`` whose name matches ``pattern`` as one table.

    No schema merging is asked for, so the first file's schema governs, and a
    pattern that matches no file fails with PATH_NOT_FOUND. Files that do not
    match are not listed, let alone read.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{pattern}")


def add_lineage(df: DataFrame, batch_time: dt.datetime | str | None = None) -> DataFrame:
    """Add, or replace, ``_ingestion_ts`` and ``_source_file``.

    ``_ingestion_ts`` is the given batch time, else the query's start time
    (one value for every row). ``_source_file`` is the URI of the file each
    row was read from, taken from the scan's file metadata, so apply this
    directly to a file scan.
    """
    ts = F.current_timestamp() if batch_time is None else F.lit(batch_time).cast("timestamp")
    base = df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])
    return base.select("*", ts.alias("_ingestion_ts"),
                       F.col("_metadata.file_path").alias("_source_file"))
