"""Layer tables stored at paths, with the checks a table format would give.

Plain Parquet has no transaction log, so these writers add two guards: an
append or a forbidden schema change is refused when names or types differ
from the stored table, and an overwrite of a path that the plan itself reads
is refused before anything is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """The rows' column names or types differ from the stored table's."""


class SelfOverwriteError(ValueError):
    """The plan reads the path it would overwrite."""


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a stored table; a missing table fails."""
    return spark.read.format(fmt).load(path)


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """The schema of the table at ``path``, or None when the path does not exist; other faults are raised."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def same_schema(a: StructType, b: StructType) -> bool:
    """Equal column names, order and types; nullability is ignored."""
    return _shape(a) == _shape(b)


def _reads_path(df: DataFrame, path: str, fmt: str) -> bool:
    """Whether the plan reads a file of the stored table; Spark names both sides' files in the same form."""
    try:
        stored = df.sparkSession.read.format(fmt).load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False  # no such folder, or one without files
        raise
    return not set(stored).isdisjoint(df.inputFiles())


def write_table(df: DataFrame, path: str, mode: str = "overwrite", replace_schema: bool = True,
                fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table at ``path`` and return the path.

    ``mode`` is passed to Spark (overwrite, append, ignore, errorifexists).
    An append to an existing table, and an overwrite with
    ``replace_schema=False``, first compare the schema with the stored one.
    """
    spark = df.sparkSession
    if mode == "overwrite" and _reads_path(df, path, fmt):
        raise SelfOverwriteError(f"the plan reads {path}; write elsewhere or checkpoint first")
    if mode == "append" or (mode == "overwrite" and not replace_schema):
        existing = stored_schema(spark, path, fmt)
        if existing is not None and not same_schema(existing, df.schema):
            raise SchemaMismatchError(
                f"schema of {path} is {existing.simpleString()}, rows have {df.schema.simpleString()}")
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", str(replace_schema).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def preview_table(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table for a quick look (all rows when fewer)."""
    return df.limit(n)
