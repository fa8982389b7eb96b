"""Replacing several stored tables so that a stop at any moment loses none.

A change first writes the new contents of all its tables to a folder of its
own. Only when they are complete does it record its plan, and then overwrites
each table from its copy. If it stops before that record, no table has been
touched; if it stops later, ``finish_changes`` overwrites the tables again from
the copies. Run it before anything else that reads or changes the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import read_table, stored_schema

PLAN_SCHEMA = "change string, path string, copy string"


def write_rows(rows: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    writer = rows.write.format(fmt).mode(mode)
    if fmt == "parquet":  # every table is written twice, so its size counts
        writer = writer.option("compression", "zstd")
    writer.save(path)


def _publish(spark: SparkSession, folder: str, plan: list, fmt: str) -> None:
    for change, path, copy in plan:
        write_rows(read_table(spark, copy, fmt), path, fmt, "overwrite")
    write_rows(spark.createDataFrame([(plan[0][0],)], "change string").coalesce(1), f"{folder}/{plan[0][0]}/done")


def finish_changes(spark: SparkSession, folder: str, fmt: str = "parquet") -> int:
    """Complete the changes under ``folder`` that stopped after their plan was recorded; returns their number."""
    if stored_schema(spark, f"{folder}/*/plan") is None:
        return 0
    plans = spark.read.schema(PLAN_SCHEMA).parquet(f"{folder}/*/plan")
    if stored_schema(spark, f"{folder}/*/done") is not None:
        plans = plans.join(spark.read.parquet(f"{folder}/*/done"), "change", "left_anti")
    left: dict[str, list] = {}
    for row in plans.collect():  # one row per table of an unfinished change
        left.setdefault(row["change"], []).append(tuple(row))
    for plan in left.values():
        _publish(spark, folder, plan, fmt)
    return len(left)


class TableChange:
    """New contents for some tables, put in place together by ``publish``."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark, self.folder, self.fmt = spark, folder.rstrip("/"), fmt
        self.name = uuid.uuid4().hex
        self.plan: list[tuple[str, str, str]] = []

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows that the new contents are made from to this change's folder and read them back."""
        copy = f"{self.folder}/{self.name}/{name}"
        write_rows(rows, copy, self.fmt)
        return read_table(self.spark, copy, self.fmt)

    def stage(self, path: str, rows: DataFrame) -> DataFrame:
        """Write the new contents of the table at ``path`` to this change's folder and read them back."""
        number = str(len(self.plan))
        staged = self.keep(number, rows)
        self.plan.append((self.name, path, f"{self.folder}/{self.name}/{number}"))
        return staged

    def publish(self) -> None:
        """Record the plan, then overwrite every table from its copy."""
        if not self.plan:
            return
        write_rows(self.spark.createDataFrame(self.plan, PLAN_SCHEMA).coalesce(1), f"{self.folder}/{self.name}/plan")
        _publish(self.spark, self.folder, self.plan, self.fmt)
