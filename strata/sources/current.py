"""A stored table that holds the latest row per key and takes one delivery after another.

Rows lie in buckets of neighbouring keys, so a delivery of recent orders
rewrites the few buckets that these are in. Each bucket has two places. A merge
writes to the one that is not in use and then, as its last step, a list of the
places that are current. A merge that stopped has therefore changed nothing and
can be repeated, readers never meet half of one, and no history piles up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, LongType, StructField, StructType

from strata.functions import qcol
from strata.operators.cleaning import clean_strings
from strata.operators.dedup import changed_rows, replace_rows, with_keys_of

KEYS_PER_BUCKET = 1_000_000
HASH_BUCKETS = 16
PLACES = "version long, list int, bucket long, place int"


class CurrentTable:
    """The latest row per key at ``path``, ties decided as by ``latest_per_key``; text is stored cleaned.

    Whole-number keys lie in buckets of ``keys_per_bucket`` neighbours, others
    in ``hash_buckets`` by their hash. Keep both settings for a table's life.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], order_by: str = "updated_at",
                 keys_per_bucket: int = KEYS_PER_BUCKET, hash_buckets: int = HASH_BUCKETS):
        self.spark, self.path, self.schema, self.keys, self.order_by = spark, path.rstrip("/"), schema, list(keys), order_by
        if isinstance(schema[self.keys[0]].dataType, IntegralType):
            bucket = F.coalesce(F.floor(qcol(self.keys[0]) / keys_per_bucket), F.lit(-1))
        else:
            bucket = F.pmod(F.xxhash64(*map(qcol, self.keys)), F.lit(hash_buckets))
        self.bucket: Column = bucket.cast("long").alias("__bucket")

    def _places(self, before: int | None = None) -> tuple[int, dict[int, int]]:
        """Which of the two lists is the newest (older than version ``before``), and the place of each bucket in it."""
        try:
            rows = self.spark.read.schema(PLACES).option("recursiveFileLookup", "true").parquet(f"{self.path}/current").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        rows = [r for r in rows if before is None or r["version"] < before]
        newest = max((r["version"] for r in rows), default=None)
        rows = [r for r in rows if r["version"] == newest]
        return rows[0]["list"] if rows else 1, {r["bucket"]: r["place"] for r in rows if r["bucket"] is not None}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField("place", IntegerType()), StructField("bucket", LongType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        wanted = [(F.col("place") == place) & F.col("bucket").isin([b for b, p in places.items() if p == place])
                  for place in set(places.values())]
        return stored.where(wanted[0] if len(wanted) == 1 else wanted[0] | wanted[1]).select(*map(qcol, self.schema.names))

    def _buckets(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._places()[1])

    def merge(self, rows: DataFrame, version: int, report: Callable[[DataFrame, DataFrame], None] | None = None) -> None:
        """Take the rows of ``rows`` that are newer than the stored ones or have a new key.

        ``version`` grows with every merge; repeating one gives the same table.
        ``report`` is called with the old and the new rows of the keys that
        change, before the change takes effect.
        """
        newest, places = self._places(version)
        rows = clean_strings(rows.select(*map(qcol, self.schema.names)))
        held = self._rows({b: places[b] for b in self._buckets(rows) if b in places})
        changed = changed_rows(held, rows, self.keys, self.order_by).persist()
        if report:
            report(with_keys_of(held, changed, self.keys), changed)
        touched = self._buckets(changed)
        if touched:
            merged = replace_rows(self._rows({b: places[b] for b in touched if b in places}), changed, self.keys)
            second = F.col("__bucket").isin([b for b in touched if places.get(b) == 0])
            (merged.select("*", self.bucket).withColumn("place", F.when(second, 1).otherwise(0))
             .withColumnRenamed("__bucket", "bucket").hint("rebalance", "place", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", "bucket")
             .parquet(f"{self.path}/rows"))
        changed.unpersist()
        places |= {b: int(places.get(b) == 0) for b in touched}
        entries = [(version, 1 - newest, b, p) for b, p in places.items()] or [(version, 1 - newest, None, None)]
        self.spark.createDataFrame(entries, PLACES).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/current/{1 - newest}")
