"""Training-data pipeline: filter, deduplicate, decontaminate and pack a document table.

Each stage takes the rows that its predecessor kept, as written to Parquet, so
a lost executor costs at most the stage it was lost in. All stages but the
last return the columns of the document table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontaminate import benchmark_matches
from strata.llm.jaccard_join import drop_near_duplicates
from strata.llm.language import drop_unidentified, train_languages, with_limits
from strata.llm.packing import pack_documents
from strata.llm.toxicity import drop_toxic, train_toxicity
from strata.session import run_folder


BATCH_ROWS = 500


def in_small_batches(stage: Callable) -> Callable:
    """Let Python workers take ``BATCH_ROWS`` documents at a time for the rest of the session, as some are very long."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose passages are more likely toxic than not; null and empty texts and repeated rows stay."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language: null, empty, without any letter, or unlike every language of the corpus."""
    return drop_unidentified(docs, with_limits(train_languages(docs), docs))


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    Texts without words are no copies of each other. Of rows that repeat both id and text, one stays.
    """
    return drop_near_duplicates(docs)


@in_small_batches
def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or edited; rows without id or text stay."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of related documents into sequences of 2048; a null or empty text is its end id alone."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table in ``sf_dir`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
