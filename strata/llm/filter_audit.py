"""What each of several row filters removes, alone and together with the others.

The removal game of a set of filters pays a coalition the number of rows that
at least one of its filters removes. Its Hart-Mas-Colell potential is found
from the smaller coalitions up; the Shapley value of a filter is the potential
of all filters less the potential of all but this one. What a filter removes
at some place of some order is the difference of two coalitions.

Rows are first counted per part and per combination of failed filters, so the
game itself only sees a few numbers per part.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COUNTS = ("n", "good", "toxic")
WORD = r"[^\x20\x09-\x0D]+"
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of every coalition times the factorial of the number of players.

    ``worth`` holds the worth of each coalition in its last axis, where bit i
    of the index stands for player i. All results are whole numbers.
    """
    players = worth.shape[-1].bit_length() - 1
    out = np.zeros_like(worth)
    for coalition in range(1, worth.shape[-1]):
        members = [1 << i for i in range(players) if coalition >> i & 1]
        smaller = sum(out[..., coalition ^ member] for member in members)
        out[..., coalition] = (factorial(players) * worth[..., coalition] + smaller) // len(members)
    return out


def _removed_by_coalition(failed: np.ndarray) -> np.ndarray:
    """From rows per exact set of failed filters to rows that fail any filter of each coalition."""
    kept = failed.copy()  # becomes the rows whose failed filters all lie in the complement
    bit = 1
    while bit < failed.shape[-1]:
        with_bit = np.flatnonzero(np.arange(failed.shape[-1]) & bit)
        kept[..., with_bit] += kept[..., with_bit ^ bit]
        bit <<= 1
    return kept[..., -1:] - kept[..., ::-1]


def _steps(names: list[str]):
    """A task-side function from counts per failed set to one row per part, order and step."""
    orders = list(permutations(range(len(names))))
    place = [(sum(1 << i for i in order[:k]), order[k]) for order in orders for k in range(len(names))]
    before, own = np.array([b for b, _ in place]), np.array([f for _, f in place])
    after = before | 1 << own
    labels = pa.array(["".join(names[i] for i in order) for order in orders for _ in names])
    steps = pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)))

    def audit(batches):
        for batch in batches:
            for part, sets in zip(batch.column(0), batch.column(1).to_pylist()):
                failed = np.zeros((len(COUNTS), 1 << len(names)), np.int64)
                for row in sets:
                    failed[:, row["failed"]] = [row[c] for c in COUNTS]
                removed = _removed_by_coalition(failed)
                here = removed[:, after] - removed[:, before]
                potential = potentials(removed[0])
                shapley = potential[-1] - potential[potential.size - 1 ^ 1 << np.arange(len(names))]
                alone = 1 << own
                columns = [removed[0, -1] + failed[0, 0] - removed[0, after], here[0], removed[0, alone] - here[0],
                           failed[0, alone], here[1], here[2], shapley[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(place), pa.string()), labels, steps, *map(pa.array, columns)],
                    ["part", "filter_order", "step", *STEP_COLUMNS])
    return audit


def audit_filters(rows: DataFrame, filters: list[str]) -> DataFrame:
    """One row per ``part``, order of the filters and step, zeros included.

    ``rows`` counts rows: columns ``part``, ``failed`` (bit i set: filter i
    removes them), ``n``, ``good`` and ``toxic``; any number of rows may share
    a part and a set. Every filter has a name of one letter. The result holds
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter, removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost``, ``toxic_lost`` and ``shapley``: what its filter removes,
    summed over all orders. An empty table gives no rows. A null part stays null.
    """
    sets = (rows.groupBy("part", "failed").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
            .groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("sets")))  # at most one row per set
    return sets.mapInArrow(_steps(filters), "part string, filter_order string, step int, "
                           + ", ".join(f"{c} long" for c in STEP_COLUMNS))


def text_filters(text: Column) -> dict[str, Column]:
    """The failure condition of each filter that looks at one text only; null counts as empty.

    A: under 100 words. B: under 80 percent of the words are different. C: over
    10 percent capital letters A-Z. D: holds markup signs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and by the filters A to E that remove them, for ``audit_filters``.

    Filter E removes a text that a smaller doc_id has as well; of rows that
    share text and doc_id, all but one go. A document without doc_id counts as
    the last one. A null language is the empty string; documents without label
    are neither good nor toxic, and repeated labels count once. Other columns
    are ignored. Equal texts fail the same other filters, so only one short
    row per text, language and label is left before rows of one text meet.
    """
    conditions = text_filters(F.col("text"))
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    seen = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_id"),
        sum(F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions.values())).alias("failed"))
    copies = seen.join(marks, "doc_id", "left").groupBy(
        "text_id", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    ).agg(F.count("*").alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    originals = (F.row_number().over(Window.partitionBy("text_id").orderBy("first", "part", "good", "toxic")) == 1).cast("int")
    counted = copies.withColumn("new", originals)
    repeated = 1 << len(conditions)
    return counted.select("part", F.explode(F.array(
        F.struct("failed", F.col("new").cast("long").alias("rows"), "good", "toxic"),
        F.struct((F.col("failed") + repeated).alias("failed"), (F.col("n") - F.col("new")).alias("rows"), "good", "toxic")
    )).alias("x")).select("part", "x.failed", F.col("x.rows").alias("n"), (F.col("x.good") * F.col("x.rows")).alias("good"),
                          (F.col("x.toxic") * F.col("x.rows")).alias("toxic"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five usual text filters overlap, per language and for each order in which they may run."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failed_filters(docs, labels), list("ABCDE"))
