"""Language of a text by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language, most frequent
first. A document's own list is compared with each profile by the out-of-place
distance: how many ranks each of its n-grams lies from its place in the
profile, or the whole length of the profile where it is missing.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import fold

PROFILE_SIZE = 400
MAX_TRAINING = 2_000
MIN_JUDGED = 25  # different n-grams, about ten letters; fewer tell too little to reject a text
_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """Which code points are letters."""
    if "letters" not in _tables:
        _tables["letters"] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _tables["letters"]


def letter_ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of one to three characters in the text's words, in ascending order.

    Words are runs of letters in lower case with a blank at each end; a blank
    alone, and n-grams across words, are left out. A code packs 21-bit code points.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.zeros(0, np.int64)
    after = np.empty_like(is_letter)
    after[0], after[1:] = True, is_letter[:-1]
    chars = np.where(is_letter, points, 32)[is_letter | after].astype(np.int64)
    chars = np.concatenate([[32], chars, [32]])
    letter = chars != 32
    pairs = (chars[:-1] << 21) | chars[1:]
    triples = (chars[:-2] << 42) | pairs[1:]
    return np.sort(np.concatenate([chars[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]]))


def ranked(grams: np.ndarray, counts: np.ndarray | None = None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent codes, most frequent first; ties go to the smaller code."""
    if counts is None:
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else grams
        grams, counts = grams[first], np.diff(np.append(first, len(grams)))
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of each known n-gram in every language; the last row stands for unknown n-grams.

    ``limits`` has the least score at which a text counts as written in a language.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    limits: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> "LanguageProfiles":
        languages = sorted(profiles)
        grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)])).astype(np.int64)
        ranks = np.full((len(grams) + 1, len(languages)), PROFILE_SIZE, np.int32)
        for column, language in enumerate(languages):
            ranks[np.searchsorted(grams, profiles[language]), column] = np.arange(len(profiles[language]))
        return cls(languages, grams, ranks)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for equal ranks, 0 for nothing in common."""
        return self._nearest(ranked(letter_ngrams(text)))

    def accepts(self, text: str | None) -> bool:
        """Whether a text has letters and, if it is long enough to tell, is near enough to some language."""
        own = ranked(letter_ngrams(text))
        if len(own) < MIN_JUDGED or not self.languages:
            return len(own) > 0
        language, score = self._nearest(own)
        return score >= self.limits.get(language, 0.0)

    def _nearest(self, own: np.ndarray) -> tuple[str, float]:
        if not len(own) or not self.languages:
            return "und", 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        apart = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(own))[:, None]), PROFILE_SIZE).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(own))


def _training_texts(docs: DataFrame, max_documents: int) -> DataFrame:
    """(lang, text) of at most ``max_documents`` documents of each language, chosen by a hash of their id."""
    usable = docs.select("doc_id", "lang", "text").dropna().where(fold(F.col("doc_id")) != 0)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= max_documents).select("doc_id", "lang").distinct())
    return usable.join(chosen, ["doc_id", "lang"]).select("lang", "text")


def train_languages(docs: DataFrame, max_documents: int = MAX_TRAINING) -> LanguageProfiles:
    """Profiles from at most ``max_documents`` documents of each language outside the held-out fold.

    Documents are chosen by a hash of their id. Rows with a null language,
    text or id teach nothing.
    """

    def count(batches):
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for language in sorted(set(languages)):
                texts = batch.column(1).filter(pa.array(languages == language))
                grams = np.concatenate([letter_ngrams(t.as_py()) for t in texts])
                codes, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes),
                                                  pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counts = (_training_texts(docs, max_documents)
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    rows = top.where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").select("lang", "gram").toPandas()
    return LanguageProfiles.of({lang: grams.to_numpy() for lang, grams in rows.groupby("lang")["gram"]})


def with_limits(profiles: LanguageProfiles, docs: DataFrame, max_documents: int = MAX_TRAINING) -> LanguageProfiles:
    """The profiles with a limit for each language: half the median score of the documents that taught it.

    Random letters score about a third of that median, and texts of one
    sentence or more in the language hardly ever less than half. A median
    stays put when some of the documents are mislabelled or noise.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def score(batches):
        for batch in batches:
            scores = [shared.value.identify(t.as_py())[1] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["lang", "score"])

    medians = (_training_texts(docs, max_documents).mapInArrow(score, "lang string, score double")
               .where("score > 0").groupBy("lang").agg(F.median("score").alias("score")).collect())
    return replace(profiles, limits={r["lang"]: r["score"] / 2 for r in medians})


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    A null text, or one without letters, is ``und`` with score 0. Ties go to
    the language that comes first in order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # PROFILE_SIZE n-grams for each language

    def identify(batches):
        profiles = shared.value
        for batch in batches:
            languages, scores = zip(*(profiles.identify(t.as_py()) for t in batch.column(1))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has letters and reaches the limit of its language.

    Profiles without limits, or without any language, reject only texts without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.accepts(t.as_py()) for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by profiles that never saw the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, train_languages(docs)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")
