"""Toxic passages: maximum-scoring segments of token log-odds.

Training compares the tokens of toxic and clean documents by log-odds with an
informative Dirichlet prior (Monroe et al., "Fightin' Words", 2008). Features
are words and their first letters, so inflected and invented forms of a toxic
stem score too. A word counts once for each pair of neighbours it appears
between, so a text that was copied a thousand times weighs as one. Only
significant features score; all other words cost a small constant, so the
expected score is negative. Every maximal segment of positive score is found in one pass (Ruzzo
and Tompa, 1999). Scores of chance segments follow an extreme-value law
(Karlin and Altschul, 1990), which turns a document's segments into one
surprise value whatever its length; a logistic curve fitted on the training
documents turns that into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import fold
from strata.session import shared_dir

MAX_TRAINING = 20_000
MAX_TOKENS = 50_000
STEMS = range(3, 8)
MEMO_WORDS = 200_000
TOKEN = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Features as (significance, log-odds), the extreme-value law of chance segments, and the final curve."""

    weights: dict[str, tuple[float, float]]
    drift: float
    decay: float
    scale: float
    intercept: float = -4.0
    slope: float = 1.0
    memo: dict[str, float] = field(default_factory=dict, compare=False)

    def score(self, word: str) -> float:
        """The log-odds of the word's most significant feature, or the drift."""
        found = self.memo.get(word)
        if found is None:
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            features = [self.weights[f] for f in _features(word) if f in self.weights]
            found = self.memo[word] = max(features)[1] if features else self.drift
        return found

    def evidence(self, segments: list[tuple[int, int, float]], n_tokens: int) -> float:
        """Summed surprise, in nats, of the segments rarer than one in a clean text of this length."""
        space = math.log(self.scale * max(n_tokens, 1))
        return sum(max(0.0, self.decay * score - space) for _, _, score in segments)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * math.log1p(evidence)))))


def _features(word: str) -> list[str]:
    """The word, marked as whole, and its first letters."""
    return [f"{word}.", *(word[:n] for n in STEMS if n <= len(word))]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time.

    Only positive scores open segments, so the scan steps from one to the next.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, link
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, before[i], before[i + 1]
        link = len(stack) - 1
        while link >= 0:
            if stack[link][2] < low:
                if stack[link][3] >= high:
                    break
                start, low = stack[link][0], stack[link][2]
                del stack[link:]
                link = len(stack) - 1
            else:
                link = stack[link][4]
        stack.append((start, end, low, high, link))
    return [(s, e, float(high - low)) for s, e, low, high, _ in stack]


def segments_of(text: str | None, model: ToxicityModel) -> tuple[list[tuple[int, int, float]], int]:
    """Maximal segments of a text, as token positions, and its number of tokens."""
    tokens = TOKEN.findall((text or "").lower())
    scores = np.fromiter(map(model.score, tokens), float, len(tokens))
    return (maximal_segments(scores) if len(tokens) and scores.max() > 0 else []), len(tokens)


def _contexts(docs: DataFrame) -> DataFrame:
    """(toxic, token, context) for each distinct pair of neighbours of a token."""

    def find(batches):
        for batch in batches:
            found = set()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = ["", *TOKEN.findall((text.as_py() or "").lower()), ""]
                found.update((toxic, t, hash_pair(a, b)) for a, t, b in zip(tokens, tokens[1:], tokens[2:]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found), (pa.int32(), pa.string(), pa.int64()))],
                    ["toxic", "token", "context"])

    return docs.select("toxic", "text").mapInArrow(find, "toxic int, token string, context long").distinct()


def hash_pair(a: str, b: str) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(f"{a} {b}") >> 1


def training_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING) -> DataFrame:
    """At most ``limit`` labelled documents outside the held-out fold, chosen by a hash of their id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def train_toxicity(docs: DataFrame, labels: DataFrame, significance: float = 4.0, drift: float = -0.2,
                   purity: float = 0.75) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold.

    The prior holds as many words as the smaller class, with the frequencies of
    both together. Features with under ``purity`` of the log-odds that toxic
    texts alone would give cost as much as other words, or more. Without toxic or clean training documents nothing is
    toxic. Documents that share an id train as separate rows.
    """
    shared_dir(docs.sparkSession)
    train = training_documents(docs, labels)
    toxic, clean = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    words = _contexts(train).groupBy("token").agg(toxic.alias("a"), clean.alias("b")).checkpoint()
    n_a, n_b = (n or 0 for n in words.agg(F.sum("a"), F.sum("b")).first())
    if not (n_a and n_b):
        return ToxicityModel({}, drift, 1.0, 1.0, -30.0)
    stems = [F.when(F.length("token") >= n, F.substring("token", 1, n)) for n in STEMS]
    counts = (words.select(F.explode(F.array(F.concat("token", F.lit(".")), *stems)).alias("feature"), "a", "b")
              .where("feature is not null").groupBy("feature").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    prior = float(min(n_a, n_b))
    share = prior * (F.col("a") + F.col("b")) / (n_a + n_b)
    a, b = F.col("a") + share, F.col("b") + share
    odds = F.log(a / (n_a + prior - a)) - F.log(b / (n_b + prior - b))
    scored = counts.select("feature", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
    top = scored.where(F.abs("z") >= significance).orderBy(F.desc(F.abs("z")), "feature").limit(MAX_TOKENS).collect()
    ratio = (n_a + n_b) / prior
    pure = math.log(ratio * (ratio + 1) / 2)
    weights = {r["feature"]: (abs(r["z"]), r["odds"] if r["odds"] >= purity * pure else min(drift, r["odds"])) for r in top}
    return _calibrate(train, ToxicityModel(weights, drift, 1.0, 1.0))


def _calibrate(train: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value law on clean training documents, then the curve on all (bounded in number)."""

    def measure(batches):
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                segments, n = segments_of(text.as_py(), model)
                rows.append({"toxic": toxic, "n": n, "scores": [s for _, _, s in segments]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("n", pa.int64()),
                                                              ("scores", pa.list_(pa.float64()))]))

    rows = train.mapInArrow(measure, "toxic int, n long, scores array<double>").collect()
    chance = np.array([s for r in rows if r["toxic"] == 0 for s in r["scores"]])
    size = sum(r["n"] for r in rows if r["toxic"] == 0)
    # Chance segments have exponential scores: as many as scale * size exceed 0, and fewer by exp(-decay) a point.
    # One more segment, as high as the highest weight, keeps the law proper where clean texts have none.
    chance = np.append(chance, max((odds for _, odds in model.weights.values() if odds > 0), default=1.0))
    model = ToxicityModel(model.weights, model.drift, 1 / chance.mean(), len(chance) / max(size, 1))
    x = np.log1p([model.evidence([(0, 0, s) for s in r["scores"]], r["n"]) for r in rows])
    y = np.array([r["toxic"] for r in rows], float)
    points = np.stack([np.ones_like(x), x], 1)
    beta = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a weak ridge
        p = 1 / (1 + np.exp(-points @ beta))
        step = np.linalg.solve((points.T * (p * (1 - p))) @ points + 0.01 * np.eye(2),
                               points.T @ (y - p) - 0.01 * beta)
        beta = beta + np.clip(step, -2, 2)
    return ToxicityModel(model.weights, model.drift, model.decay, model.scale, *map(float, beta))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of every row of ``docs`` (doc_id, text).

    ``passages`` are the segments that a clean text of the same length would
    hold less than once, as positions among the text's letter runs. Null and
    empty texts have none and get the lowest score. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_TOKENS weights

    def score(batches):
        model = shared.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                segments, n = segments_of(text.as_py(), model)
                scores.append(model.probability(model.evidence(segments, n)))
                passages.append([{"start": s, "end": e, "score": x} for s, e, x in segments
                                 if model.evidence([(s, e, x)], n) > 0])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(passages, kind)], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, f"doc_id long, score double, passages {PASSAGES}")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches):
        model = shared.value
        for batch in batches:
            yield batch.filter(pa.array([model.probability(model.evidence(*segments_of(t.as_py(), model))) < threshold
                                         for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
