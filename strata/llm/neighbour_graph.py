"""Nearest vectors by beam search in robustly pruned graphs (Subramanya et al., "DiskANN", 2019).

Vectors are dealt into shards of bounded size, and each shard gets a directed
graph. A vector's candidates are what a greedy search for it meets; pruning
keeps a candidate unless a nearer kept one lies closer to it by a factor, so
edges lead in diverse directions. Graphs are built once and stored; every
query then searches every shard, in blocks of bounded size, and the best
results are merged. Equal vectors are one node, which stands for all
their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8_000
BLOCK_QUERIES = 8_000
DEGREE = 32
BEAM = 64
RELAX = 1.2


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes met on the way to each query (unit vectors), nearest first; -1 fills up.

    All queries step together: each expands its nearest node not yet expanded.
    """
    rows = np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(vectors)), bool)  # the last row of vectors stands for missing edges
    seen[:, -1] = seen[:, start] = True
    ids[:, 0], near[:, 0], open_[:, 0] = start, queries @ vectors[start], True
    while len(rows):
        pick = np.where(open_[rows], near[rows], -np.inf).argmax(1)
        active = open_[rows, pick]
        rows, pick = rows[active], pick[active]
        if not len(rows):
            break
        open_[rows, pick] = False
        new = edges[ids[rows, pick]]
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        score = np.where(fresh, np.einsum("qd,qkd->qk", queries[rows], vectors[new]), -np.inf).astype(np.float32)
        all_near = np.concatenate([near[rows], score], 1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], new], 1), best, 1)
        near[rows] = np.take_along_axis(all_near, best, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], 1), best, 1)
    return np.where(np.isfinite(near), ids, -1)


def robust_prune(vectors: np.ndarray, node: int, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """At most ``degree`` of the candidates, nearest first, each nearer to the node than, relaxed, to those before it."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != node)])
    points = vectors[candidates]
    apart = 1 - points @ vectors[node]
    order = np.argsort(apart, kind="stable")
    candidates, apart, between = candidates[order], apart[order], 1 - points[order] @ points[order].T
    alive, kept = np.ones(len(candidates), bool), []
    for i in range(len(candidates)):
        if alive[i]:
            kept.append(candidates[i])
            if len(kept) == degree:
                break
            alive &= relax * between[i] > apart
    return np.array(kept, np.int64)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """Edges (missing ones: the number of vectors) and the start node of the graph over unit vectors."""
    n = len(vectors)
    edges = np.full((n + 1, degree), n)
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    start = int((vectors @ vectors.mean(0)).argmax())
    rest = np.random.default_rng(n).permutation(n)
    rest, low, step = rest[rest != start], 0, 1
    while low < len(rest):  # batches double in size, so each searches a graph at least as large
        batch = rest[low:low + step]
        found = beam_search(padded, edges, start, vectors[batch], beam)
        back: dict[int, list[int]] = {}
        for node, candidates in zip(batch.tolist(), found):
            kept = robust_prune(vectors, node, candidates, degree, relax)
            edges[node, :len(kept)] = kept
            for other in kept.tolist():
                back.setdefault(other, []).append(node)
        for node, new in back.items():
            old = edges[node][edges[node] < n]
            merged = np.union1d(old, new)
            if len(merged) > degree:
                merged = robust_prune(vectors, node, merged, degree, relax)
            edges[node] = n
            edges[node, :len(merged)] = merged
        low, step = low + len(batch), min(2 * step, 512)
    return edges, start


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector and id are not null and whose components are finite and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def _store_graph(table: pa.Table) -> pa.Table:
    """The graph of one shard (shard, ids, embedding) as one row."""
    vectors = np.array(table["embedding"].combine_chunks().flatten()).reshape(len(table), -1)
    edges, start = build_graph((vectors / np.sqrt((vectors ** 2).sum(1))[:, None]).astype(np.float32))
    return pa.table({"shard": table["shard"][:1], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                     "vectors": pa.array([vectors.tobytes()]), "edges": pa.array([edges.astype(np.int32).tobytes()]),
                     "start": pa.array([start], pa.int32())})


def _search_graph(k: int, beam: int):
    """The ``k`` best ids of one stored graph for each query of a block."""

    def search(graph: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(graph) and len(questions):
            ids, start = graph["ids"][0].as_py(), graph["start"][0].as_py()
            stored = np.frombuffer(graph["vectors"][0].as_py()).reshape(len(ids), -1)
            edges = np.frombuffer(graph["edges"][0].as_py(), np.int32).reshape(len(ids) + 1, -1)
            names = questions["query_id"].to_pylist()
            asked = np.array(questions["embedding"].combine_chunks().flatten()).reshape(len(names), -1)
            norms, lengths = np.sqrt((stored ** 2).sum(1)), np.sqrt((asked ** 2).sum(1))
            padded = np.concatenate([stored / norms[:, None], np.zeros((1, stored.shape[1]))]).astype(np.float32)
            for low in range(0, len(asked), 512):
                part = slice(low, low + 512)
                near = beam_search(padded, edges, start, (asked[part] / lengths[part, None]).astype(np.float32), beam)
                for name, query, length, nodes in zip(names[part], asked[part], lengths[part], near):
                    nodes = nodes[nodes >= 0]
                    scores = (stored[nodes] * query).sum(1) / (norms[nodes] * length)
                    best = sorted((-s, i) for s, node in zip(scores.tolist(), nodes) for i in ids[node] if i != name)[:k]
                    found += [(name, i, -s) for s, i in best]
        columns = zip(*found) if found else [[]] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns,
                                                              (pa.int64(), pa.int64(), pa.float64()))})
    return search


def numbers(n: int) -> Column:
    """One row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def query_blocks(asked: DataFrame, shards: int, blocks: int) -> DataFrame:
    """(shard, block, query_id, embedding): every query once for each shard, dealt into blocks by hash."""
    return asked.select(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int").alias("block"),
                        F.col("vec_id").alias("query_id"), "embedding", numbers(shards).alias("shard"))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5, shard_vectors: int = SHARD_VECTORS,
                    beam: int = BEAM, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest found among the other ids of ``embeddings``.

    Both tables have vec_id and embedding, of equal lengths. The score is the
    cosine of the vectors as stored, in double precision; ties go to the
    smaller id. Unusable vectors take no part. A repeated id counts once for
    each different vector. Other columns are ignored.
    """
    rows = usable_vectors(embeddings)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    # A query needs no more than k + 1 of the ids of one vector, the smallest: itself and k others.
    members = (rows.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
               .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint())
    shards = max(1, math.ceil(members.count() / shard_vectors))
    asked = usable_vectors(queries).distinct()
    blocks = max(1, math.ceil(asked.count() / block_queries))
    graphs = (members.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "ids", "embedding")
              .groupBy("shard").applyInArrow(
                  _store_graph, "shard int, ids array<array<long>>, vectors binary, edges binary, start int").checkpoint())
    found = (graphs.withColumn("block", numbers(blocks)).groupBy("shard", "block")
             .cogroup(query_blocks(asked, shards, blocks).groupBy("shard", "block"))
             .applyInArrow(_search_graph(k, beam), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))
