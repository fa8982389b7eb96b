"""Connected components of customer ids linked by shared e-mail addresses.

Links are made linear in the data: every id of an e-mail is linked to that
e-mail's smallest id (a star), never to every other id. Components are then
found with the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
in O(log^2 n) rounds whatever the chain length. Each round is a few
aggregates and joins on the edge list; its result is checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import clean_text
from strata.session import shared_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (child, parent) with child > parent, without loops or repeats."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every larger neighbour of u is linked to the smallest node around u.
    nbr = _both_ways(edges)
    low = nbr.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = nbr.where(F.col("b") > F.col("a"))
    return _normalise(larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # u and its smaller neighbours are linked to the smallest of them.
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return _normalise(moved.unionByName(centre))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, root) for every node of an edge list ``a, b``; root is the component's minimum."""
    shared_dir(edges.sparkSession)
    current = _normalise(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        # Converged when the edges form stars: every parent is a root and
        # every child has a single parent.
        hanging = current.join(current.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        shared = current.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        if hanging.isEmpty() and shared.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def customer_identity_resolution(raw_customers: DataFrame) -> DataFrame:
    """Customer ids grouped by chains of shared e-mail addresses.

    Ids are trimmed of spaces (NULL or blank ids are left out); e-mails are
    trimmed and compared without regard to case, and NULL or blank e-mails
    link nothing. ``cluster_id`` is the smallest id of the group.
    """
    rows = raw_customers.select(clean_text(F.col("customer_id")).alias("id"),
                                F.lower(clean_text(F.col("email"))).alias("email"))
    ids = rows.where(F.col("id").isNotNull()).select("id").distinct()
    linked = rows.where(F.col("id").isNotNull() & F.col("email").isNotNull()).distinct()
    hub = linked.groupBy("email").agg(F.min("id").alias("hub"))
    edges = linked.join(hub, "email").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    comp = connected_components(edges)
    labelled = ids.join(comp, ids["id"] == comp["node"], "left").select(
        F.col("id").alias("customer_id"), F.coalesce("root", "id").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
