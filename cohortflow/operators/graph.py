"""Connected components of a link graph, for transitive record linkage.

Components are found by alternating two rewrites of the edge list.  In the first,
every node hands its greater neighbours to the least node it knows; in the second,
it does so with its smaller neighbours.  Long chains halve with each round, so the
number of rounds grows with the logarithm of the longest chain, and the loop ends
only when the edges no longer change.  A round is aggregates with a map-side combine
and joins against one row per node, so a hub with very many links is never gathered
in one task.  Once few links are left, dealing them out costs far more time and memory than
rewriting them, so a list of at most ``FEW`` links stays in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import cut_lineage


#: Links that are rewritten without a shuffle; longer lists are always dealt out.
FEW = 20_000


def _hand_over_greater(edges: DataFrame, few: bool = False) -> DataFrame:
    both = _together(edges.union(edges.select("lo", "hi")).toDF("a", "b"), few)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.filter("b > a").join(F.broadcast(least) if few else least, "a")
            .select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct())


def _hand_over_smaller(edges: DataFrame, few: bool = False) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(F.broadcast(least) if few else least, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return _together(moved.union(least.select("hi", F.col("m").alias("lo"))), few).distinct()


def _together(rows: DataFrame, few: bool) -> DataFrame:
    return rows.coalesce(1) if few else rows


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) of every node with a link; ``component`` is its least reachable node.

    ``edges`` may hold repeats, both directions and self-links; NULL ends are ignored.
    Nodes without a link to another node get no row.
    """
    a, b = F.col(left), F.col(right)
    e = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    seen = None
    while True:
        mark = e.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                e.select("lo", "lo")).distinct()
        seen = mark
        few = mark[0] <= FEW
        e = cut_lineage(_hand_over_smaller(_hand_over_greater(e, few), few))


def connected_groups(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, group): ``group`` is the least node id connected to it through shared keys.

    ``memberships`` holds one row per (node, key); a node with no key row must
    still appear once with a NULL key so it becomes its own group.  The nodes of a key
    are linked to the least of them, never to each other.
    """
    m = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    least = m.filter(F.col("k").isNotNull()).groupBy("k").agg(F.min("n").alias("first"))
    found = connected_components(m.join(least, "k").select("n", "first"), "n", "first")
    return (m.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("group")))
