"""Connected components of an edge table that may be far larger than memory.

Every round hangs each node on the node with the smallest hash within two
steps of it, then replaces both ends of every edge by what they hang on and
drops edges that have become loops.  Stars vanish in one round.  The hash
changes each round, so long chains shrink by a constant share of their nodes
per round whatever their ids are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.session import checkpoint_dir


def _hashed(node: str, turn: Column) -> Column:
    return F.struct(F.xxhash64(node, turn).alias("hash"), F.col(node).alias("node"))


def _smallest(node: str, turn: Column) -> Column:
    return F.min(_hashed(node, turn))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``: bigint).

    Two nodes have the same root exactly when a path joins them.  Nodes that
    only have edges to themselves, and NULL ends, are left out.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    parents = []
    while not edges.isEmpty():
        turn = F.lit(len(parents))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # A neighbour's neighbours include the node itself.
        near = both.groupBy("a").agg(_smallest("b", turn).alias("best"))
        near = near.select(
            F.col("a").alias("b"), F.least(F.col("best"), _hashed("a", turn))["node"].alias("near")
        )
        parent = (
            both.join(near, "b").groupBy(F.col("a").alias("node"))
            .agg(_smallest("near", turn)["node"].alias("parent")).checkpoint()
        )
        parents.append(parent)
        left = parent.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parent.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = (
            edges.join(left, "a").join(right, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct().checkpoint()
        )
    if not parents:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = parents.pop().withColumnRenamed("parent", "root")
    while parents:
        above = roots.select(F.col("node").alias("parent"), "root")
        roots = (
            parents.pop().join(above, "parent", "left")
            .select("node", F.coalesce("root", "parent").alias("root"))
        )
    return roots
