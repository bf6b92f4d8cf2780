"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component, its root.

    ``links`` has two long columns, ``a`` and ``b``.  The result has one row
    per node that occurs in a link between different nodes: ``node``, ``root``.

    Every round merges each node into the neighbour (or itself) with the
    smallest random priority and keeps only the links between merged nodes,
    so the graph shrinks by a constant share per round whatever its shape.
    The minimum is pre-aggregated before the shuffle, so a node with very many
    links is no hot spot.  Each round is written to the shared folder.
    """
    one_way = links.where("a != b").select("a", "b")
    edges = materialize(one_way.union(one_way.select("b", "a")).distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        priority = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(rounds))).alias("p"),
                                      F.col(c).alias("n"))
        best = edges.groupBy("a").agg(F.min(priority("b")).alias("best"))
        parents = materialize(
            best.select(F.col("a").alias("node"),
                        F.least("best", priority("a"))["n"].alias("root")), "parents")
        rounds.append(parents)
        left = parents.toDF("a", "ra")
        right = parents.toDF("b", "rb")
        edges = materialize(edges.join(left, "a").join(right, "b")
                            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
                            .where("a != b").distinct(), "links")
    if not rounds:
        return edges.toDF("node", "root")
    roots = rounds[0]
    for later in rounds[1:]:
        roots = (roots.join(later.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return roots
