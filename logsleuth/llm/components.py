"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsleuth.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``, of type long).

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest
    one, then its smaller neighbours do.  Both keep the components and never add edges, and the number of rounds
    grows with the logarithm of a component's size.  Each round is written to the shared checkpoint
    folder, so a lost executor costs one round at most.  Returns ``node`` and ``component`` for every node
    that is not the smallest of its component; edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = _ordered(edges).checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).toDF("node", "near")
        # Larger neighbours of each node go to the smallest of the node and its neighbours.
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        edges = _ordered(both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")))
        # Smaller neighbours of each node, and the node itself, go to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = _ordered(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))).checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
