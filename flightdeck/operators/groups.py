"""Connected components of an undirected graph given as an edge list.

The edges are rewired until each component is a star around its smallest
vertex. Every round has two steps: each vertex first connects its larger
neighbours to the smallest vertex it knows, then does the same with itself and
its smaller neighbours. Both keep the components and shorten the paths, so a
long chain takes a number of rounds that grows with the logarithm of its
length. The loop ends when a round changes no edge.

The smallest neighbours are stored before they are joined back to the edges.
Both sides of the join then start with a shuffle, and adaptive execution splits
the edges of a vertex that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import Scratch


def _rewired(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Add to each edge the smallest vertex among ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(scratch.store(lowest, name), "a").select("a", "b", "low")


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and a hash sum that tells two edge sets apart."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns: vertex, component (the smallest vertex id in its component).

    Loops, repeated edges and edges with a null end add nothing; a vertex that
    has only such edges is not returned.
    """
    scratch = Scratch(edges.sparkSession, "components")
    # An edge points from its larger vertex a to its smaller vertex b.
    down = scratch.store(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .distinct(),
        "edges-0",
    )
    before, now, turn = None, _fingerprint(down), 0
    while now != before:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = scratch.store(
            _rewired(both, scratch, f"lowest-{turn}")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct(),
            f"larger-{turn}",
        )
        smaller = _rewired(larger, scratch, f"low-{turn}")
        down = scratch.store(
            smaller.where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .distinct(),
            f"edges-{turn + 1}",
        )
        for name in ("edges", "lowest", "larger", "low"):
            scratch.remove(f"{name}-{turn}")
        before, now, turn = now, _fingerprint(down), turn + 1
    members = down.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    centers = down.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return members.unionByName(centers)


def companion_groups(pairs: DataFrame) -> DataFrame:
    """Groups of passengers linked through any chain of pair rows.

    Columns: passenger_id, group_id (smallest id of the group), group_size.
    """
    members = connected_components(pairs, "passenger1_id", "passenger2_id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = Scratch(pairs.sparkSession, "group-sizes").store(sizes, "sizes")
    return members.join(sizes, "component").select(
        F.col("vertex").alias("passenger_id"), F.col("component").alias("group_id"), "group_size"
    )
