"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from regilink.operators.joins import skew_safe_join
from regilink.sources.scratch import materialize


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader to merge into, chosen within two hops by seeded hash rank.

    Each node points to its lowest-ranked neighbour, then follows that neighbour's pointer if it
    leads to a lower rank. The second hop contracts a star or a complete subgraph in one iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    pointers = (
        edges.toDF("node", "first")
        .unionByName(edges.toDF("first", "node"))
        .groupBy("node")
        .agg(F.min(hash_rank("first"))["node"].alias("first"))
    )
    pointers = materialize(pointers, "steps")
    leader = least(hash_rank("first"), hash_rank("second"))["node"].alias("component")
    return pointers.join(pointers.toDF("first", "second"), "first").select(
        "node", leader
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in the edge list (``a``, ``b``).

    A component's id is one of its node ids. Each iteration shrinks the graph by a constant factor,
    so even a long chain takes O(log n) iterations, and fully contracted components are dropped
    immediately. Edges of high-degree nodes are aggregated map-side before the shuffle, so they are
    never collected in a single task.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    leader_maps: list[DataFrame] = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(
            materialize(_assign_leaders(edges, seed=len(leader_maps)), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "edges")

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        final_labels = labels.toDF("component", "final")
        labels = skew_safe_join(leaders, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
