"""Connected components of a graph of any size, using only DataFrame operations.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each round merges every node into its lowest-hashed neighbour, so any graph, even
a long chain, shrinks by a constant factor and is fully contracted in O(log n) rounds.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node linked to another by the first two columns.

    A component's id is one of its nodes and depends only on the graph. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored. A high-degree node costs one row
    per task: neighbours are aggregated before the shuffle and never collected.
    """
    with Workspace() as workspace:
        graph = workspace.store(_normalize_edges(edges))
        rounds = []
        for seed in count():
            if graph.isEmpty():
                break
            rounds.append(workspace.store(_elect_leaders(graph, seed)))
            graph = workspace.store(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(graph, "a", rounds[-1]), "b", rounds[-1]
                    )
                )
            )
        if not rounds:
            return graph.select(
                F.col("a").alias("node"), F.col("b").alias("component")
            ).limit(0)
        # Compose the leader mappings in reverse so each join is no larger than its own round.
        labels = rounds.pop()
        for prev_round in reversed(rounds):
            labels = _relabel_nodes(prev_round, "leader", labels)
            labels = labels if prev_round is rounds[0] else workspace.store(labels)
        return materialize(
            labels.select("node", F.col("leader").alias("component")), "components"
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges[0], edges[1]
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _elect_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    lookup = leaders.select(F.col("node").alias("old"), F.col("leader").alias("new"))
    joined = df.join(lookup, F.col(node_col) == F.col("old"), "left")
    return joined.withColumn(node_col, F.coalesce("new", node_col)).drop("old", "new")
