"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.execution import for_skewed_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in an edge list with long columns `node` and `other`.

    Each component is labelled with one of its node ids. Each iteration merges every node into the node with the lowest
    random rank within two hops, so stars collapse immediately and paths shrink by a constant factor. Iterations use
    joins and aggregations with map-side combine, so no task or list ever holds all neighbours of a node.
    """
    edges = _symmetrize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        rank = F.xxhash64(F.lit(len(contractions)), "component")
        label = F.min_by("component", rank).alias("component")
        endpoints = edges.select(
            "other", F.explode(F.array("node", "other")).alias("component")
        )
        two_hop = (
            edges.join(for_skewed_join(endpoints.groupBy("other").agg(label)), "other")
            .groupBy("node")
            .agg(label)
        )
        contractions.append(node_labels := materialize(two_hop, "contraction"))
        edges = _symmetrize_edges(
            edges.filter(F.col("node") < F.col("other"))
            .join(node_labels, "node")
            .join(node_labels.toDF("other", "other_component"), "other")
            .select(
                F.col("component").alias("node"),
                F.col("other_component").alias("other"),
            )
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = contraction.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return materialize(
        non_loop_edges.select(
            F.inline(F.array(F.struct("node", "other"), reverse))
        ).distinct(),
        "links",
    )
