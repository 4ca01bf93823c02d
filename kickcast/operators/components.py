"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record, explode_structs
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize, materialize_measured


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbors.
    The graph shrinks by a constant fraction each time, so long chains take O(log n) iterations.
    Neighbors of high-degree nodes are aggregated, never collected. Self-loops are ignored.
    """
    src, dst = (F.col(name) for name in links.columns)
    both_directions = [record(node=src, neighbour=dst), record(node=dst, neighbour=src)]
    edges = links.select(explode_structs(both_directions))
    contractions = []
    while True:
        edges = edges.filter(F.col("node") != F.col("neighbour")).distinct()
        edges, metrics = materialize_measured(edges, rows=F.count("*"))
        if not metrics["rows"]:
            break
        contractions.append(materialize(_min_neighbors(edges, salt=len(contractions))))
        edges = (
            edges.join(contractions[-1].toDF("node", "new_node"), "node")
            .join(contractions[-1].toDF("neighbour", "new_neighbour"), "neighbour")
            .select(
                F.col("new_node").alias("node"),
                F.col("new_neighbour").alias("neighbour"),
            )
        )

    labels = edges.toDF("node", "component").limit(0)
    for contraction in reversed(contractions):
        parent_labels = labels.toDF("merged", "component")
        labels = contraction.join(parent_labels, "merged", "left").select(
            "node", F.coalesce("component", "merged").alias("component")
        )
    return labels


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with the minimum node and size of its connected component."""
    members = materialize(
        nodes.join(connected_components(links), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    # Materialize both sides so Spark can split the skewed join when one component has most nodes.
    return members.join(materialize(component_stats), "component").drop("component")


def find_conflicting_nodes(
    nodes: DataFrame, links: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each ``node`` that shares a slot with another node in its connected component.

    ``slots`` contains distinct ``node`` and ``slot`` pairs. Dropping the returned nodes' links
    leaves no component with a duplicate slot.
    """
    component_slots = materialize(
        slots.join(label_components(nodes, links).filter("group_size > 1"), "node")
    )
    duplicate_slots = prepare_for_skew_join(
        component_slots.groupBy("group_name", "slot").count().filter("count > 1")
    )
    return materialize(
        component_slots.join(duplicate_slots, ["group_name", "slot"])
        .select("node")
        .distinct()
    )


def drop_links_with_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop rows of the two-column ``links`` that have either endpoint in ``nodes``."""
    filtered = links
    for endpoint_col in links.columns:
        filtered = filtered.join(nodes.toDF(endpoint_col), endpoint_col, "left_anti")
    return filtered.select(links.columns)


def _min_neighbors(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return record(hash=F.xxhash64(column, F.lit(salt)), node=F.col(column))

    min_key = F.least(F.min(sort_key("neighbour")), sort_key("node"))
    return edges.groupBy("node").agg(min_key["node"].alias("merged"))
