"""Connected components of a graph given as a DataFrame of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import materialize_coalesced


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column DataFrame of undirected edges.

    Each component is labelled with the id of one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each iteration merges every node into its neighbour with the smallest
    hash, using a new salt each time. The graph shrinks by a constant factor even along a chain, so the
    number of iterations is logarithmic. High-degree nodes are only aggregated or joined; their
    neighbours are never collected into a list.

    The first iteration picks the smallest neighbour id instead, so a star whose hub has the smallest
    id converges in one iteration.
    """
    edges = materialize_coalesced(edges.toDF("a", "b"))
    mappings = []
    for salt in count():
        endpoints = F.array("a", "b")
        incident_edges = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        representative = (
            F.min_by("neighbour", F.xxhash64(F.lit(salt), "neighbour"))
            if salt
            else F.min("neighbour")
        )
        mapping = materialize_coalesced(
            incident_edges.select("node", F.explode("ends").alias("neighbour"))
            .groupBy("node")
            .agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = materialize_coalesced(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse joins the full node list only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
