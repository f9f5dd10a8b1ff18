"""Distributed connected components for similarity graphs too large for a single task or machine."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillsight.llm.batching import map_groups
from tillsight.session import checkpoint_with_shuffle_cleanup

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_CHUNK = 500_000


def find_local_roots(
    num_nodes: int, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. num_nodes - 1``, using union-find over edge batches."""
    parents = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        current = parents[nodes]
        while not np.array_equal(ancestors := parents[current], current):
            parents[current] = parents[ancestors]
            current = parents[current]
        parents[nodes] = current
        return current

    for left, right in links:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(parents, left, right)
    return find_roots(np.arange(num_nodes))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of edges with one star graph per local component, centred on its smallest node."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_index = np.unique(endpoints, return_inverse=True)
    parents = nodes[find_local_roots(len(nodes), [np.split(node_index, 2)])]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node that has an edge.

    Each edge in ``links`` has a ``node`` and a smaller ``parent``. In each iteration, every task contracts its edges to
    stars, then every edge is repointed from its parent to that parent's smallest parent. The edge count never grows.
    Edges are grouped only by their larger endpoint, so the centre of a large star does not become a hot key.
    """
    while True:
        links = checkpoint_with_shuffle_cleanup(
            map_groups(
                links.select("node", "parent"),
                "node",
                _contract_to_stars,
                EDGE_SCHEMA,
                EDGES_PER_CHUNK,
            )
        )
        min_parent = F.min("parent")
        roots_df = checkpoint_with_shuffle_cleanup(
            links.groupBy("node").agg(
                min_parent.alias("root"), (min_parent < F.max("parent")).alias("forked")
            )
        )
        two_hop_df = links.join(
            roots_df.selectExpr("node AS parent", "root AS grandparent"),
            "parent",
            "left",
        )
        unconverged_df = (
            two_hop_df.filter("grandparent IS NOT NULL")
            .select("node")
            .union(roots_df.filter("forked").select("node"))
        )
        if not unconverged_df.count():
            return roots_df.select("node", "root")
        links = two_hop_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def with_component_representatives(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each node's component. ``nodes_df`` must be unique on ``node``."""
    components_df = nodes_df.join(connected_components(links), "node", "left")
    components_df = checkpoint_with_shuffle_cleanup(
        components_df.withColumn("root", coalesce("root", "node"))
    )
    # Checkpoint both sides so the join reads plain shuffles, which lets AQE split the skew from a giant component.
    representatives_df = checkpoint_with_shuffle_cleanup(
        components_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    return components_df.join(representatives_df, "root").drop("root")
