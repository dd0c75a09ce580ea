"""Connected components of a graph, computed per tenant.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the large-star
and small-star operations alternate until every component is a star centred on its minimum node.
Between iterations, each task contracts its local edges with union-find, which immediately
resolves any component that fits in one partition.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, explode_variants
from leadline.operators.joins import with_group_totals
from leadline.session import checkpoint


def connected_components(
    edges: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Label each node with the minimum node of its component.

    ``edges`` has the non-null columns ``tenant``, ``node`` and ``peer``. The result has
    ``tenant``, ``node`` and ``component`` for every node except each component's minimum. Callers
    that know the edge count can set ``num_partitions``; fewer partitions need fewer iterations.
    """
    forest = _contract_partitions(_canonicalize_edges(edges), num_partitions)
    while not _is_star_forest(forest):
        forest = _contract_partitions(
            _small_star(checkpoint(_large_star(forest))), num_partitions
        )
    return forest.withColumnRenamed("peer", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger to its smaller node, and deduplicate."""
    return (
        edges.where("node <> peer")
        .selectExpr(
            "tenant", "greatest(node, peer) AS node", "least(node, peer) AS peer"
        )
        .distinct()
    )


def _with_min_peer(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["tenant", "node"], "peer", "min(peer) AS least_peer"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directions = [{"node": "node", "peer": "peer"}, {"node": "peer", "peer": "node"}]
    return (
        _with_min_peer(edges.selectExpr("tenant", explode_variants(directions)))
        .where("peer > node")
        .selectExpr("tenant", "peer AS node", "least(node, least_peer) AS peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = [
        {"node": "node", "peer": "least_peer"},
        {"node": "peer", "peer": "least_peer"},
    ]
    return _canonicalize_edges(
        _with_min_peer(edges).selectExpr("tenant", explode_variants(new_edges))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = [
        {"node": "node", "points": "true"},
        {"node": "peer", "points": "false"},
    ]
    return (
        edges.selectExpr("tenant", explode_variants(endpoints))
        .groupBy("tenant", "node")
        .agg(*exprs("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame, num_partitions: int | None) -> DataFrame:
    """Replace each partition's edges with stars that preserve connectivity."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        for batch in batches:
            for tenant, node, peer in batch.itertuples(index=False):
                min_root, max_root = sorted(
                    (find_root((tenant, node)), find_root((tenant, peer)))
                )
                if min_root != max_root:
                    parents[max_root] = min_root
        star_edges = [(*node, find_root(node)[1]) for node in parents]
        if star_edges:
            yield pd.DataFrame(star_edges, columns=["tenant", "node", "peer"])

    partitioned_edges = edges.repartitionByRange("tenant", "peer", "node")
    if num_partitions:
        partitioned_edges = partitioned_edges.coalesce(num_partitions)
    return checkpoint(partitioned_edges.mapInPandas(union_find, edges.schema))
