"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count grows logarithmically with graph size,
so long chains are cheap, and the edge count never increases. Neighbourhoods are aggregated and joined
back with salting, so the edges of a high-degree node are never collected in a single task.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from forecourt.operators.joins import attach_group_stats, lookup_join, salted_lookup
from forecourt.runtime import scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Each task first contracts its partition locally, in chunks
    sized by ``max_edges_in_memory``, which saves the first iterations. Each iteration is checkpointed.
    """
    edge_list = edges.toDF("node", "root").where("node != root")
    contracted = scratch.checkpoint(
        edge_list.mapInPandas(
            lambda batches: _contract_edges(batches, max_edges_in_memory),
            edge_list.schema,
        )
    )
    while not _is_star_forest(contracted):
        contracted = scratch.checkpoint(_large_star(contracted))
        contracted = scratch.checkpoint(_small_star(contracted))
    return contracted


def label_clusters(
    nodes: DataFrame, edges: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add ``cluster`` (the minimum ``label_col`` in each connected component) and ``cluster_size`` to ``nodes``."""
    roots = connected_components(edges).toDF(node_col, "_root")
    with_roots = lookup_join(nodes, roots, [node_col]).withColumn(
        "_root", coalesce("_root", node_col)
    )
    return attach_group_stats(
        with_roots, ["_root"], cluster=F.min(label_col), cluster_size=count("*")
    ).drop("_root")


def link_by_shared_key(
    memberships: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Build edges from each node to the smallest node with the same ``key_col``, avoiding all-pairs edges."""
    with_hubs = attach_group_stats(memberships, [key_col], _hub=F.min(node_col))
    return (
        with_hubs.select(node_col, "_hub")
        .where(f"`{node_col}` IS DISTINCT FROM _hub")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has exactly one root, and no root has a parent."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        roles.groupBy("id")
        .agg(expr("sum(as_node) + max(as_root) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges always point to the smaller id."""
    neighbourhoods = (
        edges.selectExpr(
            "stack(2, node, root, 0, root, root, 1) AS (root, candidate, larger)"
        )
        .groupBy("root")
        .agg(F.min("candidate").alias("smallest"), F.sum("larger").alias("larger"))
    )
    with_min_neighbour = salted_lookup(
        edges, neighbourhoods.where("larger > 0"), ["root"], "larger"
    )
    return with_min_neighbour.selectExpr("node", "smallest AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = attach_group_stats(edges, ["node"], smallest=F.min("root"))
    return with_min_neighbour.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _contract_edges(
    batches: Iterable[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch[start : start + chunk_size])
            num_edges += len(buffer[-1])
            if num_edges >= chunk_size:
                yield _to_star_forest(pd.concat(buffer))
                buffer, num_edges = [], 0
    if buffer:
        yield _to_star_forest(pd.concat(buffer))


def local_connected_components(num_nodes: int, edge_index: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory within a single task.

    Nodes are numbered 0 to ``num_nodes`` - 1, and ``edge_index`` has shape ``(2, num_edges)``.
    """
    parent = np.arange(num_nodes)
    while (np.ptp(roots := parent[edge_index], axis=0) > 0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _to_star_forest(edges: pd.DataFrame) -> pd.DataFrame:
    """Reduce the edges to one star per component, preserving connectivity."""
    codes, node_ids = pd.factorize(pd.concat([edges["node"], edges["root"]]), sort=True)
    parent = local_connected_components(len(node_ids), codes.reshape(2, -1))
    leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
    return pd.DataFrame({"node": node_ids[leaves], "root": node_ids[parent[leaves]]})
