"""Connected components of a near-duplicate graph, each labeled by its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count

from halfstar.sources.scratch import IterationCheckpoint

# In each edge, `parent` is the smaller node id.
LINK_SCHEMA = "node bigint, parent bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, as `parent`. Root nodes are omitted.

    Each iteration redirects edges from parent to grandparent (pointer jumping), repartitions them
    by node, and reduces each partition to star graphs. Path lengths halve per iteration. Each task
    emits at most one edge per node, so the root of a huge component does not become a hot key when
    repartitioning.
    """
    checkpoint = IterationCheckpoint()
    edges_df, metrics = checkpoint.replace(edges_df, n_links=count("*"))
    while metrics["n_links"] and not metrics.get("settled"):
        parents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        # Materialize this side of the join separately so that Spark can split a skewed parent key.
        joined_df = edges_df.join(
            checkpoint.alongside(parents_df), "parent", "left"
        ).select("node", "parent", "grandparent")
        partitioned_df = joined_df.repartition(
            1 + metrics["n_links"] // LINKS_PER_TASK, "node"
        )
        edges_df, metrics = checkpoint.replace(
            partitioned_df.mapInArrow(
                _reduce_partition_edges, f"{LINK_SCHEMA}, settled boolean"
            ),
            n_links=count("*"),
            settled=bool_and("settled"),
        )
    return edges_df.select("node", "parent")


def build_star_edges(nodes: np.ndarray, neighbors: np.ndarray) -> pa.RecordBatch:
    """Reduce in-memory edges to one from each non-root node to its component's smallest node."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbors]), return_inverse=True
    )
    roots = np.arange(len(node_ids))
    src, dst = np.split(endpoints, 2)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
    is_child = node_ids[roots] != node_ids
    return pa.record_batch(
        {"node": node_ids[is_child], "parent": node_ids[roots[is_child]]}
    )


def _reduce_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star graphs.

    `settled` flags convergence: every node had exactly one parent and no grandparent.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = edges["node"]
    parents = pc.coalesce(edges["grandparent"], edges["parent"])
    stars = build_star_edges(nodes.to_numpy(), parents.to_numpy())
    converged = edges["grandparent"].null_count == len(edges) and len(stars) == len(
        nodes.unique()
    )
    yield stars.append_column("settled", pa.repeat(converged, len(stars)))
