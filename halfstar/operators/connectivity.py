"""K-core and connected components of the bipartite user-item rating graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    log10,
    max_by,
    when,
    xxhash64,
)

from halfstar.operators.cleaning import PAIR_KEY
from halfstar.operators.cooccurrence import ITEM_PAIR, both_ways
from halfstar.operators.reshape import explode_cases
from halfstar.operators.skew import Lookup, count_by
from halfstar.sources.buckets import (
    BUCKET,
    bucket_filter,
    cluster_by_bucket,
    with_bucket_column,
)
from halfstar.sources.scratch import IterationCheckpoint, materialize

_NODE_KEY = ["side", "id"]


def find_k_core(
    ratings: DataFrame, min_items: int = 20, min_users: int = 5
) -> DataFrame:
    """Find the largest subgraph with at least `min_items` items per user and `min_users` per item.

    Nodes below their minimum degree are pruned until convergence, with no iteration limit. Edges
    are materialized once, bucketed by each endpoint. Each iteration reads only the buckets of the
    nodes it prunes, and subtracts their edges from the degrees of their neighbors.
    """
    user, item = map(col, PAIR_KEY)
    endpoints = {
        "user": {"id": user, "other_id": item},
        "item": {"id": item, "other_id": user},
    }
    directed_edges = (
        ratings.select(*PAIR_KEY).distinct().select(explode_cases("side", endpoints))
    )
    directed_edges = materialize(
        cluster_by_bucket(with_bucket_column(directed_edges, *_NODE_KEY))
    )
    edge_counts = directed_edges.groupBy(*_NODE_KEY, BUCKET).agg(
        F.count("*").alias("n_links")
    )
    degrees = Lookup.build(edge_counts, _NODE_KEY, "n_links")
    checkpoint = IterationCheckpoint()

    is_user = col("side") == "user"
    is_low_degree = col("n_links") < when(is_user, min_items).otherwise(min_users)
    other_side = when(is_user, "item").otherwise("user")
    neighbor_key = other_side.alias("side"), col("other_id").alias("id")
    nodes = degrees.rows
    affected_buckets = collect_set(when(is_low_degree, col(BUCKET)))
    while True:
        nodes, metrics = checkpoint.replace(nodes, buckets=affected_buckets)
        if not metrics["buckets"]:
            return nodes.drop(BUCKET)
        bucket_edges = directed_edges.where(bucket_filter(metrics["buckets"]))
        pruned_edges = degrees.with_rows(nodes.where(is_low_degree)).attach_to(
            bucket_edges, "left_semi"
        )
        nodes = nodes.where(~is_low_degree).join(
            pruned_edges.groupBy(*neighbor_key).count(), _NODE_KEY, "left"
        )
        updated_degree = col("n_links") - coalesce("count", lit(0))
        nodes = nodes.select(*_NODE_KEY, BUCKET, updated_degree.alias("n_links"))


def find_item_components(ratings: DataFrame) -> DataFrame:
    """Return each item's connected component, identified by its smallest item id, and its size.

    Each user is merged into their most rated item, which leaves a much smaller item graph with
    the same components. That graph is contracted until it has no edges.
    """
    edges = ratings.select(*PAIR_KEY)
    item_degrees = count_by(edges, "item_id", "n_links")
    user_targets = (
        item_degrees.attach_to(edges)
        .groupBy("user_id")
        .agg(F.count("*").alias("n"), max_by("item_id", "n_links").alias("other_id"))
    )
    users = Lookup.build(user_targets, ["user_id"], "n")
    labels = _contract(users.attach_to(edges).select(*ITEM_PAIR))

    user_counts = users.rows.groupBy(col("other_id").alias("item_id")).agg(
        F.count("*").alias("users")
    )
    labeled_items = materialize(
        item_degrees.rows.join(user_counts, "item_id", "left")
        .join(labels, "item_id", "left")
        .select("item_id", "users", coalesce("label", "item_id").alias("label"))
    )
    components = labeled_items.groupBy("label").agg(
        F.min("item_id").alias("component_id"),
        F.count("*").alias("n_items"),
        F.sum("users").alias("n_users"),
    )
    return (
        Lookup.build(components, ["label"], "n_items")
        .attach_to(labeled_items)
        .drop("label", "users")
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Label each node with a representative node of its component. Isolated nodes are omitted.

    At each level, every node merges into the best connected node among itself and its neighbors,
    with tie-breaking reseeded per level. Hubs absorb most of the graph at once, and even a path
    graph loses a third of its nodes per level, so the number of levels is logarithmic in the length
    of the longest path.
    """
    levels, checkpoint = [], IterationCheckpoint()
    for seed in count():
        canonical_edges = edges.where(col("item_id") != col("other_id")).select(
            least(*ITEM_PAIR).alias("item_id"), greatest(*ITEM_PAIR).alias("other_id")
        )
        edges, metrics = checkpoint.replace(
            canonical_edges.distinct(), n_edges=F.count("*")
        )
        if metrics["n_edges"] == 0:
            break
        merges = _merge_targets(both_ways(edges), seed)
        levels.append(merges.rows)
        item_targets = merges.select("target")
        other_targets = item_targets.renamed(item_id="other_id", target="other_target")
        edges = other_targets.attach_to(item_targets.attach_to(edges)).select(
            "target", "other_target"
        )
        edges = edges.toDF(*ITEM_PAIR)

    labels = edges.toDF("item_id", "label")
    for merges in reversed(levels):
        target_labels = merges.join(
            labels.withColumnRenamed("item_id", "target"), "target", "left"
        )
        labels = target_labels.select(
            "item_id", coalesce("label", "target").alias("label")
        )
    return labels


def _merge_targets(directed_edges: DataFrame, seed: int) -> Lookup:
    degrees = count_by(directed_edges, "other_id", "degree")
    self_loops = degrees.rows.withColumn("item_id", col("other_id"))
    candidates = degrees.attach_to(directed_edges).unionByName(self_loops)
    targets = candidates.groupBy("item_id").agg(
        F.count("*").alias("n"), max_by("other_id", _priority(seed)).alias("target")
    )
    return Lookup.build(targets, ["item_id"], "n")


def _priority(seed: int) -> Column:
    """Return the order of magnitude of a node's degree, plus a pseudo-random tie-breaker."""
    return floor(log10("degree")) + xxhash64("other_id", lit(seed)) / 2.0**64
