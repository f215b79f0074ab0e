"""Exact Hamming-distance self-join using a Gray-order hierarchical index.

Codes that are adjacent in Gray order share most of their leading bits. Each index node covers a
contiguous range of that order and stores the bits common to all its codes as a mask and a pattern.
The masked bits in which two patterns differ give a lower bound on the distance between their
codes. This bound never decreases with depth, so a node pair that exceeds the threshold is pruned
with all code pairs below it (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

With a single ordering, the number of candidate pairs per node would grow as a power of the depth.
The index therefore uses `max_distance + 1` orderings, each with a different segment of the code
rotated to the front. Codes within `max_distance` match on at least one segment, so each ordering
also prunes pairs that differ in its leading segment and leaves them to another ordering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
)

from halfstar.llm.components import LINK_SCHEMA, build_star_edges
from halfstar.llm.tasks import batch_by_weight
from halfstar.sources.scratch import materialize

CODES_PER_BLOCK = 1 << 16
# Caps the block-level index, which has one leaf per block. Above 17 billion codes, blocks grow.
MAX_BLOCKS = 1 << 18
NODE_PAIRS_PER_STEP = 1 << 16
LINKS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Nodes:
    """One index level, storing the bits that are 1 and the bits that are 0 in all of a node's codes.

    A node's mask is `ones | zeros`, and its pattern is `ones`.
    """

    ones: np.ndarray
    zeros: np.ndarray

    def tree(self) -> list["Nodes"]:
        """Build a binary tree over these nodes and return its levels from leaves to root."""
        levels = [self]
        while len((top := levels[-1]).ones) > 1:
            pair_starts = np.arange(0, len(top.ones), 2)
            shared_bits = (
                np.bitwise_and.reduceat(bits, pair_starts)
                for bits in (top.ones, top.zeros)
            )
            levels.append(Nodes(*shared_bits))
        return levels


def find_candidate_leaf_pairs(
    left: list[Nodes], right: list[Nodes], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of leaf pairs that may be within `max_distance` and share the leading segment.

    Both trees are traversed together, depth first, to bound memory usage.
    """
    trailing_bits = np.uint64(64 - _segment_bits(max_distance))
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, len(right) - 1, root)]
    while stack:
        left_level, a, right_level, b = stack.pop()
        left_nodes = left[left_level]
        right_nodes = right[right_level]
        diff_bits = (left_nodes.ones[a] & right_nodes.zeros[b]) | (
            left_nodes.zeros[a] & right_nodes.ones[b]
        )
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= diff_bits >> trailing_bits == 0
        a, b = a[is_candidate], b[is_candidate]
        if left_level == right_level == 0:
            yield a, b
            continue
        if left_level >= right_level:
            left_level -= 1
            a, b = _expand_children(a, b, left[left_level])
        else:
            right_level -= 1
            b, a = _expand_children(b, a, right[right_level])
        for start in range(0, len(a), NODE_PAIRS_PER_STEP):
            batch_slice = slice(start, start + NODE_PAIRS_PER_STEP)
            stack.append((left_level, a[batch_slice], right_level, b[batch_slice]))


def build_hamming_edges(codes: DataFrame, n_codes: int, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all code pairs within `max_distance`.

    `codes` has `n_codes` rows, each with a distinct 64-bit `code` and a `node`. Each task reduces
    its matching pairs to star graphs, so a dense cluster yields about one edge per code.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocks = _build_gray_blocks(codes, n_codes, max_distance)
    pairs = materialize(_find_candidate_block_pairs(blocks, max_distance))
    for side in ("left", "right"):
        side_blocks = blocks.select("order", "block", "codes", "nodes")
        side_blocks = side_blocks.toDF("order", side, f"{side}_codes", f"{side}_nodes")
        pairs = pairs.join(side_blocks.hint("shuffle_hash"), ["order", side])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from _find_edges_between_blocks(
                    *(cell.values.to_numpy() for cell in row), max_distance
                )

    paired_blocks = pairs.select(
        "left_codes", "left_nodes", "right_codes", "right_nodes"
    )
    return paired_blocks.mapInArrow(find_edges, LINK_SCHEMA)


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, starting at the minimum long value."""

    def xor_shift(bits: Column, shift: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftrightunsigned", bits, shift))

    return aggregate(lit([1, 2, 4, 8, 16, 32]), code, xor_shift).bitwiseXOR(
        lit(-(1 << 63))
    )


def _segment_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _expand_children(
    parents: np.ndarray, paired_indices: np.ndarray, level: Nodes
) -> tuple[np.ndarray, ...]:
    children = (2 * parents[:, None] + (0, 1)).ravel()
    in_bounds = children < len(level.ones)
    return children[in_bounds], paired_indices.repeat(2)[in_bounds]


def _build_gray_blocks(codes: DataFrame, n_codes: int, max_distance: int) -> DataFrame:
    """Partition each ordering into blocks of about `CODES_PER_BLOCK` codes and their shared bits."""
    shifts = range(
        0, _segment_bits(max_distance) * (max_distance + 1), _segment_bits(max_distance)
    )
    rotated = [
        shiftleft("code", shift).bitwiseOR(shiftrightunsigned("code", 64 - shift))
        for shift in shifts
    ]
    ranked = codes.select("node", posexplode(array(*rotated)).alias("order", "code"))
    ranked = ranked.withColumn("rank", gray_rank(col("code")))
    n_blocks = len(shifts) * min(MAX_BLOCKS, 1 + n_codes // CODES_PER_BLOCK)
    partitioned = ranked.repartitionByRange(
        n_blocks, "order", "rank"
    ).sortWithinPartitions("rank")
    partitioned = partitioned.withColumn("block", spark_partition_id())
    schema = "order int, block int, ones long, zeros long, codes array<long>, nodes array<long>"
    return materialize(partitioned.drop("rank").mapInArrow(_batches_to_blocks, schema))


def _batches_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    for order in table["order"].unique().to_pylist():
        block = table.filter(table["order"].to_numpy() == order)
        codes = block["code"].to_numpy()
        yield pa.record_batch(
            {
                "order": pa.array([order], pa.int32()),
                "block": [block["block"][0]],
                "ones": [np.bitwise_and.reduce(codes)],
                "zeros": [np.bitwise_and.reduce(~codes)],
                "codes": [codes],
                "nodes": [block["node"].to_numpy()],
            }
        )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs that each ordering's block-level index cannot prune."""

    def search_index(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("block")
        tree = Nodes(
            *(summaries[name].to_numpy().view(np.uint64) for name in ("ones", "zeros"))
        ).tree()
        a, b = map(
            np.concatenate, zip(*find_candidate_leaf_pairs(tree, tree, max_distance))
        )
        left = summaries.take(a[a <= b])
        right = summaries.take(b[a <= b])
        return pa.table(
            {"order": left["order"], "left": left["block"], "right": right["block"]}
        )

    summaries = blocks.select("order", "block", "ones", "zeros")
    return summaries.groupBy("order").applyInArrow(
        search_index, "order int, left int, right int"
    )


def _find_edges_between_blocks(
    left_codes: np.ndarray,
    left_nodes: np.ndarray,
    right_codes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    unsigned_codes = left_codes.view(np.uint64), right_codes.view(np.uint64)
    leaf_pairs = find_candidate_leaf_pairs(
        *(Nodes(codes, ~codes).tree() for codes in unsigned_codes), max_distance
    )
    for batch in batch_by_weight(
        leaf_pairs, lambda indices: len(indices[0]), LINKS_PER_STEP
    ):
        a, b = map(np.concatenate, zip(*batch))
        yield build_star_edges(left_nodes[a], right_nodes[b])
