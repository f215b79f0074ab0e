"""Exact top-k inner product search, using a pivot table to prune candidates.

By the triangle inequality, the distance between a query and a candidate is at least the difference
of their distances to any pivot, and so at least the largest such difference. Since
`2 q.x = |q|^2 + |x|^2 - |q - x|^2`, this gives an upper bound on the candidate's score. Candidates
are scored in descending order of bound, until the next bound is below the current k-th best score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
)

from halfstar.operators.ranking import top_per_group
from halfstar.sources.scratch import IterationCheckpoint, materialize_with_metrics

# Below this squared norm, no inner product or squared distance overflows 64 bits.
MAX_SQUARED_NORM = 2.0**60
# Bounds are widened by this fraction of the squared norms, which far exceeds the rounding error.
_TOLERANCE = 1e-12
# Each round multiplies the cumulative number of searched candidate blocks by this factor.
ROUND_GROWTH_FACTOR = 8

_INT64_INFO = np.iinfo(np.int64)
_NO_THRESHOLD = _INT64_INFO.min
_MATCH_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize a vector to longs as `floor(scale * x)`, or null if any component is null or not finite.

    Raises an error if a vector is finite but a scaled component overflows a long.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        message = format_string("the quantized component %s does not fit in a long", x)
        return when(in_range, floor(scaled)).otherwise(raise_error(message))

    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, quantize_component))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_pivots: int = 32,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs have a `vec_id` and an integer `vector`. Returns `query_id`, a 1-based `rank`,
    `vec_id` and `score`; ties go to the smaller `vec_id`. A candidate with the query's id is a
    self-match and is excluded. Duplicate candidates are ranked separately, and queries with the same
    id share one result list. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Other columns are not read. The result is empty if either input is empty.

    A vector whose squared norm reaches `MAX_SQUARED_NORM` is scored by brute force, using
    arbitrary-precision integers. The search fails if a top-k score does not fit in a long.

    Both sides are partitioned into blocks of about `block_size` rows, independent of content, so
    identical vectors do not create a hot key. Each query block searches each candidate block using
    that block's pivots. Candidate blocks are processed in rounds of increasing size, with each
    query's current k-th best score as its starting threshold. Pruning therefore improves each
    round, and the number of matches per query is logarithmic in the number of blocks.
    """
    query_blocks, n_query_blocks = _assign_blocks(queries, block_size, "query_block")
    candidate_blocks, n_candidate_blocks = _assign_blocks(
        candidates, block_size, "candidate_block"
    )
    tile_key = ["query_block", "candidate_block"]

    def replicate(
        blocks: DataFrame, block_col: str, first: int, last: int
    ) -> DataFrame:
        return blocks.withColumn(block_col, explode(sequence(lit(first), lit(last))))

    checkpoint = IterationCheckpoint()
    top_matches = None
    overflow_query_id = when(isnull("score"), col("query_id"))
    round_queries = query_blocks.withColumn("bar", lit(None).cast("bigint"))
    for first, last in _iter_round_ranges(n_candidate_blocks):
        round_candidates = candidate_blocks.where(
            col("candidate_block").between(first, last)
        )
        new_matches = (
            replicate(round_queries, "candidate_block", first, last)
            .groupBy(*tile_key)
            .cogroup(
                replicate(
                    round_candidates, "query_block", 0, n_query_blocks - 1
                ).groupBy(*tile_key)
            )
            .applyInArrow(
                lambda left, right: _search_tile(left, right, k, n_pivots),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )
        merged = (
            new_matches
            if top_matches is None
            else new_matches.unionByName(top_matches.drop("rank"))
        )
        ranked = top_per_group(
            merged, ["query_id"], [desc_nulls_last("score"), "vec_id"], k
        )
        top_matches, metrics = checkpoint.replace(
            ranked, too_low=F.min(overflow_query_id)
        )
        thresholds = (
            top_matches.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "bar")
        )
        round_queries = query_blocks.join(thresholds, "vec_id", "left")
    if metrics["too_low"] is not None:
        raise _make_overflow_error(metrics["too_low"])
    return top_matches.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """A block of candidates and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int) -> None:
        self._ids, self._vectors = ids, vectors
        self._squares = _squared_norms(vectors).astype(np.float64)
        pivot_indices = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(n_pivots):
            pivot_indices.append(min_distances.argmax())
            distances.append(
                np.sqrt(_squared_norms(vectors - vectors[pivot_indices[-1]]))
            )
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = vectors[pivot_indices]
        self._distances = np.array(distances)
        self.n_scored = 0

    def best(
        self, query_id: int, query: np.ndarray, k: int, bar: int = _NO_THRESHOLD
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores at or above the threshold `bar`, excluding `query_id`."""
        bounds = self._score_bounds(query)
        pending = np.flatnonzero((bounds >= bar) & (self._ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        ids = scores = np.empty(0, np.int64)
        # Score candidates in batches that double in size, to keep the work vectorized in NumPy.
        batch_size = 4 * k
        while len(pending) and bounds[pending[0]] >= bar:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch = batch[bounds[batch] >= bar]
            batch_scores = self._vectors[batch] @ query
            self.n_scored += len(batch)
            ids = np.concatenate([ids, self._ids[batch[batch_scores >= bar]]])
            scores = np.concatenate([scores, batch_scores[batch_scores >= bar]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            batch_size = 2 * batch_size
            if len(scores) == k:
                bar = scores[-1]
        return ids, scores

    def _score_bounds(self, query: np.ndarray) -> np.ndarray:
        lower_bounds = np.zeros(len(self._ids))
        for distances, query_distance in zip(
            self._distances, np.sqrt(_squared_norms(self._pivots - query))
        ):
            np.maximum(
                lower_bounds, np.abs(distances - query_distance), out=lower_bounds
            )
        sq_norm = float(query @ query)
        return (sq_norm + self._squares - lower_bounds**2) / 2 + _TOLERANCE * (
            sq_norm + self._squares.max()
        )


class _CandidateBlock:
    """A block of candidates of any norm. Only pairs that cannot overflow 64 bits use the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int) -> None:
        self._ids, self._vectors = ids, vectors
        in_range = ~_exceeds_max_norm(vectors)
        self._oversized = np.flatnonzero(~in_range)
        self._table = (
            PivotTable(ids[in_range], vectors[in_range], n_pivots)
            if in_range.any()
            else None
        )

    def best(
        self, query_id: int, query: np.ndarray, k: int, bar: int
    ) -> list[tuple[int, int]]:
        """Like `PivotTable.best`, but return `(id, score)` pairs with arbitrary-precision scores."""
        matches, fallback_indices = [], slice(None)
        if self._table is not None and not _exceeds_max_norm(query):
            ids, scores = self._table.best(query_id, query, k, bar)
            matches = list(zip(ids.tolist(), scores.tolist()))
            fallback_indices = self._oversized
        components = query.tolist()
        for vec_id, vector in zip(
            self._ids[fallback_indices].tolist(), self._vectors[fallback_indices]
        ):
            score = math.sumprod(vector.tolist(), components)
            if vec_id != query_id and (bar == _NO_THRESHOLD or score >= bar):
                matches.append((vec_id, score))
        return sorted(matches, key=lambda match: (-match[1], match[0]))[:k]


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid rows with their block id in `block_col`, and the number of blocks."""
    valid_vectors = vectors.where(
        isnotnull("vec_id") & forall("vector", isnotnull)
    ).select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    materialized, metrics = materialize_with_metrics(valid_vectors, n_rows=count("*"))
    n_blocks = max(1, math.ceil(metrics["n_rows"] / block_size))
    block_id = pmod(F.hash("_metadata.file_name", "_metadata.row_index"), lit(n_blocks))
    return materialized.withColumn(block_col, block_id), n_blocks


def _iter_round_ranges(n_blocks: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last block id (inclusive) of each round."""
    start = 0
    while start < n_blocks:
        stop = min(n_blocks, max(1, start * ROUND_GROWTH_FACTOR))
        yield start, stop - 1
        start = stop


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_pivots: int
) -> pa.Table:
    matches = {name: [] for name in _MATCH_SCHEMA.names}
    if len(queries) and len(candidates):
        vectors = _to_matrix(
            pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
        )
        block = _CandidateBlock(
            candidates["vec_id"].to_numpy(), vectors[len(queries) :], n_pivots
        )
        thresholds = queries["bar"].fill_null(_NO_THRESHOLD).to_pylist()
        for query_id, query, threshold in zip(
            queries["vec_id"].to_pylist(), vectors, thresholds
        ):
            for vec_id, score in block.best(query_id, query, k, threshold):
                if score > _INT64_INFO.max:
                    raise _make_overflow_error(query_id)
                matches["query_id"].append(query_id)
                matches["vec_id"].append(vec_id)
                # Emit null on negative overflow. It is harmless if matches from other blocks displace it.
                matches["score"].append(score if score >= _INT64_INFO.min else None)
    return pa.table(matches, schema=_MATCH_SCHEMA)


def _make_overflow_error(query_id: int) -> OverflowError:
    return OverflowError(
        f"a score in the list of query {query_id} does not fit in a long"
    )


def _exceeds_max_norm(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1) >= MAX_SQUARED_NORM


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
