"""Pivot-based top-k search matches brute force while scoring fewer candidates."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from halfstar.llm import queries, queries_sql
from halfstar.llm.top_k import PivotTable, top_k_by_inner_product, quantize
from tests.compare import assert_same_table
from tests.llm.corpora import run_reference_sql

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidate_rows
            if n != query_id
        ]
        yield from (
            (query_id, r + 1, n, -s) for r, (s, n) in enumerate(sorted(scores)[:k])
        )


def test_sample_matches_sql(spark, small_dir):
    expected = run_reference_sql(
        queries_sql.NEAREST_EMBEDDINGS, small_dir, "embeddings"
    )
    assert_same_table(queries.nearest_embeddings(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (3, 10**8), (16, 1000)])
def test_multiple_blocks_with_ties_and_duplicate_vectors(spark, dimensions, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, dimensions))
    vectors[::3] = vectors[0]
    candidate_rows = list(enumerate(vectors.tolist(), start=-300))
    query_rows = candidate_rows[::4]
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (query_rows, candidate_rows))
    actual = top_k_by_inner_product(*dfs, k=5, n_pivots=6, block_size=100)
    assert sorted(actual.collect()) == list(
        reference_top_k(query_rows, candidate_rows, 5)
    )


def test_pivots_prune_most_of_clustered_block():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (40, 32)).repeat(100, axis=0)
    vectors += rng.integers(-9, 9, vectors.shape)
    table = PivotTable(np.arange(4000), vectors, n_pivots=32)
    ids, _ = table.best(0, vectors[0], k=10)
    expected = 1 + np.argsort(-(vectors[1:] @ vectors[0]), kind="stable")
    assert ids.tolist() == expected[:10].tolist()
    assert table.n_scored < 400


def test_threshold_from_other_blocks_prunes_unclustered_block_but_keeps_tie():
    vectors = np.random.default_rng(2).choice([-128, 128], (4000, 64))
    query = vectors[7] + 1
    table = PivotTable(np.arange(4000), vectors, n_pivots=32)
    ids, _ = table.best(-1, query, k=10, bar=vectors[7] @ query)
    assert ids.tolist() == [7] and table.n_scored < 40


def test_results_accumulate_across_batches_of_blocks_smaller_than_k(spark):
    candidate_rows = list(
        enumerate(np.random.default_rng(3).integers(-4, 4, (150, 3)).tolist())
    )
    dfs = (
        spark.createDataFrame(rows, SCHEMA)
        for rows in (candidate_rows[::50], candidate_rows)
    )
    actual = top_k_by_inner_product(*dfs, k=10, n_pivots=2, block_size=2)
    assert sorted(actual.collect()) == list(
        reference_top_k(candidate_rows[::50], candidate_rows, 10)
    )


def test_edge_case_vectors(spark):
    rows = [(0, [1.0, -0.0001]), (1, [0.5]), (2, []), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan, 0.0]), (7, [-math.inf, 0.0])]
    rows += [(None, [1.0, 1.0]), (8, [2.0**30, 0.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, score array<float>")
    vectors = embeddings.withColumn("vector", quantize("score"))
    actual = top_k_by_inner_product(vectors.where("vec_id % 4 = 0"), vectors)
    expected = [(0, 1, 8, 2**50), (0, 2, 1, 1024 * 512), (0, 3, 2, 0)]
    expected += [(0, 4, 3, -1024), (0, 5, 3, -1024)]
    expected += [
        (8, 1, 0, 2**50),
        (8, 2, 1, 2**49),
        (8, 3, 2, 0),
        (8, 4, 3, 0),
        (8, 5, 3, 0),
    ]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("component", [1e30, -1e308])
def test_quantize_raises_when_finite_component_overflows_long(spark, component):
    with pytest.raises(PySparkException, match="does not fit in a long"):
        spark.range(1).select(quantize(lit([component, 0.0]))).collect()


@pytest.mark.parametrize("block_size", [2, 100])
def test_large_magnitude_vectors_are_scored_exactly(spark, block_size):
    vectors = np.random.default_rng(4).integers(-9, 9, (30, 3)).tolist()
    # The inner product of the first two fits in a long, although its individual terms overflow.
    # The third vector's scores cannot be represented exactly as doubles.
    vectors += [[2**40, 2**40 + 1, 0], [-(2**40), 2**40, 0], [0, 1, 2**58 + 1]]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame(rows, SCHEMA)
    actual = top_k_by_inner_product(df, df, k=5, n_pivots=2, block_size=block_size)
    assert sorted(actual.collect()) == list(reference_top_k(rows, rows, 5))


def test_score_overflow_raises_only_within_top_k(spark):
    def search(component, k):
        query_df = spark.createDataFrame([(0, [component])], SCHEMA)
        candidate_df = spark.createDataFrame([(1, [2**40]), (2, [1])], SCHEMA)
        return top_k_by_inner_product(query_df, candidate_df, k, block_size=1).collect()

    assert search(-(2**40), k=1) == [(0, 1, 2, -(2**40))]
    with pytest.raises(OverflowError, match="query 0 does not fit in a long"):
        search(-(2**40), k=2)
    with pytest.raises(PySparkException, match="query 0 does not fit in a long"):
        search(2**40, k=1)


def test_empty_tables(spark):
    one_row_df = spark.createDataFrame([(0, [1])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    for query_df, candidate_df in [
        (one_row_df, one_row_df),
        (one_row_df, empty_df),
        (empty_df, one_row_df),
    ]:
        assert top_k_by_inner_product(query_df, candidate_df).collect() == []
