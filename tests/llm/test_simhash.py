"""Test SimHash, the Gray-order index and connected components against brute-force references."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft

from halfstar.llm import components, gray_index, queries
from halfstar.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids, codes, max_distance):
    labels = np.array(ids)
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(n_clusters):
    rng = np.random.default_rng(1)
    codes = {0, 1, 2**63, 2**64 - 1}
    for code in rng.integers(0, 2**64, n_clusters, np.uint64).tolist():
        for _ in range(8):
            codes.add(code)
            bits_to_flip = rng.integers(0, 64, rng.integers(1, 5)).tolist()
            code ^= sum({1 << bit for bit in bits_to_flip})
    return np.array(sorted(codes), np.uint64)


def test_query_matches_brute_force(spark, medium_dir, folder_of):
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    rows = [(100 + n, text) for n, text in enumerate(sample["text"].to_pylist())]
    rows += [row for row in make_edge_case_rows() if row[0] is not None]
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_components(ids, fingerprints, 2),
    )
    actual = queries.simhash_components(spark, folder_of(rows)).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert len({row.component_id for row in actual}) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_index_preserves_connectivity_across_blocks(spark, monkeypatch, max_distance):
    monkeypatch.setattr(gray_index, "CODES_PER_BLOCK", 400)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 1000)
    # Codes that differ only in their low-order bits span several blocks in the first sort order.
    codes = np.union1d(
        make_clustered_fingerprints(120), np.arange(0, 2**16, 67, np.uint64)
    )
    nodes = np.random.default_rng(2).permutation(len(codes))
    codes_df = spark.createDataFrame(
        pa.table({"code": codes.view(np.int64), "node": nodes})
    )
    edges = gray_index.build_hamming_edges(codes_df, len(codes), max_distance)
    parents = dict(components.connected_components(edges).collect())
    actual = [parents.get(node, node) for node in nodes.tolist()]
    assert actual == reference_components(nodes, codes, max_distance)


def test_neighbors_in_gray_order_differ_in_one_bit(spark):
    codes = spark.range(256).select(shiftleft("id", 56).alias("code"))
    ordered = (
        codes.orderBy(gray_index.gray_rank(col("code"))).toArrow()["code"].to_numpy()
    )
    assert ordered[0] == 0
    assert set(np.bitwise_count((ordered[1:] ^ ordered[:-1]).view(np.uint64))) == {1}


def test_dense_cluster_has_bounded_edge_count(spark):
    codes = spark.range(4096).select(col("id").alias("code"), col("id").alias("node"))
    assert gray_index.build_hamming_edges(codes, 4096, 2).count() < 6 * 4096


def test_long_chain_across_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 500)
    chain = np.random.default_rng(3).permutation(2000)
    edges = {
        "node": np.maximum(chain[1:], chain[:-1]),
        "parent": np.minimum(chain[1:], chain[:-1]),
    }
    actual = components.connected_components(spark.createDataFrame(pa.table(edges)))
    assert sorted(actual.collect()) == [(node, 0) for node in range(1, 2000)]


def test_null_ids_and_duplicate_rows(docs_of):
    text = make_random_text(1, 50)
    other = make_random_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (7, text.upper()),
        (None, text),
        (None, other),
        (None, other),
    ]
    docs = docs_of([*rows, (8, None), (9, " ")])
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    expected = [
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (None, None),
        (None, None),
        (8, 8),
        (9, 8),
    ]
    assert sort_rows(groups) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_docs = [(5, text), (None, other), (8, None)]
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        expected_docs
    )


def make_transitive_duplicates():
    """Return three texts where the outer two are near-duplicates of the middle one only."""
    middle = make_random_text(1, 300)
    variants = {
        text: reference_fingerprint(text)
        for text in (f"{middle} {n}" for n in range(60))
    }
    middle_code = reference_fingerprint(middle)
    neighbors = [
        text for text, code in variants.items() if (code ^ middle_code).bit_count() <= 2
    ]
    return next(
        (left, middle, right)
        for left, right in combinations(neighbors, 2)
        if (variants[left] ^ variants[right]).bit_count() > 2
    )


@pytest.mark.parametrize(
    "ids, smallest", [((4, None, 3), 3), ((None, None, None), None)]
)
def test_null_id_row_connects_transitive_duplicates(docs_of, ids, smallest):
    docs = docs_of(list(zip(ids, make_transitive_duplicates())))
    assert [row.component_id for row in find_near_duplicate_groups(docs).collect()] == [
        smallest
    ] * 3
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [smallest]


def test_duplicate_id_does_not_merge_components(docs_of):
    (text, near_duplicate, _), unrelated = (
        make_transitive_duplicates(),
        make_random_text(2, 300),
    )
    docs = docs_of([(1, text), (2, near_duplicate), (2, unrelated)])
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(groups) == [(1, 1), (2, 1), (2, 2)]
    deduplicated = drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(deduplicated) == [(1, text), (2, unrelated)]


def test_empty_table(docs_of):
    assert drop_near_duplicates(docs_of([])).collect() == []
