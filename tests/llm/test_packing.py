"""Test that packing places each token exactly once, matches naive first-fit and limits padding."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from halfstar.llm import queries
from halfstar.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    first_fit,
    pack_chunks,
)
from halfstar.llm.tokenizing import pack_ids
from tests.llm.corpora import sort_rows, make_edge_case_rows


def sequence_lengths(chunks, capacity):
    length_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == length_by_sequence[chunk.sequence_id]
        length_by_sequence[chunk.sequence_id] += chunk.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads = [0] * len(lengths)
    for length, actual_bin, offset in zip(
        lengths, *first_fit(lengths, 20), strict=True
    ):
        expected_bin = next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert (actual_bin, offset) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_sample_and_edge_cases(docs_of, small_dir, plain_ids):
    sample = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    rows = [
        *enumerate(sample),
        *make_edge_case_rows(),
        (1000, "a " * 4095),
        (1001, "a " * 4096),
    ]
    expected = []
    for doc_id, text in rows:
        ids = plain_ids(text)
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(pack_ids(chunk)), len(ids))
            )
    chunks = queries.plan_sequences(docs_of(rows)).collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    lengths = sequence_lengths(chunks, 4096)
    assert len(lengths) <= sum(lengths) / 4096 + 2


def test_grouping_depends_on_seed_but_not_partitioning(spark):
    chunks = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS start", "1 + id % 70 AS length"
    )
    packed = sorted(pack_chunks(chunks, 100, group_size=200).collect())
    assert len({chunk.sequence_id >> 32 for chunk in packed}) == 10
    assert (
        sorted(pack_chunks(chunks.repartition(7), 100, group_size=200).collect())
        == packed
    )
    assert sorted(pack_chunks(chunks, 100, group_size=200, seed=1).collect()) != packed
    lengths = sequence_lengths(packed, 100)
    assert sum(lengths) > 0.97 * 100 * len(lengths)


def test_duplicate_rows_do_not_skew_groups(docs_of):
    chunks = docs_of([(None, "")] * 2000).withColumns(
        {"start": lit(0), "length": lit(3)}
    )
    packed = pack_chunks(chunks, 10, group_size=100).collect()
    assert len(packed) == 2000 and {chunk.group for chunk in packed} == {"extra"}
    assert max(Counter(chunk.sequence_id >> 32 for chunk in packed).values()) < 200
    sequence_lengths(packed, 10)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    ids = {1: range(10, 21), 2: [30, 31, 32], 3: range(40, 46), 4: [50], 5: []}
    encoded = spark.createDataFrame(
        [(n, pack_ids(v)) for n, v in ids.items()], ["doc_id", "ids"]
    )
    sequences = assemble_sequences(
        pack_chunks(split_into_chunks(encoded, 9), 9), pad_id=0, capacity=9
    )
    assert sorted(sequences.collect()) == [
        (0, 9, [0], pack_ids(range(10, 19))),
        (1, 9, [0, 6], pack_ids([*range(40, 46), 30, 31, 32])),
        (2, 3, [0, 2], pack_ids([19, 20, 50, 0, 0, 0, 0, 0, 0])),
    ]
    short_chunks = pack_chunks(
        split_into_chunks(encoded.where("doc_id IN (2, 4)"), 9), 9
    )
    assert assemble_sequences(short_chunks, 0, 9).first().ids == pack_ids(
        [30, 31, 32, 50]
    )


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 11 AS length"), capacity=10
        )


def test_empty_table(spark, folder_of):
    assert queries.packing_plan(spark, folder_of([])).collect() == []
