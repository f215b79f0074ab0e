"""Token ids round-trip losslessly through shard files."""

import zlib
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from halfstar.llm import queries, tasks, tokenizing
from halfstar.llm.shards import ShardReader, ShardWriter
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokenizing import DocumentEncoder, pack_ids, get_tokenizer_path
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_random_text


def serialize_shard(ids, ids_per_chunk):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, ids_per_chunk)
    writer.add([7, None], [ids[:10].tobytes(), ids[10:].tobytes()])
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [2_000, 1 << 26])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, memory):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", memory)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = DocumentEncoder(tokenizer.to_str(), end_id=2)
    for text in [text or "" for _, text in make_edge_case_rows()[:-2]] * 2:
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert encoder.encode([b"", text.encode()]) == [
            pack_ids([2]),
            pack_ids(expected),
        ]


@pytest.fixture(scope="module")
def word_encoder():
    return DocumentEncoder(
        Path(get_tokenizer_path(queries.WORD_TOKENIZER_FILE)).read_text("utf-8"), 2
    )


@hypothesis.settings(max_examples=300, deadline=None)
@hypothesis.given(
    st.text(st.sampled_from("aeTsZ.,;:!?' \n") | st.characters(codec="utf-8"))
)
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(
    word_encoder, plain_ids, text
):
    assert word_encoder.encode([text.encode()]) == [pack_ids(plain_ids(text))]


def test_encoder_respects_alphabetic_added_token():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    tokenizer.add_tokens(["qzqz"])
    expected = [*tokenizer.encode("Aqzqzb, qzqz.", add_special_tokens=False).ids, 2]
    assert DocumentEncoder(tokenizer.to_str(), 2).encode([b"Aqzqzb, qzqz."]) == [
        pack_ids(expected)
    ]


def test_round_trip_job_on_sample_data(spark, small_dir, plain_ids):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = plain_ids(doc["text"])
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_file_round_trip(spark, small_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_shards(
    spark, docs_of, plain_ids, tmp_path, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(tasks, "BYTES_PER_STEP", 500)
    rows = make_edge_case_rows() + [
        (n, make_random_text(n, 40)) for n in range(100, 160)
    ]
    output_dir = f"{tmp_path}/a b"
    tokenizer_path = get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    manifest = write_token_files(
        docs_of(rows), output_dir, tokenizer_path, 2, 64, ids_per_shard=300
    )
    assert manifest.count() > 8
    # An orphan file from a failed task attempt is not in the manifest, so it must be ignored.
    (tmp_path / "a b/shards/lost.planes").write_bytes(b"made-up remains")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, pack_ids(plain_ids(text))) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None] * 3 + non_null_doc_ids
    token_counts = [len(row.ids) // 4 for row in actual]
    assert [row.start for row in actual] == np.cumsum([0, *token_counts[:-1]]).tolist()
    with pytest.raises(AnalysisException):
        write_token_files(docs_of(rows), output_dir, tokenizer_path, 2)


def test_shard_reader_reads_arbitrary_ranges():
    ids = np.random.default_rng(0).integers(0, 2**32, 64, np.uint32)
    for ids_per_chunk in (1, 16, 30, 100):
        reader = ShardReader(pa.BufferReader(serialize_shard(ids, ids_per_chunk)))
        assert reader.documents.tolist() == [(7, True, 10), (0, False, 54)]
        for start, stop in [(0, 64), (0, 0), (15, 17), (16, 32), (63, 64), (64, 64)]:
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_unused_byte_planes_add_negligible_overhead():
    ids = np.random.default_rng(0).integers(0, 2**16, 100_000, np.uint32)
    assert len(serialize_shard(ids, 1 << 16)) < 2.01 * len(ids)


def test_shard_reader_detects_truncation_and_corruption():
    # The shard is corrupted on purpose.
    shard = bytearray(
        serialize_shard(np.random.default_rng(0).integers(0, 999, 500, np.uint32), 500)
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-1]))
    shard[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(shard)).read(0, 500)


def test_empty_table(spark, folder_of):
    assert queries.token_file_round_trip(spark, folder_of([])).collect() == []
