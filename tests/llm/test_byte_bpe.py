"""Test that byte-level BPE matches tiktoken's token IDs and decodes to the original bytes."""

import base64
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm import queries
from halfstar.llm.byte_bpe import MAX_SQL_WORD_LENGTH, SPLIT_PATTERN, ByteBpe, Codec
from halfstar.llm.tokenizing import pack_ids, get_tokenizer_path
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_random_text


def build_tiktoken_encoder(filename):
    lines = map(
        bytes.split, Path(get_tokenizer_path(filename)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[queries.BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def assert_agrees(request):
    codec = Codec(Path(get_tokenizer_path(request.param)).read_bytes(), SPLIT_PATTERN)
    reference_encode = build_tiktoken_encoder(request.param)

    def check(texts):
        utf8_texts = [text.encode() for text in texts]
        assert codec.encode(utf8_texts) == [
            pack_ids(reference_encode(text)) for text in texts
        ]
        assert codec.decode(codec.encode(utf8_texts)) == utf8_texts

    return check


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x52F) | st.sampled_from(" \n'sta")))
)
def test_arbitrary_text_matches_tiktoken(assert_agrees, texts):
    assert_agrees(texts)


def test_merge_ties_and_word_length_boundaries_match_tiktoken(assert_agrees):
    lengths = [
        *range(1, 20),
        *range(MAX_SQL_WORD_LENGTH - 1, MAX_SQL_WORD_LENGTH + 3),
        5000,
    ]
    words = [
        "a" * 5000,
        "=" * 5000,
        " " * 5000,
        "ab" * 2500,
        make_random_text(1, 2000).replace(" ", ""),
    ]
    assert_agrees([word[:length] for word in words for length in lengths])


def test_round_trip_query_on_sample_and_edge_cases(spark, small_dir, folder_of):
    sample = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    rows = [*enumerate(sample), *make_edge_case_rows()]
    reference_encode = build_tiktoken_encoder(queries.BYTE_BPE_RANKS_FILE)
    expected = []
    for doc_id, text in rows:
        ids = reference_encode(text or "")
        digests = (
            hashlib.sha256(b).hexdigest()
            for b in (pack_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    actual = queries.byte_bpe_round_trip(spark, folder_of(rows)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_encoding_and_decoding_as_separate_steps(spark, docs_of):
    tokenizer = ByteBpe(spark, get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    encoded = docs_of([(1, "Hello world"), (2, None)]).select(
        tokenizer.encode("text").alias("ids")
    )
    rows = encoded.select("ids", tokenizer.decode(col("ids"))).collect()
    assert sorted(rows) == [(b"", b""), (pack_ids([15496, 995]), b"Hello world")]
    assert docs_of([]).select(tokenizer.round_trip("text")).collect() == []


def test_decode_raises_on_unknown_token_id():
    codec = Codec(
        Path(get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE)).read_bytes(),
        SPLIT_PATTERN,
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode([pack_ids([1, 60_000])])
