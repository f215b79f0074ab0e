"""Document tokenization with a per-worker cache, so each distinct word is encoded only once."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from halfstar.llm.tasks import (
    batch_by_weight,
    map_binary,
    cache_per_worker,
    encode_utf8,
)

ID_BYTES = 4
# Per-worker size limit for the cache of words and their token ids. Fits over a million words.
REMEMBERED_BYTES = 48 << 20
# New words are appended as chunks to avoid copying. The cache is compacted above this many chunks.
MAX_CHUNKS = 500
WORDS_PER_CALL = 10_000
CHARACTERS_PER_CALL = 20_000

_WORD_IDS = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_CLOSING_MARKS = b".,;:!?"
_PROBE = (
    "It's 42\tlines,\n\n  café\r\ńx\x0b(end)\x0c. "
    f"The THE the. camelCase; why?! so... a: {ascii_letters} "
).encode()

EncodeFn = Callable[[list[bytes]], list[bytes]]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Add an `ids` column: the full text encoded with a `tokenizers` file, followed by `end_id`.

    No other special token is added. A null or empty text produces only the end id.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    ids = map_binary(
        lambda texts: get_encoder().encode(texts), encode_utf8("text"), "binary"
    )
    return docs.withColumn("ids", ids)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "DocumentEncoder"]:
    """Return a function that tasks call to get the encoder. Executors need no access to `path`."""
    return cache_per_worker(
        spark, DocumentEncoder, Path(path).read_text("utf-8"), end_id
    )


def count_ids(ids: Column | str) -> Column:
    """Count the token ids in a packed binary value."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def pack_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids into bytes."""
    return array("I", ids).tobytes()


class CachedWordEncoder:
    """Encodes texts word by word, caching and concatenating the token ids of each word.

    `encode_words` returns the packed ids for a list of words and is called only on cache misses.
    """

    def __init__(self, encode_words: EncodeFn) -> None:
        self._encode_words = encode_words
        self._known = _WORD_IDS.empty_table()

    def encode(self, word_lists: pa.ListArray) -> list[bytes]:
        """Return the packed token ids for each list of binary words."""
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(word_indices.is_valid())
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(distinct_words.take(miss_indices))]
        )
        return ids.take(
            pc.inverse_permutation(np.concatenate([hit_indices, miss_indices]))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        batches = (
            words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded = (
            pa.array(self._encode_words(batch.to_pylist()), pa.binary())
            for batch in batches
        )
        ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        # Frequent words appear early, so there is no eviction once the cache is full.
        if (
            len(words)
            and self._known.nbytes + words.nbytes + ids.nbytes <= REMEMBERED_BYTES
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table([words, ids], schema=_WORD_IDS)]
            )
            if self._known["word"].num_chunks > MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        return ids


class DocumentEncoder:
    """Wraps a `tokenizers` tokenizer, using the fastest strategy that matches its ids on probe texts.

    A tokenizer that drops whitespace is applied word by word. If it is also case-insensitive, words
    of ASCII letters bypass its normalizer and pre-tokenizer, which dominate its runtime. Other
    tokenizers are applied to the full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pack_ids([end_id])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            _PROBE,
            *(f"{token.content} a{token.content}b".encode() for token in added_tokens),
        ]
        encoders = (
            _make_whitespace_encoder(self._encode_words),
            _make_whitespace_encoder(self._encode_whole),
            self._encode_whole,
        )
        self._encode = next(
            encoder
            for encoder in encoders
            if encoder(probes) == self._encode_whole(probes)
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each text, with the end id appended."""
        return [ids + self._end for ids in self._encode(texts)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        ids_by_word = {}
        for word in words:
            if (stripped := word.rstrip(_CLOSING_MARKS)).isalpha():
                tokens = tokenize(stripped.lower().decode())
                if stripped != word:
                    tokens += tokenize(word[len(stripped) :].decode())
                ids_by_word[word] = pack_ids([token.id for token in tokens])
        fallback_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(fallback_words, self._encode_whole(fallback_words)))
        return [ids_by_word[word] for word in words]

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded_texts = (text.decode(errors="replace") for text in texts)
        return [
            pack_ids(encoding.ids)
            for batch in batch_by_weight(decoded_texts, len, CHARACTERS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _make_whitespace_encoder(encode_words: EncodeFn) -> EncodeFn:
    """Build a caching encoder that splits texts on ASCII whitespace."""
    cached_encoder = CachedWordEncoder(encode_words)

    def encode(texts: Sequence[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        return cached_encoder.encode(words.view(pa.list_(pa.binary())))

    return encode
