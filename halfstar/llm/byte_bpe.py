"""Byte-level BPE that encodes with a recursive DuckDB query per task and decodes by aggregation.

A regex pre-tokenizes the text into words, and each word starts as one token per byte. Among the
adjacent token pairs whose concatenation is in the vocabulary, the lowest-ranked pair is merged
(leftmost on ties), until no such pair remains. A token's id is its rank.
"""

import base64
import heapq
from collections.abc import Iterable, Sequence
from itertools import batched, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from halfstar.llm.tasks import (
    batch_by_weight,
    map_binary,
    cache_per_worker,
    encode_utf8,
)
from halfstar.llm.tokenizing import (
    ID_BYTES,
    WORDS_PER_CALL,
    CachedWordEncoder,
    pack_ids,
)
from halfstar.llm.words import BYTES_PER_BATCH

# Pre-tokenization pattern used by the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query merges one pair per word per iteration, so its cost is quadratic in word length.
MAX_SQL_WORD_LENGTH = 256
ROWS_PER_QUERY = 200_000

# Each row is a token spanning bytes `start` to `stop` of the concatenated words. It stores the next
# token's id to avoid a window function. Pairs are selected by a bit-packed key that sorts by rank,
# then position. A merge drops the left row and extends the right row to cover both tokens.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, finished) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((rank::BIGINT << 40) | (start::BIGINT << 20) | stop) AS pair
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT finished
            GROUP BY word
        ), contraction AS (
            SELECT word,
                   (pair >> 40)::INTEGER AS merged_id,
                   ((pair >> 20) & 1048575)::INTEGER AS pair_start,
                   (pair & 1048575)::INTEGER AS seam
            FROM chosen
        )
        SELECT word,
               CASE WHEN start = seam THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = seam THEN merged_id ELSE id END,
               CASE WHEN stop = pair_start THEN merged_id ELSE next_id END,
               merged_id IS NULL
        FROM tokens LEFT JOIN contraction USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, id FROM tokens WHERE finished ORDER BY start
"""

# Tokens are hex-encoded because they may be invalid UTF-8 and only strings can be aggregated.
DECODE_TOKENS_SQL = """
SELECT part, count(*) AS n_known, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes
FROM part_ids JOIN vocabulary USING (id)
GROUP BY part
ORDER BY part
"""


class ByteBpe:
    """BPE column functions for a vocabulary loaded from a file of `base64(token) rank` lines.

    Rows are processed independently and never truncated, so duplicate rows, extra columns and empty
    tables need no special handling. Null texts and null ids are treated as empty. There are no
    special tokens. Executors don't need access to the file.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._codec = cache_per_worker(
            spark, Codec, Path(ranks_path).read_bytes(), pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed binary token ids."""
        get_codec = self._codec
        return map_binary(
            lambda texts: get_codec().encode(texts), encode_utf8(text), "binary"
        )

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to bytes. Out-of-vocabulary ids raise an error."""
        get_codec = self._codec
        return map_binary(lambda id_lists: get_codec().decode(id_lists), ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of `ids` and `decoded`."""
        get_codec = self._codec

        def encode_and_decode(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
            ids = get_codec().encode(texts)
            return list(zip(ids, get_codec().decode(ids)))

        return map_binary(
            encode_and_decode, encode_utf8(text), "ids binary, decoded binary"
        )


class Codec:
    """BPE codec that stores its vocabulary and merge table in an in-process DuckDB database."""

    def __init__(self, rank_lines: bytes, pattern: str) -> None:
        entries = map(bytes.split, rank_lines.splitlines())
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in entries
        }
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(pattern)
        self._words = CachedWordEncoder(self._encode_words)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})

        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        self._database.from_arrow(pa.table(columns, ["id", "next_id", "rank"])).create(
            "merges"
        )
        columns = [
            pa.array(ranks.values(), pa.uint32()),
            [token.hex() for token in ranks],
        ]
        self._database.from_arrow(pa.table(columns, ["id", "spelling"])).create(
            "vocabulary"
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed binary token ids."""
        words = [self._split(text) for text in texts]
        offsets = np.cumsum([0, *map(len, words)])
        return self._words.encode(
            pa.ListArray.from_arrays(offsets, _concat_binary_arrays(words))
        )

    def decode(self, id_lists: Sequence[bytes]) -> list[bytes]:
        """Decode each list of packed token ids to bytes."""
        chunk_size = ROWS_PER_QUERY * ID_BYTES
        buffers = [[] for _ in id_lists]
        chunks = (
            (buffer, ids[start : start + chunk_size])
            for buffer, ids in zip(buffers, id_lists)
            for start in range(0, len(ids), chunk_size)
        )
        for batch in batch_by_weight(chunks, lambda chunk: len(chunk[1]), chunk_size):
            for (buffer, _), decoded in zip(
                batch, self._spell([ids for _, ids in batch])
            ):
                buffer.append(decoded)
        return [b"".join(buffer) for buffer in buffers]

    def _split(self, text: bytes) -> pa.Array:
        decoded = text.decode(errors="replace")
        if len(text) <= BYTES_PER_BATCH and not self._pattern.groups:
            return pa.array(
                self._pattern.findall(decoded, concurrent=False), pa.binary()
            )
        matches = (match[0] for match in self._pattern.finditer(decoded))
        return _concat_binary_arrays(
            pa.array(batch, pa.binary()) for batch in batched(matches, WORDS_PER_CALL)
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids_by_word, sql_words = {}, []
        for word in words:
            if word in self._ranks:
                ids_by_word[word] = pack_ids([self._ranks[word]])
            elif len(word) > MAX_SQL_WORD_LENGTH:
                ids_by_word[word] = pack_ids(_bpe_merge_with_heap(word, self._ranks))
            else:
                sql_words.append(word)
        for batch in batch_by_weight(sql_words, len, ROWS_PER_QUERY):
            ids_by_word.update(zip(batch, self._contract(batch)))
        return [ids_by_word[word] for word in words]

    def _contract(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(word) for word in words])
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[lengths.cumsum() - 1] = -1
        tokens = self._query(
            BPE_MERGE_SQL,
            "word_bytes",
            word=np.arange(len(words), dtype=np.int32).repeat(lengths),
            start=np.arange(len(ids), dtype=np.int32),
            id=ids,
            next_id=next_ids,
        )
        packed_ids = tokens["id"].to_numpy().astype("<u4").tobytes()
        offsets = (
            np.searchsorted(tokens["word"].to_numpy(), np.arange(len(words) + 1))
            * ID_BYTES
        )
        return [packed_ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _spell(self, chunks: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(chunks), "<u4")
        decoded = self._query(
            DECODE_TOKENS_SQL,
            "part_ids",
            part=np.arange(len(chunks), dtype=np.int32).repeat(
                [len(c) // ID_BYTES for c in chunks]
            ),
            place=np.arange(len(ids), dtype=np.int32),
            id=ids,
        )
        if decoded["n_known"].to_numpy().sum() != len(ids):
            raise ValueError("some token ids are not in the vocabulary")
        return decoded["bytes"].to_pylist()

    def _query(self, sql: str, table_name: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def _concat_binary_arrays(arrays: Iterable[pa.Array]) -> pa.Array:
    return pa.chunked_array(arrays, pa.binary()).combine_chunks()


def _bpe_merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one long word in O(n log n) time, using the same merge order as `BPE_MERGE_SQL`."""
    n_bytes = len(word)
    # Linked list indexed by token start: the token's end offset and the previous token's start.
    stops = list(range(1, n_bytes + 1))
    prev_starts = list(range(-1, n_bytes))
    heap = []

    def get_pair_rank(start: int) -> int | None:
        has_pair = start >= 0 and 0 < stops[start] < n_bytes
        return ranks.get(word[start : stops[stops[start]]]) if has_pair else None

    def push_pair(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * n_bytes + start)

    for start in range(n_bytes):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), n_bytes)
        if get_pair_rank(start) == rank:
            right_start = stops[start]
            stops[start], stops[right_start] = stops[right_start], 0
            prev_starts[stops[start]] = start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
