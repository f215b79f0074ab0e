"""Shard file format: token ids stored in fixed-size chunks of compressed byte planes.

Each chunk is byte-transposed: the least significant bytes of all ids form the first plane, the next
bytes form the second, and so on. Each plane is one checksummed zstandard frame. For a typical
vocabulary, the high planes are constant and compress to a few bytes. All numbers are little-endian.

    planes          four frames per chunk
    chunk index     uint64: start offset of each frame, then the end offset of the last
    document index  `DOCUMENT_INDEX_DTYPE` records, in the same order as the token data
    footer          `FOOTER_FORMAT`: ids per chunk, number of chunks, number of documents, `MAGIC`
"""

import struct
from array import array
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from halfstar.llm.tokenizing import ID_BYTES

MAGIC = b"HSPLANE1"
FOOTER_FORMAT = "<QQQ8s"
DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")]
)
COMPRESSION_LEVEL = 1


class ShardWriter:
    """Streams documents into one shard, buffering less than one chunk of ids between calls."""

    def __init__(self, sink: pa.NativeFile, ids_per_chunk: int) -> None:
        self._sink = sink
        self._ids_per_chunk = ids_per_chunk
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )
        self._waiting = bytearray()
        self._frame_bounds = array("Q", [0])
        self._documents = []
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: Sequence[int | None], token_ids: Sequence[bytes]) -> None:
        """Append documents, given their document ids and binary-encoded token ids."""
        sizes = [len(ids) // ID_BYTES for ids in token_ids]
        records = [
            (doc_id or 0, doc_id is not None, n) for doc_id, n in zip(doc_ids, sizes)
        ]
        self._documents.append(np.array(records, DOCUMENT_INDEX_DTYPE).tobytes())
        self.n_documents += len(sizes)
        self.n_tokens += sum(sizes)
        self._waiting += b"".join(token_ids)
        while len(self._waiting) >= self._ids_per_chunk * ID_BYTES:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk, then write the indexes and footer."""
        if self._waiting:
            self._write_chunk()
        n_chunks = (len(self._frame_bounds) - 1) // ID_BYTES
        footer = struct.pack(
            FOOTER_FORMAT, self._ids_per_chunk, n_chunks, self.n_documents, MAGIC
        )
        self._sink.write(
            b"".join([self._frame_bounds.tobytes(), *self._documents, footer])
        )

    def _write_chunk(self) -> None:
        chunk = self._waiting[: self._ids_per_chunk * ID_BYTES]
        del self._waiting[: len(chunk)]
        for plane in np.frombuffer(chunk, np.uint8).reshape(-1, ID_BYTES).T:
            frame_size = self._sink.write(
                self._compressor.compress(np.ascontiguousarray(plane))
            )
            self._frame_bounds.append(self._frame_bounds[-1] + frame_size)


class ShardReader:
    """Random-access reader for the token ids in one shard. `documents` is its document index."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        end = source.size() - struct.calcsize(FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(FOOTER_FORMAT), max(end, 0))
        if end < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self._ids_per_chunk, n_chunks, n_documents, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        records_size = n_documents * DOCUMENT_INDEX_DTYPE.itemsize
        bounds_size = (n_chunks * ID_BYTES + 1) * 8
        self.documents = np.frombuffer(
            source.read_at(records_size, end - records_size), DOCUMENT_INDEX_DTYPE
        )
        self._frame_bounds = array(
            "Q", source.read_at(bounds_size, end - records_size - bounds_size)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets [start, stop), reading only the chunks that hold them."""
        first_chunk, offset = divmod(start, self._ids_per_chunk)
        chunks = map(self._chunk, range(first_chunk, -(-stop // self._ids_per_chunk)))
        return np.concatenate([np.empty(0, "<u4"), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        bounds = self._frame_bounds[index * ID_BYTES : (index + 1) * ID_BYTES + 1]
        frames = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        planes = [
            np.frombuffer(
                zstandard.decompress(frames[lo - bounds[0] : hi - bounds[0]]), np.uint8
            )
            for lo, hi in pairwise(bounds)
        ]
        return np.column_stack(planes).view("<u4").ravel()
