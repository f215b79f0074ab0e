"""Read and write a corpus as binary token files for model training.

A token directory contains `shards/` (see `shards.py` for the format) and a Parquet `manifest` table
listing each shard and its starting token offset. Each task attempt writes uniquely named files, and
the manifest is written last, from successful attempts only, so orphaned files from a lost executor
are never read. Tasks access the directory through `pyarrow.fs`.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from halfstar.llm.shards import ShardReader, ShardWriter
from halfstar.llm.tasks import BYTES_PER_STEP, batch_by_weight, steps, encode_utf8
from halfstar.llm.tokenizing import ID_BYTES, broadcast_encoder
from halfstar.operators.skew import get_shuffle_partitions
from halfstar.sources.files import Files
from halfstar.sources.scratch import write_table

MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"
)

_WRITTEN_SCHEMA = "file string, n_tokens bigint, n_documents bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_chunk: int = 1 << 16,
    ids_per_shard: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and write the token ids in ascending `doc_id` order.

    Returns the manifest, and fails if `token_dir` already has one. Every row is written. Null ids
    sort first, rows with the same id are adjacent, and null or empty text produces only the EOS
    token. A document of any length may span chunks but never shards. Other columns are ignored.
    Empty input produces an empty manifest.

    Texts are sorted before tokenization because they are smaller than their token ids and because
    range partitioning reads its input twice.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, eos_id)
    uri = _get_shard_dir(spark, token_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        batch_iter = steps(batches)
        for first_batch in batch_iter:
            filename = f"{uuid.uuid4().hex}.planes"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{filename}") as sink:
                writer = ShardWriter(sink, ids_per_chunk)
                for batch in chain([first_batch], batch_iter):
                    token_ids = get_encoder().encode(batch["text"].to_pylist())
                    writer.add(batch["doc_id"].to_pylist(), token_ids)
                    if writer.n_tokens >= ids_per_shard:
                        break
                writer.finish()
                counts = {
                    "n_tokens": writer.n_tokens,
                    "n_documents": writer.n_documents,
                }
                entry = {"file": filename, **counts, "n_bytes": sink.tell()}
            yield pa.RecordBatch.from_pylist([entry])

    # Also sort by text hash and source partition so a hot id can span several range partitions.
    sorted_docs = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
        encode_utf8("text").alias("text"),
    ).orderBy("doc_id", "text_hash", "origin")
    shards = sorted_docs.mapInArrow(write_shards, _WRITTEN_SCHEMA)
    shards = shards.withColumn("place", monotonically_increasing_id())
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("place")) - col("n_tokens")
    manifest = shards.select(
        "file", start.alias("start"), "n_tokens", "n_documents", "n_bytes"
    )
    return write_table(manifest, f"{token_dir}/manifest")[0]


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's `doc_id`, binary token `ids` and global token offset (`start`)."""
    uri = _get_shard_dir(spark, token_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _documents(ShardReader(source), entry["start"])

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{token_dir}/manifest")
    repartitioned = manifest.select("file", "start").repartition(
        get_shuffle_partitions(spark)
    )
    return repartitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, ids binary"
    )


def _documents(reader: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    sizes = reader.documents["n_tokens"].tolist()
    doc_offsets = np.cumsum([0, *sizes])
    for indices in batch_by_weight(
        range(len(sizes)), sizes.__getitem__, BYTES_PER_STEP // ID_BYTES
    ):
        records = reader.documents[indices]
        bounds = doc_offsets[indices[0] : indices[-1] + 2]
        token_ids = np.split(
            reader.read(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": shard_offset + bounds[:-1],
                "ids": pa.array([ids.tobytes() for ids in token_ids], pa.binary()),
            }
        )


def _get_shard_dir(spark: SparkSession, token_dir: str) -> str:
    return Files(spark).qualified(f"{token_dir}/shards")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
