"""Pack documents into training sequences using first-fit decreasing within random groups."""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.tokenizing import ID_BYTES, count_ids, pack_ids
from halfstar.sources.scratch import materialize_with_metrics

MAX_SEQUENCE_LENGTH = 4096


def split_into_chunks(
    encoded_docs: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's binary `ids` into chunks of `capacity` tokens, plus any remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and the chunk's `ids`. Documents that fit are
    not split, and null or empty `ids` produce no chunks. Null and duplicate document ids pass
    through.
    """
    token_count = count_ids("ids").alias("doc_tokens")
    non_empty_docs = encoded_docs.select("doc_id", "ids", token_count).where(
        col("doc_tokens") > 0
    )

    def build_chunk(start: Column) -> Column:
        ids = col("ids").substr(
            (start * ID_BYTES + 1).cast("int"), lit(capacity * ID_BYTES)
        )
        length = least(col("doc_tokens") - start, lit(capacity))
        return struct(start.alias("start"), length.alias("length"), ids.alias("ids"))

    starts = sequence(lit(0), col("doc_tokens") - 1, lit(capacity))
    return non_empty_docs.select(
        "doc_id", "doc_tokens", inline(transform(starts, build_chunk))
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, packing sequences contiguously from 0.

    Chunks require `doc_id`, `start`, and a `length` from 1 to `capacity`. Other columns pass
    through, so drop `ids` first if only the packing plan is needed. Each row is assigned once,
    including duplicates. Ties in length are broken by `doc_id` and `start`. Existing `sequence_id`
    and `offset` columns are replaced. Empty input produces empty output.

    Chunks are hashed by `doc_id` and `start` into groups of about `group_size`, so the same chunks
    and `seed` produce the same packing on any cluster. If duplicate or null ids cause an oversized
    group, the hash is salted with each row's file name and row index in the materialized table.
    """
    invalid_count = count("*") - count_if(col("length").between(1, capacity))
    materialized, metrics = materialize_with_metrics(
        chunks.drop("sequence_id", "offset"),
        n_pieces=count("*"),
        n_misfits=invalid_count,
    )
    if metrics["n_misfits"]:
        raise ValueError(
            f"{metrics['n_misfits']} pieces have no length from 1 to {capacity}"
        )

    def assign_groups(*salt_columns: Column) -> DataFrame:
        n_groups = max(1, math.ceil(metrics["n_pieces"] / group_size))
        group = pmod(
            xxhash64(lit(seed), "doc_id", "start", *salt_columns), lit(n_groups)
        )
        return materialized.select(group.alias("group"), struct("*").alias("piece"))

    groups = assign_groups()
    if (
        not groups.groupBy("group")
        .count()
        .where(col("count") > 2 * group_size)
        .isEmpty()
    ):
        file_metadata = materialized.metadataColumn("_metadata")
        groups = assign_groups(file_metadata["file_name"], file_metadata["row_index"])

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group["piece"].combine_chunks()
        sort_keys = pa.table(
            {name: rows.field(name) for name in ("length", "doc_id", "start")}
        )
        sort_order = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = rows.take(pc.sort_indices(sort_keys, sort_order))
        bins, offsets = first_fit(rows.field("length").to_pylist(), capacity)
        base_id = group["group"][0].as_py() << 32
        return pa.table(
            {"piece": rows, "bin": [base_id + n for n in bins], "offset": offsets}
        )

    schema = groups.select("piece").schema.add("bin", "long").add("offset", "long")
    packed = groups.groupBy("group").applyInArrow(pack_group, schema)
    chunk = col("piece").withField("sequence_id", col("bin"))
    chunk = chunk.withField("offset", col("offset"))
    return packed.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sequence's `n_tokens`, `piece_offsets` (attention boundaries) and `ids`.

    A sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_BYTES
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(ids, padded_bytes.cast("int"), lit(pack_ids([pad_id]))).alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin that fits it. Return the bins and offsets.

    Uses a tournament tree whose leaves store each bin's remaining capacity and whose internal nodes
    store the maximum of their children. Finding a bin and updating the tree are both O(log n).
    """
    n_leaves = 1 << max(0, len(lengths) - 1).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        bins.append(node - n_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets
