"""Substring deduplication using difference-cover anchors.

Every repeated window contains an anchor that also occurs elsewhere, so only anchors are matched
across the corpus. Shared anchors are then extended. An anchor with the same context elsewhere is
*settled*: all windows around it are duplicates. If its contexts differ, as at a passage boundary,
one occurrence per context is *open*, and the windows around it are compared individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    row_number,
    shiftleft,
    shiftright,
    size,
    when,
    xxhash64,
)

from halfstar.llm.anchors import AnchorCombiner, Cover
from halfstar.llm.corpus import (
    DOC_KEY,
    key_columns,
    update_doc_columns,
    join_doc_results,
)
from halfstar.llm.tasks import mark_nondeterministic, steps, encode_utf8
from halfstar.llm.words import (
    window_coverage_mask,
    run_bounds,
    hash_windows,
    word_bounds,
    hash_words,
)
from halfstar.sources.scratch import materialize, shuffles_released

_POSITION_SCHEMA = "key_id bigint, key_hash bigint, position int"
_ANCHOR_SCHEMA = "hash bigint, context bigint, is_settled boolean, is_open boolean"
_REMOVAL_RESULT_SCHEMA = (
    "text binary, n_words bigint, n_removed bigint, spans array<array<bigint>>"
)


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    Repeats within one text count, and all occurrences are removed, including the first. Words are
    matched without normalization, against the original input rather than the cleaned text. Each
    word is removed with its trailing whitespace; everything else is unchanged. Adds `n_words`
    (before removal), `n_removed`, and `removed_spans` (zero-based, half-open word ranges).

    Every row is returned, including those with null ids. Duplicate rows count as repeats. Texts
    with fewer than `window` words are unchanged, long texts are searched in full, and null text
    becomes empty. Other columns pass through unless an output column has the same name. Empty input
    returns an empty result.
    """
    cover = Cover.for_window(window)
    with shuffles_released(docs.sparkSession):
        candidates = _find_shared_anchors(docs, cover)
        unique_windows = _find_unique_windows(docs, candidates, cover)
        bitmaps = materialize(candidates.join(unique_windows, list(DOC_KEY), "left"))

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans(
        texts: pa.Array, settled: pa.Array, open_: pa.Array, unique: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts,
            _decode_bitmaps(settled),
            _decode_bitmaps(open_),
            _decode_bitmaps(unique),
        )
        text, n_words, n_removed, spans = zip(
            *(_remove_repeated_spans(t.as_py(), *pos, cover) for t, *pos in rows)
        )
        fields = [
            text,
            n_words,
            n_removed,
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
        ]
        return pa.StructArray.from_arrays(
            fields, ["text", "n_words", "n_removed", "spans"]
        )

    cleaned = mark_nondeterministic(remove_spans)(
        encode_utf8("doc.text"), "settled", "open", "lone"
    )
    return update_doc_columns(
        join_doc_results(docs, bitmaps).select("doc", cleaned.alias("cut")),
        text=col("cut.text").cast("string"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def _find_shared_anchors(docs: DataFrame, cover: Cover) -> DataFrame:
    """Return `settled` and `open` anchor bitmaps for each document that has shared anchors.

    When an anchor repeats within a task, only one row keeps its hash and the rest are spread across
    partitions, so even a passage present in every document does not create a hot key.
    """

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiner = AnchorCombiner()
        for batch in steps(batches):
            words = [hash_words(text.as_py()) for text in batch["text"]]
            positions = [cover.anchors(len(doc_words)) for doc_words in words]
            pos_batch, _ = _build_position_batch(batch, words, positions)
            anchor_batch = combiner.combine(*cover.hashed(words, positions))
            names = pos_batch.column_names + anchor_batch.column_names
            yield pa.record_batch(pos_batch.columns + anchor_batch.columns, names)

    anchors = docs.select(*key_columns(), encode_utf8("text").alias("text")).mapInArrow(
        hash_anchors, f"{_POSITION_SCHEMA}, {_ANCHOR_SCHEMA}"
    )
    anchors = anchors.withColumn(
        "hash", coalesce("hash", xxhash64(*DOC_KEY, "position"))
    )

    # A null context represents multiple contexts. It sorts first and never compares equal.
    context = col("context")
    by_hash = Window.partitionBy("hash").orderBy(context, *DOC_KEY, "position")
    unbounded = by_hash.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_previous = (context == lag(context).over(by_hash)).eqNullSafe(True)
    has_duplicate = matches_previous | (context == lead(context).over(by_hash))
    is_shared = (row_number().over(by_hash) > 1) | (
        context < F.max(context).over(unbounded)
    )
    flagged = anchors.withColumns(
        {
            "is_settled": col("is_settled") | has_duplicate,
            "is_open": col("is_open") | (is_shared & ~matches_previous),
        }
    )
    shared = flagged.where(col("is_settled") | col("is_open"))
    return materialize(
        _encode_bitmaps(shared, settled=col("is_settled"), open=col("is_open"))
    )


def _find_unique_windows(
    docs: DataFrame, candidates: DataFrame, cover: Cover
) -> DataFrame:
    """Return `lone`, a bitmap of the windows that are unique among those around open anchors.

    Finding unique windows instead of duplicates needs only a simple aggregation: it stores a single
    position per window, no matter how often that window repeats.
    """
    half = (cover.window + 1) // 2

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = [hash_words(text.as_py()) for text in batch["text"]]
            masks = map(cover.extended, _decode_bitmaps(batch["open"]), map(len, words))
            pos_batch, offsets = _build_position_batch(
                batch, words, list(map(np.flatnonzero, masks))
            )
            # Hashing both halves gives each window a 128-bit key.
            hashes = hash_windows(np.concatenate(words), half).view(np.int64)
            pos_batch = pos_batch.append_column("head", pa.array(hashes[offsets]))
            yield pos_batch.append_column(
                "tail", pa.array(hashes[offsets + cover.window - half])
            )

    open_anchors = candidates.where(size("open") > 0).select(*DOC_KEY, "open")
    texts = join_doc_results(docs.select("doc_id", "text"), open_anchors, "inner")
    windows = texts.select(
        *DOC_KEY, encode_utf8("doc.text").alias("text"), "open"
    ).mapInArrow(extend_anchors, f"{_POSITION_SCHEMA}, head bigint, tail bigint")
    window_counts = windows.groupBy("head", "tail").agg(
        count("*").alias("n"),
        *(F.min(name).alias(name) for name in (*DOC_KEY, "position")),
    )
    return _encode_bitmaps(window_counts.where(col("n") == 1), lone=lit(True))


def _build_position_batch(
    batch: pa.RecordBatch, words: list[np.ndarray], positions: list[np.ndarray]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one row per document position, and each row's offset into the concatenated words."""
    doc_idx = np.arange(len(batch)).repeat(
        [len(doc_positions) for doc_positions in positions]
    )
    flat = np.concatenate(positions)
    pos_batch = (
        batch.select(DOC_KEY)
        .take(doc_idx)
        .append_column("position", pa.array(flat, pa.int32()))
    )
    return pos_batch, np.cumsum([0, *map(len, words)])[doc_idx] + flat


def _encode_bitmaps(positions: DataFrame, **conditions: Column) -> DataFrame:
    """Encode the positions matching each condition as a sparse bitmap per document.

    Each entry is a long with the block index in the high 32 bits and its bitmask in the low 32.
    """
    position = col("position").cast("bigint")
    block = shiftleft(shiftright(position, 5), 32).alias("block")
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("position") % 32)
    bits = (
        bit_or(when(condition, bit)).alias(name)
        for name, condition in conditions.items()
    )
    arrays = (collect_list(col("block") + col(name)).alias(name) for name in conditions)
    return positions.groupBy(*DOC_KEY, block).agg(*bits).groupBy(*DOC_KEY).agg(*arrays)


def _decode_bitmaps(bitmaps: pa.Array) -> list[np.ndarray]:
    """Decode bitmaps from `_encode_bitmaps` into position arrays. Nulls decode to empty arrays."""
    entries = pc.list_flatten(bitmaps).to_numpy()
    flags = np.unpackbits(entries.astype("<u4").view(np.uint8), bitorder="little")
    entry_idx, bit = np.divmod(np.flatnonzero(flags), 32)
    ends = pc.list_value_length(bitmaps).fill_null(0).to_numpy().cumsum()
    return np.split(
        (entries[entry_idx] >> 32) * 32 + bit, np.searchsorted(entry_idx, ends[:-1])
    )


def _remove_repeated_spans(
    text: bytes,
    settled: np.ndarray,
    open_: np.ndarray,
    unique: np.ndarray,
    cover: Cover,
) -> tuple:
    starts, _ = word_bounds(text)
    if not len(settled) and not len(open_):
        return text, len(starts), 0, []
    is_repeated = cover.extended(open_, len(starts))
    is_repeated[unique] = False
    is_repeated |= cover.extended(settled, len(starts))
    is_removed = window_coverage_mask(
        np.flatnonzero(is_repeated), cover.window, len(starts)
    )
    spans = np.column_stack(run_bounds(is_removed))
    offsets = [0, *np.append(starts, len(text))[spans.ravel()].tolist(), len(text)]
    cleaned = b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
    return cleaned, len(starts), int(is_removed.sum()), spans.tolist()
