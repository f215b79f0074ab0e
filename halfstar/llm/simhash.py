"""Near-duplicate document detection with SimHash fingerprints."""

from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from halfstar.llm.components import connected_components
from halfstar.llm.corpus import DOC_KEY, key_columns, with_doc_key
from halfstar.llm.gray_index import build_hamming_edges
from halfstar.llm.tasks import map_binary, encode_utf8
from halfstar.llm.words import iter_word_batches
from halfstar.operators.ranking import top_per_group
from halfstar.operators.skew import Lookup
from halfstar.sources.scratch import materialize

SEED = 42
SHINGLES_PER_BATCH = 60_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes, including duplicates. A
    shingle is `shingle_words` consecutive words (or all words, if there are fewer), ASCII-lowercased
    and joined by spaces. Null text, or text with no words, has a fingerprint of zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[int]:
        return [_compute_fingerprint(text, shingle_words) for text in texts]

    return map_binary(fingerprint_batch, encode_utf8(text), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints, including zero, are connected if their Hamming distance is at most `max_distance`.
    `component_id` is the minimum id in the connected component, or null if all its ids are null.
    Edges depend only on the text: rows with null ids connect like any other, and a shared id does
    not create an edge. Duplicate rows are preserved. Long texts are processed in full, in bounded
    batches. Other columns are ignored, regardless of name. Empty input returns an empty result.

    Large groups of exact or near duplicates are salted when component ids are joined back to rows.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", simhash))
    clusters = _cluster_fingerprints(fingerprints, col("doc_id"), max_distance)
    component_ids = clusters.rows.groupBy("root").agg(
        count("*").alias("n_prints"),
        F.min("first").cast("bigint").alias("component_id"),
    )
    labeled = Lookup.build(component_ids, ["root"], "n_prints").attach_to(clusters.rows)
    doc_components = clusters.with_rows(labeled).attach_to(fingerprints)
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum id per group, as defined by `find_near_duplicate_groups`.

    All columns are preserved. A content hash breaks ties between rows with the same id, and in
    groups where all ids are null. Unrelated texts are both kept even if they share an id.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = docs.select(
        isnull("doc_id").alias("has_no_id"), *key_columns(), simhash
    )
    clusters = _cluster_fingerprints(
        fingerprints, struct("has_no_id", *DOC_KEY), max_distance
    )
    min_keys = (
        clusters.rows.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    deduped = top_per_group(
        with_doc_key(docs), DOC_KEY, [xxhash64(col("doc").cast("string"))], 1
    )
    return deduped.join(
        materialize(min_keys.select(*DOC_KEY)).hint("merge"), list(DOC_KEY)
    ).select("doc.*")


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> Lookup:
    """Map each distinct `fingerprint` to `root`, the minimum one in its connected component.

    Fingerprints are deduplicated before the search; `first` is the minimum `sort_key` for each.
    """
    deduped = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("n_rows"), F.min(sort_key).alias("first")
    )
    lookup = Lookup.build(deduped, ["fingerprint"], "n_rows")
    codes = lookup.rows.selectExpr("fingerprint AS code", "fingerprint AS node")
    parents = connected_components(
        build_hamming_edges(codes, lookup.totals["n_keys"], max_distance)
    )
    joined = lookup.rows.join(
        parents.toDF("fingerprint", "parent"), "fingerprint", "left"
    )
    root = coalesce("parent", "fingerprint").alias("root")
    return lookup.with_rows(joined.select("fingerprint", "first", root))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(iter_word_batches(text.lower()))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shingles = zip(*(islice(it, offset, None) for offset, it in enumerate(word_iters)))
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)
