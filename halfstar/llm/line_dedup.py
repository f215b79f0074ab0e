"""Line-level deduplication of boilerplate shared by many documents: menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.corpus import (
    DOC_KEY,
    key_columns,
    update_doc_columns,
    join_doc_results,
)
from halfstar.operators.skew import Lookup
from halfstar.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Two hashes give 128 bits, making collisions negligible even at a trillion lines.
_LINE_HASH = ("hash_a", "hash_b")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents from every `text`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than `min_length` code points after normalization are always retained. Retained
    lines keep their content and order. Adds `n_lines` (the original line count) and `n_dropped`.

    All rows are preserved. Each row counts once toward a line's document frequency, however often
    it contains the line, even if its id is null or the row is a duplicate. A null or empty text
    counts as one empty line and is returned as an empty string. Long texts are processed in full.
    Other columns pass through unless they share a name with an added column. Empty input produces
    empty output.

    Only hashes and positions are exploded. Counts are partially aggregated before the shuffle, and
    the most frequent lines are salted in the join that finds their positions.
    """
    hashes = transform(
        transform(_split_lines(col("text")), _normalize_line),
        lambda line: _hash_line(line, min_length),
    )
    hashed_docs = materialize(docs.select(*key_columns(), hashes.alias("hashes")))
    common_lines = (
        _deduplicate_hashes_per_doc(hashed_docs)
        .groupBy(*_LINE_HASH)
        .agg(count("*").alias("n_documents"))
        .where(col("n_documents") >= min_documents)
    )
    lines = hashed_docs.select(*DOC_KEY, posexplode("hashes")).select(
        *DOC_KEY, "pos", "col.*"
    )
    dropped_positions = (
        Lookup.build(common_lines, _LINE_HASH, "n_documents")
        .attach_to(lines, "left_semi")
        .groupBy(*DOC_KEY)
        .agg(collect_set("pos").alias("dropped"))
    )
    return _reassemble(join_doc_results(docs, materialize(dropped_positions)))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _normalize_line(line: Column) -> Column:
    stripped = btrim(line, lit(_WHITE_SPACE))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    translated = translate(stripped, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(stripped)).otherwise(translated)


def _hash_line(line: Column, min_length: int) -> Column:
    hash_columns = (xxhash64(lit(name), line).alias(name) for name in _LINE_HASH)
    return when(
        length(left(line, lit(min_length))) == min_length, struct(*hash_columns)
    )


def _deduplicate_hashes_per_doc(hashed_docs: DataFrame) -> DataFrame:
    """Return each document's distinct hashes. Avoids `array_distinct`, which is O(n^2) on structs."""
    sorted_hashes = hashed_docs.select(sort_array("hashes").alias("hashes"))
    distinct_hashes = F.filter(
        "hashes", lambda line, pos: ~line.eqNullSafe(get("hashes", pos - 1))
    )
    return sorted_hashes.select(inline(distinct_hashes))


def _reassemble(df: DataFrame) -> DataFrame:
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    # A generator evaluates the split once; a projection could be inlined into `transform` below.
    lines = explode(array(_split_lines(col("doc.text"))))
    df = df.select("doc", dropped_positions.alias("dropped"), lines.alias("lines"))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return update_doc_columns(
        df,
        text=array_join(
            transform(retained_positions, lambda pos: get("lines", pos)), "\n"
        ),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )
