"""License detection by matching digests of normalized text, using only built-in Spark functions."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.license_texts import (
    NO_LICENSE,
    NOTICE_TEMPLATES,
    get_license_aliases,
    get_license_texts,
)
from halfstar.sources.scratch import materialize_with_metrics

MAX_BROADCAST_DIGESTS = 500_000

# Maps equivalent spellings in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "modelled": "modeled",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright statement up to the end of the line or any license wording on it. The word
# "copyright" alone is not enough, since a wrapped license line may begin with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\r\n]{0,40}?"
    r"(?:©|\([cC]\) *\d|(?i:copyright):? *(?:©|\([cC]\)|[\d<\[])|Copyright (?!Holder|Owner)\p{Lu})"
    r".*?(?=$|(?i:licen[cs]ed under|released under|permission|redistribution|all rights reserved))"
)
_RIGHTS_RESERVED = "allrightsreserved"


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the default (`license`, `text`) catalog of full licenses, headers and notices."""
    templates = explode(lit(NOTICE_TEMPLATES)).alias("wording")
    notices = _create_literal_df(spark, get_license_aliases()).select(
        "license", "text", templates
    )
    notices = notices.select("license", replace("wording", lit("{}"), "text"))
    return _create_literal_df(spark, get_license_texts()).union(notices)


def read_license_texts(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a catalog from a directory of files named by license, as published by SPDX."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return (
        spark.read.text(license_dir, wholetext=True)
        .select(license_id, "value")
        .toDF("license", "text")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the sorted detected `licenses` and an `is_license_text` flag for each `doc_id`.

    A license matches if a whole document, paragraph or line has the digest of a full catalog
    `text`, or if consecutive paragraphs or lines match the digests of all its paragraphs, as in a
    source file header. Matching ignores case, whitespace, punctuation, comment markers, copyright
    lines and equivalent spellings. It is otherwise exact, so mentions and modified licenses are not
    detected. If the catalog lists one text under several names, all are reported. "All rights
    reserved" often precedes a license grant, so it is only reported when nothing else matches.

    Rows with the same id, including null, are aggregated together. Null and empty texts have no
    licenses. Other columns are not read, and empty input produces empty output. Texts are scanned
    in full regardless of length but are not shuffled: each document emits one narrow row, plus one
    per match.
    """
    digests, metrics = materialize_with_metrics(
        _compute_catalog_digests(catalog), n_digests=count("*")
    )
    join_strategy = (
        "broadcast" if metrics["n_digests"] <= MAX_BROADCAST_DIGESTS else "shuffle_hash"
    )
    start = (col("place") - col("part")).alias("start")
    matches = (
        _compute_document_digests(docs)
        .join(digests.hint(join_strategy), "digest", "left")
        .where((col("place") == 0) | isnotnull("license"))
        .groupBy("doc_id", "text_hash", "license", "form", start)
        .agg((size(collect_set("part")) == F.max("n_parts")).alias("is_complete"))
    )
    detected = sort_array(collect_set(when(col("is_complete"), col("license"))))
    licenses = when(size(detected) > 1, array_remove(detected, NO_LICENSE)).otherwise(
        detected
    )
    is_full_match = count_if(col("is_complete") & (col("start") == 0)) > 0
    return matches.groupBy("doc_id").agg(
        licenses.alias("licenses"), is_full_match.alias("is_license_text")
    )


def normalize_license_text(text: Column | str) -> Column:
    """Strip copyrights, lowercase, normalize spelling, and keep only alphanumerics and newlines."""
    text = lower(regexp_replace(coalesce(text, lit("")), _COPYRIGHT_LINE, ""))
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _compute_catalog_digests(catalog: DataFrame) -> DataFrame:
    """Compute a `digest` for each `part` of a catalog entry's two forms: full text and paragraphs."""
    lines = col("lines")
    paragraphs = F.filter(
        _split_paragraphs(lines),
        lambda paragraph: ~paragraph.isin("", _RIGHTS_RESERVED),
    )
    return (
        catalog.select("license", normalize_license_text("text").alias("lines"))
        .select(
            "license",
            explode(array(array(_concat_lines(lines)), paragraphs)).alias("units"),
        )
        .select(
            "license",
            xxhash64("units").alias("form"),
            size("units").alias("n_parts"),
            posexplode("units").alias("part", "unit"),
        )
        .where(col("unit") != "")
        .select(_digest("unit"), "license", "form", "n_parts", "part")
        .distinct()
    )


def _compute_document_digests(docs: DataFrame) -> DataFrame:
    """Compute a `digest` for each full text (at `place` 0), then its paragraphs, then its lines."""
    # Separators prevent a consecutive match from spanning unit types (text, paragraph, line).
    lines = col("lines")
    separator = array(lit(""))
    units = concat(
        array(_concat_lines(lines)),
        separator,
        _split_paragraphs(lines),
        separator,
        split(lines, "\n"),
    )
    text_hash = xxhash64("text").alias("text_hash")
    return (
        docs.select("doc_id", text_hash, normalize_license_text("text").alias("lines"))
        .select("doc_id", "text_hash", posexplode(units).alias("place", "unit"))
        .where((col("place") == 0) | (col("unit") != ""))
        .select("doc_id", "text_hash", "place", _digest("unit"))
    )


def _split_paragraphs(lines: Column) -> Column:
    """Split normalized text into single-line paragraphs. Empty if there is no paragraph break."""
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n+")).otherwise(array())
    return transform(paragraphs, _concat_lines)


def _concat_lines(lines: Column) -> Column:
    """Join normalized lines, dropping a non-trailing "all rights reserved" as copyright text."""
    return regexp_replace(replace(lines, lit("\n")), f"{_RIGHTS_RESERVED}(?=.)", "")


def _digest(column_name: str) -> Column:
    return sha2(column_name, 256).alias("digest")


def _create_literal_df(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Embed rows in the query plan as a literal; `createDataFrame` would start Python workers."""
    records = json.dumps([{"license": spdx, "text": text} for spdx, text in rows])
    parsed = from_json(lit(records), "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
