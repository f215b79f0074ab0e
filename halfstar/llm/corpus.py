"""Corpus table schemas and helpers for joining per-document results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Null-safe join key: rows with the same id and text have the same key.
DOC_KEY = ("key_id", "key_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from the file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, which are non-null and deterministic across task retries."""
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(0))
    return [non_null_id.alias("key_id"), xxhash64("doc_id", "text").alias("key_hash")]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add `DOC_KEY` and nest the original columns in a `doc` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("doc"))


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `with_doc_key(docs)` to a narrow results table with at most one row per `DOC_KEY`.

    Uses a shuffle hash join, so texts are shuffled once and never sorted. Duplicate texts are
    distributed by id; adaptive query execution handles skew from fully duplicated rows.
    """
    return with_doc_key(docs).join(results.hint("shuffle_hash"), list(DOC_KEY), how)


def update_doc_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct created by `with_doc_key`, adding or replacing `columns`."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return rows.select(doc.alias("doc")).select("doc.*")
