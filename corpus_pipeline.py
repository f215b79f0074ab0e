"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The command calls `publish`, which persists the cleaned documents and the sequences' token ids.
`run` retains only the packing plan.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes texts of any
length without truncation, treats rows with null or duplicate ids as ordinary documents, and returns
an empty result for empty input.
"""

import argparse
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from halfstar.llm.corpus import read_table, update_doc_columns
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.line_dedup import drop_common_lines
from halfstar.llm.packing import assemble_sequences, pack_chunks
from halfstar.llm.queries import EOS_TOKEN_ID, tokenize_and_chunk, plan_sequences
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import drop_repeated_passages
from halfstar.session import build_session
from halfstar.sources.scratch import (
    IterationCheckpoint,
    scratch_scope,
    shuffles_released,
)
from halfstar.sources.store import TableStore, Snapshot

SEQUENCES = "sequences"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5.

    Null and empty texts are dropped. The model is trained on documents with a non-null `lang`; if
    there are none, every document containing a letter is kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs, min_score=0.5)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and drop documents left blank as a result.

    Texts with no lines removed pass through unchanged, including null and empty ones.
    """
    cleaned_df = drop_common_lines(
        _prepare_text_input(docs), min_documents=10, min_length=1
    )
    return _apply_text_updates(cleaned_df, col("n_dropped") > 0)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Identical rows are deduplicated. Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 35-word spans that occur more than once, and drop documents left blank as a result.

    Texts with no words removed pass through unchanged, including null and empty ones.
    """
    cleaned_df = drop_repeated_passages(_prepare_text_input(docs), window=35)
    return _apply_text_updates(cleaned_df, col("n_removed") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens, returning one row per chunk.

    Longer documents are split. A null or empty document yields a chunk with only the EOS token.
    """
    return plan_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_common_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing to Parquet between stages.

    Once a stage's output is written, its scratch tables and the previous checkpoint are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope(spark), shuffles_released(spark):
            docs, _ = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> Snapshot:
    """Write each cleaning stage's output under the stage name, then the training `sequences`.

    Each table is published as soon as it is complete, with its `n_rows` recorded in `facts` under
    the table name. An interrupted run resumes after the last published table, so the input must not
    change between attempts. An `output_dir` built from a different `data_dir` is rejected.
    """
    store = TableStore(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in [*STAGES[:-1], (SEQUENCES, _build_padded_sequences)]:
        with store.publishing() as draft, scratch_scope(spark), shuffles_released(
            spark
        ):
            if (source_dir := draft.facts.setdefault("data_dir", data_dir)) != data_dir:
                raise ValueError(f"{output_dir} was made from {source_dir}")
            if name not in draft:
                draft.facts[name] = draft.replace(name, stage(spark, docs, data_dir))
        docs = draft.read(name)
    return store.latest()


def _build_padded_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Build the token id sequences planned by `pack_sequences`, padded with the EOS token."""
    return assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs)), pad_id=EOS_TOKEN_ID
    )


def _prepare_text_input(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all columns in `doc` to avoid clashes with operator columns.

    The nested text is reduced to a null marker so that the full text is not shuffled twice.
    """
    df = docs.select("doc_id", "text", struct("*").alias("doc"))
    return df.withColumn(
        "doc", col("doc").withField("text", when(isnotnull("text"), ""))
    )


def _apply_text_updates(cleaned_df: DataFrame, is_changed: Column) -> DataFrame:
    """Update `text` and, if present, `n_chars`, dropping documents that cleaning left blank."""
    updates = {"text": when(isnotnull("doc.text"), col("text"))}
    if "n_chars" in cleaned_df.schema["doc"].dataType.names:
        updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("doc.n_chars")
        )
    return update_doc_columns(
        cleaned_df.where(~is_changed | col("text").rlike(r"\S")), **updates
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="folder for the cleaned documents and the sequences"
    )
    options = parser.parse_args()
    published = publish(build_session(), options.data_dir, options.output_dir)
    print(json.dumps(published.facts, indent=2))
