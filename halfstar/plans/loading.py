"""Jobs that ingest text lines and rating events into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from halfstar.operators import current, personal
from halfstar.operators.cleaning import RATING_COLUMNS, filter_valid_ratings
from halfstar.plans import inputs
from halfstar.sources import text
from halfstar.sources.ingest import load_lines, require_line_count
from halfstar.sources.tables import read_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings from the text collection."""
    return inputs.collection(spark, data_dir).select(*RATING_COLUMNS)


def ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the rating lines and return each with its parse status.

    Valid rows are written partitioned by source file, and invalid rows are quarantined.
    """
    parsed_df = text.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    with inputs.open_output_store(spark, output_dir).publishing() as draft:
        result = load_lines(
            draft, "ratings", parsed_df, strict=strict, partition_by=["file_name"]
        )
    # Spark reads an empty partition value back as null.
    lines_df = result.rows.fillna({"file_name": ""})
    return lines_df.select("line_id", "file_name", "status", *RATING_COLUMNS)


def read_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings from the personal sheet under its owner's user ID."""
    return text.extract_sheet_ratings(
        inputs.sheet(spark, data_dir), inputs.SHEET_USER_ID
    ).select(*RATING_COLUMNS)


def personal_rating_profile(
    spark: SparkSession, data_dir: str, expected_lines: int | None = None
) -> DataFrame:
    """Summarize the personal sheet and flag whether it rates enough items for recommendations."""
    sheet_df = inputs.sheet(spark, data_dir)
    if expected_lines is not None:
        require_line_count("sheet", sheet_df.count(), expected_lines)
    return personal.summarize_sheet(sheet_df)


def read_item_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return the personal sheet's item catalog, quarantining malformed lines."""
    sheet_df = inputs.sheet(spark, data_dir)
    with inputs.open_output_store(spark, output_dir).publishing() as draft:
        result = load_lines(
            draft, "sheet", sheet_df, strict=strict, good=isnotnull("item_id")
        )
        draft.replace("catalog", text.extract_sheet_catalog(result.typed))
    return draft.read("catalog")


def append_personal_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the union of the text collection and the personal ratings, tagged by `origin`."""
    personal_df = text.extract_sheet_ratings(
        inputs.sheet(spark, data_dir), inputs.SHEET_USER_ID
    )
    collection_df = inputs.collection(spark, data_dir).select(
        lit("collection").alias("origin"), "*"
    )
    combined_df = collection_df.unionByName(
        personal_df.withColumn("origin", lit("sheet"))
    )
    return inputs.open_output_store(spark, output_dir).publish("ratings", combined_df)


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users' ratings to the rating history without deduplicating."""
    new_ratings_df = filter_valid_ratings(
        read_table(spark, data_dir, "newcomer_ratings")
    )
    return personal.append_ratings(inputs.history(spark, data_dir), new_ratings_df)


def merge_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge events into the stored history and return the current rating per user-item pair."""
    store = inputs.open_output_store(spark, output_dir)
    if not store.exists():
        with store.publishing() as draft:
            current.load_history(draft, inputs.history(spark, data_dir))
    with store.publishing() as draft:
        current.apply_events(draft, read_table(spark, data_dir, "rating_events"))
    return current.get_current_ratings(draft)
