"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"
)

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "test_ratings": _RATINGS_SCHEMA,
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, kind string, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movies": "item_id bigint, title string",
    "movie_genres": "item_id bigint, genres array<string>",
    "newcomer_ratings": "user_id bigint, item_id bigint, rating double",
    "rating_lines": "line_id bigint, file_name string, line string",
    "sheet_lines": "line_id bigint, line string",
    "predictor_runs": "run_id bigint, predictor string, duration_us double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(pattern)
