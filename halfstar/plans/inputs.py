"""Input loaders and output store setup shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.operators.baseline import BaselineModel
from halfstar.operators.cleaning import (
    RATING_COLUMNS,
    select_rating_pairs,
    filter_valid_ratings,
)
from halfstar.operators.personal import append_ratings
from halfstar.sources.scratch import materialize, new_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table
from halfstar.sources.text import (
    is_ok,
    parse_rating_lines,
    parse_sheet_lines,
    extract_sheet_ratings,
)

# Default user ID for personal sheet ratings appended to the collection.
SHEET_USER_ID = 944
# Default expected row counts for validating the train and test tables.
EXPECTED_TRAIN_ROWS = 80_000
EXPECTED_TEST_ROWS = 20_000


def history(
    spark: SparkSession, data_dir: str, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Load the valid training ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"), scale)


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "test_ratings"))


def load_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one user-item pair per test row with non-null IDs, regardless of its rating."""
    return select_rating_pairs(read_table(spark, data_dir, "test_ratings"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalog for the rating history."""
    return read_table(spark, data_dir, "movies")


def load_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the editor-assigned genre labels."""
    return read_table(spark, data_dir, "movie_genres")


def fit_baseline_on_history(spark: SparkSession, data_dir: str) -> BaselineModel:
    """Fit the baseline model on the rating history."""
    return BaselineModel.fit(history(spark, data_dir))


def collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text collection and return the valid ratings with their `line_id`."""
    parsed_df = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return parsed_df.where(is_ok()).select("line_id", *RATING_COLUMNS)


def sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the lines of the personal rating sheet."""
    return parse_sheet_lines(read_table(spark, data_dir, "sheet_lines"))


def load_collection_with_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the text collection with the personal ratings, materialized to avoid reparsing."""
    personal_df = extract_sheet_ratings(sheet(spark, data_dir), SHEET_USER_ID)
    return materialize(append_ratings(collection(spark, data_dir), personal_df))


def open_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the table store in `output_dir`, defaulting to a new scratch directory."""
    return TableStore(spark, output_dir or new_folder(spark, "output"))
