"""Read, parse and format rating files and personal rating sheets, both headerless text.

A rating line is `user<TAB>item<TAB>rating`; extra fields are ignored. A sheet line is
`item,title,rating` without quoting, and its rating is empty if the user has not rated the item.

Parsing never raises. Each line gets a `status`: either `ok` or its first validation error.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.functions.text import (
    INTEGER_PATTERN,
    DECIMAL_PATTERN,
    parse_decimal,
    parse_id,
    starts_with_fields,
    trim_field,
)
from halfstar.sources.scratch import materialize

STATUS_OK = "ok"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each text `line` at `path` with a unique `line_id` that is not a line number."""
    return _scan_text(spark, path).select(
        monotonically_increasing_id().alias("line_id"), "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each text `line` at `path` with a sequential `line_id` starting at 1.

    Files are ordered by name. Lines are materialized first to count the rows in each input split.
    """
    split_cols = ["file_path", "file_block_start"]
    metadata_cols = (f"_metadata.{name}" for name in split_cols)
    row_id = monotonically_increasing_id().alias("serial")
    lines = materialize(_scan_text(spark, path).select(*metadata_cols, row_id, "line"))
    # This unpartitioned window processes only one row per split.
    n_preceding = F.sum("n_lines").over(Window.orderBy(*split_cols)) - col("n_lines")
    split_offsets = (
        lines.groupBy(*split_cols)
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .select(*split_cols, (n_preceding + 1 - col("first_serial")).alias("shift"))
    )
    line_id = col("serial") + col("shift")
    return lines.join(split_offsets, split_cols).select(
        line_id.alias("line_id"), "line"
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line string").text(path)


def parse_rating_lines(
    lines: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Add `status` and the parsed `user_id`, `item_id` and `rating` (null for invalid lines)."""
    fields = split("line", "\t", 4)
    # One regex match identifies well-formed lines; only the rest are validated field by field.
    is_well_formed = starts_with_fields(
        col("line"), INTEGER_PATTERN, INTEGER_PATTERN, DECIMAL_PATTERN
    )
    parsed_cols = {
        "user_id": get("numbers", 0).try_cast("bigint"),
        "item_id": get("numbers", 1).try_cast("bigint"),
        "rating": get("numbers", 2).try_cast("double"),
    }
    status = (
        when(isnotnull("user_id") & isnotnull("item_id"), _rating_status(scale))
        .when(size(fields) < 3, "too_few_fields")
        .when(
            parse_id(get(fields, 0)).isNull() | parse_id(get(fields, 1)).isNull(),
            "bad_id",
        )
        .otherwise("bad_rating")
    )
    tokenized = lines.withColumn("numbers", when(is_well_formed, fields))
    parsed = _with_pushdown_barrier(
        _with_pushdown_barrier(tokenized, **parsed_cols), status=status
    )
    return parsed.select(
        *lines.columns, "status", *(_null_if_invalid(name) for name in parsed_cols)
    )


def parse_sheet_lines(
    lines: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Parse sheet lines, adding `status`, `item_id`, `title` and `rating`.

    The title spans the first comma to the last, so it may contain commas. If there is only one
    comma, the rest of the line is the title. Lines with an invalid rating keep their item and title.
    """
    item_field = substring_index("line", ",", 1)
    rest = substr("line", length(item_field) + 2)
    rating_field = when(rest.contains(","), substring_index("line", ",", -1))
    title = coalesce(left(rest, length(rest) - length(rating_field) - 1), rest)
    has_comma = col("line").contains(",")
    parsed_cols = {
        "item_id": when(has_comma, parse_id(item_field)),
        "title": nullif(trim_field(title), lit("")),
        "rating": parse_decimal(rating_field),
    }
    status = (
        when(~has_comma, "too_few_fields")
        .when(isnull("item_id"), "bad_id")
        .when(coalesce(trim_field(rating_field), lit("")) == "", STATUS_OK)
        .otherwise(_rating_status(scale))
    )
    parsed = _with_pushdown_barrier(
        _with_pushdown_barrier(lines, **parsed_cols), status=status
    )
    return parsed.select(
        *lines.columns, "status", "item_id", "title", _null_if_invalid("rating")
    )


def _with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator so Spark cannot inline their expressions into later filters."""
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def _rating_status(scale: RatingScale) -> Column:
    return (
        when(isnull("rating"), "bad_rating")
        .when(~scale.contains(col("rating")), "off_scale")
        .otherwise(STATUS_OK)
    )


def _null_if_invalid(col_name: str) -> Column:
    return when(is_ok(), col(col_name)).alias(col_name)


def is_ok() -> Column:
    """Return a predicate that matches valid parsed lines."""
    return col("status") == STATUS_OK


def extract_sheet_ratings(sheet: DataFrame, user_id: int) -> DataFrame:
    """Return the rated lines of a parsed sheet as ratings for `user_id`."""
    user_id_col = lit(user_id).cast("bigint").alias("user_id")
    return sheet.where(isnotnull("rating")).select(
        "line_id", user_id_col, "item_id", "rating"
    )


def extract_sheet_catalog(sheet: DataFrame) -> DataFrame:
    """Return one row per sheet item with its last line's `title` and its line count, `n_lines`."""
    return (
        sheet.where(isnotnull("item_id"))
        .groupBy("item_id")
        .agg(max_by("title", "line_id").alias("title"), count("*").alias("n_lines"))
    )


def format_rating_line() -> Column:
    """Format `user_id`, `item_id` and `rating` as a tab-separated rating line."""
    rating_str = col("rating").cast("string")
    # Spark uses scientific notation for very small and large numbers, which the format disallows.
    decimal_str = when(
        rating_str.contains("E"), format_string("%.30f", "rating")
    ).otherwise(rating_str)
    return concat_ws("\t", "user_id", "item_id", decimal_str)


def format_blank_sheet_line() -> Column:
    """Format `item_id` and `title` as an unrated sheet line, replacing line breaks with spaces."""
    title = translate(coalesce("title", lit("")), "\r\n", "  ")
    return concat_ws(",", "item_id", title, lit(""))


def read_ratings(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Read a rating file. Invalid lines raise when evaluated if `strict`, or else are dropped."""
    parsed = parse_rating_lines(_scan_text(spark, path), scale)
    parse_error = raise_error(format_string("%s in the line: %s", "status", "line"))
    is_valid = when(is_ok(), True).otherwise(parse_error if strict else False)
    return parsed.where(is_valid).select("user_id", "item_id", "rating")


def read_sheet(
    spark: SparkSession, path: str, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Read and parse a sheet file for `extract_sheet_ratings` and `extract_sheet_catalog`."""
    return parse_sheet_lines(read_numbered_lines(spark, path), scale)
