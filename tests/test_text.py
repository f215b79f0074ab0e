"""Tests for parsing and ingesting rating files and rating sheets."""

import pytest

from halfstar.errors import DataCheckError
from halfstar.plans import loading
from halfstar.sources import text
from halfstar.sources.store import TableStore
from tests.compare import to_sorted_rows
from tests.samples import (
    BAD_RATING_LINES,
    EDGE_CASE_RATING_LINES,
    SHEET_LINES,
    make_arrow_table,
    write_tables,
)


def parse_lines(spark, parser, lines):
    parsed_df = parser(
        spark.createDataFrame(make_arrow_table("sheet_lines", enumerate(lines)))
    )
    return {row.line: tuple(row[2:]) for row in parsed_df.collect()}


def test_parses_edge_case_rating_lines(spark):
    expected = {
        line: ("ok", *values) for line, values in EDGE_CASE_RATING_LINES.items()
    }
    assert (
        parse_lines(spark, text.parse_rating_lines, EDGE_CASE_RATING_LINES) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_rating_lines_have_error_status_and_null_values(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expected = {
        line: (status, None, None, None) for line, status in BAD_RATING_LINES.items()
    }
    assert parse_lines(spark, text.parse_rating_lines, BAD_RATING_LINES) == expected


def test_parses_sheet_lines(spark):
    assert parse_lines(spark, text.parse_sheet_lines, SHEET_LINES) == SHEET_LINES


def test_invalid_line_fails_count_only_in_strict_mode(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text("1\t10\t5\n1\t20\tabc\n")
    assert to_sorted_rows(text.read_ratings(spark, str(path), strict=False)) == [
        (1, 10, 5)
    ]
    with pytest.raises(Exception, match="bad_rating in the line"):
        text.read_ratings(spark, str(path)).count()


def test_lines_are_numbered_across_splits_and_files(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "200")
    (tmp_path / "a.csv").write_text("".join(f"1,Title {n},\n" for n in range(1, 30)))
    (tmp_path / "b.csv").write_text(
        "".join(f"1,Title {n},\r\n" for n in range(30, 101))
    )
    sheet_df = text.read_sheet(spark, str(tmp_path))
    assert to_sorted_rows(sheet_df.select("line_id", "title")) == [
        (n, f"Title {n}") for n in range(1, 101)
    ]
    assert to_sorted_rows(text.extract_sheet_catalog(sheet_df)) == [
        (1, "Title 100", 100)
    ]


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    lines = [
        (1, "train", "1\t10\t5"),
        (2, "test", "2\t10\t4"),
        (3, "train", "3\t10\tgood"),
    ]
    data_dir = write_tables(tmp_path, rating_lines=lines)
    output_dir = str(tmp_path / "out")
    store = TableStore(spark, output_dir)
    with pytest.raises(DataCheckError, match="1 bad lines.*good.*bad_rating"):
        loading.ingest_ratings(spark, data_dir, output_dir, strict=True)
    assert not store.exists()

    for _ in range(2):
        assert loading.ingest_ratings(spark, data_dir, output_dir).count() == 3
    (folder,) = store.latest().folders("ratings")
    train_df = spark.read.parquet(f"{folder}/area=typed/file_name=train")
    assert to_sorted_rows(train_df.select("user_id", "item_id", "rating")) == [
        (1, 10, 5)
    ]
    quarantine_df = spark.read.parquet(f"{folder}/area=quarantine")
    assert to_sorted_rows(quarantine_df.select("line", "status")) == [
        ("3\t10\tgood", "bad_rating")
    ]


def test_strict_catalog_ignores_invalid_ratings_but_rejects_missing_ids(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, sheet_lines=[(1, "1,Alpha,seen")])
    assert to_sorted_rows(loading.read_item_catalog(spark, data_dir, strict=True)) == [
        (1, "Alpha", 1)
    ]
    write_tables(tmp_path, sheet_lines=[(2, "Beta,4")])
    with pytest.raises(DataCheckError, match="bad_id"):
        loading.read_item_catalog(spark, data_dir, strict=True)
    with pytest.raises(DataCheckError, match="has 2 lines, but 3 were expected"):
        loading.personal_rating_profile(spark, data_dir, expected_lines=3)
