"""Tests for files and change sets published downstream. All users and titles are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from halfstar.cli import main
from halfstar.operators import quality
from halfstar.plans import publishing
from halfstar.sources import text
from halfstar.sources.store import TableStore
from tests.compare import to_sorted_rows
from tests.samples import write_tables


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


def read_output_lines(output_dir):
    files = sorted(Path(output_dir).glob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").splitlines()]


def test_split_is_published_atomically(spark, tmp_path, store, monkeypatch):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 6, 1)
    ratings = [
        (1, 10, 2, late),
        (1, 10, 4.5, late),
        (1, 10, 5, early),
        (1, 20, 3, early),
    ]
    ratings += [
        (1, 30, 1, early),
        (1, 40, 2, None),
        (2, 10, 3, late),
        (None, 1, 3),
        (2, 20, 9),
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    options = ["--data", f"{data_dir}/ratings.parquet", "--output-dir", store.path]
    assert main(["split", *options, "--held-out", "0.5"]) == 0

    monkeypatch.setattr(
        quality, "check_unique_pairs", lambda df: quality.check_row_count(df, -1)
    )
    assert main(["split", *options]) == 1
    version = store.latest()
    assert sorted(read_output_lines(version.exported("test"))) == [
        "1\t10\t4.5",
        "1\t30\t1.0",
    ]
    assert sorted(read_output_lines(version.exported("train"))) == [
        "1\t20\t3.0",
        "1\t40\t2.0",
        "2\t10\t3.0",
    ]
    reasons = version.read("quarantine").select("item_id", "reason")
    assert to_sorted_rows(reasons) == [(1, "missing_id"), (20, "bad_rating")]


def test_starter_sheet_lists_selected_items_first_and_is_parseable(
    spark, tmp_path, store
):
    # Item 20 has more raters than item 30, but all of them also rated item 40.
    # Item 99 is not in the movies table.
    users_by_item = {40: [1, 2, 3, 4], 20: [1, 2, 3], 30: [4, 5], 99: range(1, 9)}
    ratings = [
        (user, item, 3) for item, users in users_by_item.items() for user in users
    ]
    movies = [
        (50, "Two\nlines"),
        (40, "Gap, The"),
        (30, None),
        (20, "Twenty"),
        (10, "Unrated"),
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    assert to_sorted_rows(
        publishing.make_starter_sheet(spark, data_dir, store.path, n=2)
    ) == [
        (1, 40, "Gap, The", 4, 4, 4 / 8),
        (2, 30, None, 2, 1, 5 / 8),
    ]
    sheet_path = store.latest().exported("sheet")
    assert read_output_lines(sheet_path) == [
        "40,Gap, The,",
        "30,,",
        "10,Unrated,",
        "20,Twenty,",
        "50,Two lines,",
    ]
    assert to_sorted_rows(
        text.read_sheet(spark, sheet_path).select("status").distinct()
    ) == [("ok",)]


def test_recommendation_changes_are_applied_idempotently(spark, tmp_path, store):
    ratings = [(1, 10, 5), (1, 20, 1), (2, 30, 3)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, rating_events=[(1, 2, 10, "rate", 3)]
    )
    write_tables(tmp_path, rating_events=[(2, 2, 40, "rate", 3), (3, 2, 20, "skip")])
    assert to_sorted_rows(
        publishing.publish_recommendation_changes(spark, data_dir, store.path)
    ) == [
        (1, 40, "added", None, 2),
        (2, 10, "dropped", 1, None),
        (2, 20, "moved", 2, 1),
    ]
    assert publishing.publish_recommendation_changes(
        spark, data_dir, store.path
    ).isEmpty()
    assert to_sorted_rows(store.read("lists")) == [(1, 30, 1), (1, 40, 2), (2, 20, 1)]
    assert to_sorted_rows(store.read("quarantine").select("event_id")) == [(3,)]
