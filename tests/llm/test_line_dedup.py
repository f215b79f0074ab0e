"""Test line deduplication against hand-computed results and reference SQL."""

from halfstar.llm import queries, queries_sql
from halfstar.llm.line_dedup import drop_common_lines
from tests.compare import assert_same_table
from tests.llm.corpora import sort_rows, run_reference_sql


def assert_matches_sql(spark, data_dir):
    expected = run_reference_sql(queries_sql.COMMON_LINE_REMOVAL, data_dir, "documents")
    assert_same_table(queries.common_line_removal(spark, data_dir).toArrow(), expected)
    assert sum(expected["n_dropped"].to_pylist()) > 0


def test_sample_matches_sql(spark, medium_dir):
    assert_matches_sql(spark, medium_dir)


def test_drops_common_lines_after_normalization(docs_of):
    rows = [
        (1, "Menu\nfirst\n\n  MENU\r\nÉté\ntwice\ntwice\ntwice"),
        (2, "menu\n\nété\ntwice"),
        (None, "\tmenu\n\nÉté"),
        (4, "MeNu"),
        (5, None),
    ]
    cleaned = drop_common_lines(docs_of(rows), min_documents=3)
    assert sort_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "pos").collect()
    ) == [
        (1, "first\n\nÉté\ntwice\ntwice\ntwice", 8, 2, "extra"),
        (2, "\nété\ntwice", 4, 1, "extra"),
        (4, "", 1, 1, "extra"),
        (5, "", 1, 0, "extra"),
        (None, "\nÉté", 3, 1, "extra"),
    ]


def test_counts_duplicate_rows_and_keeps_short_lines(docs_of):
    cleaned = drop_common_lines(
        docs_of([(1, "éé\nabc")] * 2), min_documents=2, min_length=3
    )
    assert [row.text for row in cleaned.collect()] == ["éé", "éé"]


def test_handles_documents_with_many_distinct_lines(docs_of):
    rows = [(step, "\n".join(map(str, range(0, 200_000, step)))) for step in (1, 2)]
    cleaned = drop_common_lines(docs_of(rows), min_documents=2).select("doc_id", "text")
    assert sorted(cleaned.collect()) == [
        (1, "\n".join(map(str, range(1, 200_000, 2)))),
        (2, ""),
    ]


def test_empty_table(docs_of):
    assert drop_common_lines(docs_of([])).collect() == []
