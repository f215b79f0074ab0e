"""Test substring deduplication against brute-force and SQL references."""

import random
from collections import Counter

import numpy as np
import pytest

from halfstar.llm import queries, queries_sql, substring_dedup, tasks
from halfstar.llm.anchors import DIFFERENCE_COVERS, AnchorCombiner, Cover
from halfstar.llm.substring_dedup import drop_repeated_passages
from tests.compare import assert_same_table
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    run_reference_sql,
    split_words,
)


def reference_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def assert_matches_brute_force(docs, rows, window):
    cleaned = drop_repeated_passages(docs, window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_sample_matches_sql(spark, small_dir):
    expected = run_reference_sql(
        queries_sql.REPEATED_PASSAGE_REMOVAL, small_dir, "documents"
    )
    assert_same_table(
        queries.repeated_passage_removal(spark, small_dir).toArrow(), expected
    )


def test_edge_cases_match_sql(spark, folder_of):
    data_dir = folder_of(make_edge_case_rows())
    expected = run_reference_sql(
        queries_sql.REPEATED_PASSAGE_REMOVAL, data_dir, "documents"
    )
    assert_same_table(
        queries.repeated_passage_removal(spark, data_dir).toArrow(), expected
    )


def test_removes_only_full_window_duplicates_at_every_alignment(docs_of):
    rows = []
    for length in (34, 35):
        for alignment in range(21 * 21):
            passage = [f"p{len(rows)}-{n}" for n in range(length)]
            for offset in divmod(alignment, 21):
                filler = [f"w{len(rows)}-{n}" for n in range(offset + alignment % 3)]
                rows.append(
                    (len(rows), " ".join(filler[:offset] + passage + filler[offset:]))
                )
    assert_matches_brute_force(docs_of(rows), rows, 35)


@pytest.mark.parametrize("window", [1, 12, 50])
def test_overlapping_repeats_with_two_word_vocabulary(docs_of, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(100, 160)
    ]
    rows += [(200, "same " * 51), (201, "again " * 50), *make_edge_case_rows()[:-2]]
    assert_matches_brute_force(docs_of(rows), rows, window)


def test_removes_frequent_passage_across_batches(docs_of, monkeypatch):
    monkeypatch.setattr(tasks, "BYTES_PER_STEP", 1500)
    passages = [
        make_random_text(1000, 40),
        make_random_text(1000, 40),
        make_random_text(1001, 34),
        "",
    ]
    rows = [
        (n, f"{make_random_text(n, n % 5)} own{n} {passages[n % 4]} end{n}")
        for n in range(240)
    ]
    assert_matches_brute_force(docs_of(rows), rows, 35)


@pytest.mark.parametrize(
    "window, bytes_per_step", [(35, 700), (35, 1 << 20), (11, 1200)]
)
def test_exact_truncated_and_edited_duplicates(
    docs_of, monkeypatch, window, bytes_per_step
):
    monkeypatch.setattr(tasks, "BYTES_PER_STEP", bytes_per_step)
    rng, texts = random.Random(window), []
    for seed in range(150):
        variants = [make_random_text(seed, rng.randrange(30, 140)).split()]
        for _ in range(rng.choice([1, 2, 3, 20])):
            words = rng.choice(variants)[rng.choice([0, 0, 0, 1, 5, 21]) :]
            for _ in range(rng.choice([0, 0, 1, 2])):
                words.insert(rng.randrange(len(words) + 1), rng.choice(["x", "y"]))
            variants.append(words)
        texts += map(" ".join, variants)
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        docs_of(rows).sortWithinPartitions("doc_id"), rows, window
    )


def test_exact_duplicates_are_resolved_without_window_comparison(docs_of):
    docs = docs_of([(n, make_random_text(n // 2, 200)) for n in range(60)])
    shared_anchors = substring_dedup._find_shared_anchors(
        docs, Cover.for_window(35)
    ).collect()
    assert len(shared_anchors) == 60 and all(
        row.settled and not row.open for row in shared_anchors
    )


def test_combiner_suppresses_redundant_records_for_frequent_anchor():
    combiner = AnchorCombiner()
    anchor_hashes = np.full(2, 7, np.uint64)
    context_batches = np.array([[1, 1], [1, 1], [2, 2], [1, 1], [3, 4]], np.uint64)
    outputs = [
        combiner.combine(anchor_hashes, batch).to_pydict() for batch in context_batches
    ]
    assert [batch["hash"].count(7) for batch in outputs] == [1, 0, 1, 0, 0]
    assert [sum(batch["is_open"]) for batch in outputs] == [0, 0, 1, 1, 2]


def test_preserves_whitespace_and_extra_columns(docs_of):
    docs = docs_of([(1, " keep\tthis\na b\n c  and\n\nthat"), (2, "x a b c")])
    cleaned = drop_repeated_passages(docs, window=3).select(
        "text", "removed_spans", "anchors"
    )
    assert sort_rows(cleaned.collect()) == [
        (" keep\tthis\nand\n\nthat", [[2, 5]], "extra"),
        ("x ", [[1, 4]], "extra"),
    ]


def test_empty_table(docs_of):
    assert drop_repeated_passages(docs_of([])).collect() == []
