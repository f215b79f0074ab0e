"""Test quality metrics against a brute-force reference and predictions against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, length, lit

from halfstar.llm import quality, queries
from halfstar.llm.corpus import read_table
from halfstar.llm.quality import QualityModel
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {n + k for n, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_sample_metrics_match_reference(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    scored = queries.quality_verdicts(spark, medium_dir).collect()
    expected = [reference_quality_metrics(doc["doc_id"], doc["text"]) for doc in docs]
    assert sort_rows(row[:7] for row in scored) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in scored)


def test_edge_cases_and_base_rule_thresholds(docs_of):
    def make_text(n_unique, n_repeats):
        return " ".join([*map(str, range(n_unique)), *"x" * n_repeats])

    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
            20,
        ),
    ]
    docs = docs_of(rows)
    scored = QualityModel.fit(docs, trusted=docs_of([])).judge(docs)
    actual = scored.select(*BASE_COLUMNS, "base_failed").collect()
    assert sort_rows(actual) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert scored.where("kept = base_failed OR score <> 0").isEmpty()


def test_separates_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.where("quality = 1 AND doc_id % 3 > 0"))
    scored = model.judge(docs).where("NOT base_failed").join(labels, "doc_id").collect()
    assert (
        np.mean([row.kept for row in scored if row.quality and row.doc_id % 3 == 0])
        > 0.97
    )
    assert np.mean([row.kept for row in scored if not row.quality]) < 0.2


@pytest.mark.parametrize(
    "is_trusted, is_exact", [(False, True), (True, True), (False, False)]
)
def test_model_is_robust_to_heavily_duplicated_document(
    spark, medium_dir, is_trusted, is_exact
):
    docs = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, medium_dir, "labels")
    trusted = labels.where("quality = 1 AND toxic = 0").select("doc_id")
    source_doc = (
        docs.join(trusted, "doc_id")
        .where("length(text) > 2000")
        .sort(length("text"))
        .first()
    )
    suffix = lit("") if is_exact else col("doc_id").cast("string")
    ids = spark.range(10**9, 10**9 + docs.count() // 2, numPartitions=2).toDF("doc_id")
    duplicates = ids.withColumn("text", concat_ws(" ", lit(source_doc.text), suffix))
    model = QualityModel.fit(
        docs.union(duplicates), trusted.union(ids) if is_trusted else trusted
    )
    scored = model.judge(docs).where("NOT base_failed").join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in scored if row.quality and not row.toxic]) > 0.97
    assert np.mean([row.kept for row in scored if not row.quality]) < 0.1


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_duplicates_do_not_affect_log_ratios_or_median(
    docs_of, monkeypatch, max_broadcast
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", max_broadcast)
    rows = [(n, make_random_text(n, 60 * n)) for n in range(1, 6)]
    baseline = QualityModel.fit(docs_of(rows), docs_of(rows[:3]))
    scores = [row.score for row in baseline.judge(docs_of(rows[:3])).collect()]
    # The first text is trusted only via some of its duplicates. The last row repeats, ID included.
    duplicates = [(n, rows[0][1]) for n in range(10, 20)]
    model = QualityModel.fit(
        docs_of(rows + duplicates + rows[4:] * 9), docs_of(rows[1:3] + duplicates[:5])
    )
    assert np.array_equal(model.log_ratios, baseline.log_ratios)
    assert model.trusted_median == pytest.approx(np.median(scores), abs=1e-4)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_scores_match_hand_computed_values(docs_of, monkeypatch, max_broadcast):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", max_broadcast)
    docs = docs_of([(1, "a b"), (2, "a c")])
    model = QualityModel.fit(
        docs, trusted=docs_of([(1, ""), (1, ""), (None, "")]), prior=0.5
    )
    # 3 of 6 n-grams are trusted, giving ratios of 1.5 / 1.5 ("a"), 1.5 / 1 ("b") and 0.5 / 1 ("c").
    scores = dict(model.judge(docs).select("doc_id", "score").collect())
    assert scores == pytest.approx({1: 2 * np.log(1.5) / 3, 2: 2 * np.log(0.5) / 3})


def test_score_is_length_normalized(docs_of):
    docs = docs_of(
        [(1, make_random_text(1, 500)), (2, make_random_text(2, 500, "xyz"))]
    )
    model = QualityModel.fit(docs, docs.where("doc_id = 1"))
    eval_docs = docs_of(
        [(n, f"{make_random_text(2, 500, 'xyz')} " * n) for n in (1, 10)]
    )
    score_1x, score_10x = (row.score for row in model.judge(eval_docs).collect())
    assert score_1x < 0 and score_10x == pytest.approx(score_1x, rel=0.01)


def test_empty_table(docs_of):
    assert QualityModel.fit(docs_of([]), docs_of([])).judge(docs_of([])).collect() == []
