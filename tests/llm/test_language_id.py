"""Test language identification, including held-out accuracy and label leakage."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from halfstar.llm import queries
from halfstar.llm.byte_network import NetworkSettings, init_network
from halfstar.llm.corpus import read_table
from halfstar.llm.language_id import LanguageModel
from tests.llm.corpora import sort_rows, make_edge_case_rows, make_random_text

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "uvwxyz", "cc": "αβγδε"}
FAST_SETTINGS = NetworkSettings(steps=80)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_random_text(n, 50, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [
        (None, "aa"),
        ("123", "digits"),
        (make_random_text(0, 50), None),
        *rows[:1] * 50,
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, texts_per_language=10, settings=FAST_SETTINGS)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_table(spark, medium_dir, "documents")
    predicted = queries.language_predictions(spark, medium_dir)
    held_out = docs.join(predicted.where("held_out"), "doc_id").collect()
    assert 200 < len(held_out) < 300
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    relabelled = docs.withColumn("lang", when(is_held_out, "zz").otherwise(col("lang")))
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    rerun = queries.language_predictions(spark, str(tmp_path))
    assert sort_rows(rerun.drop("score").collect()) == sort_rows(
        predicted.drop("score").collect()
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = LanguageModel.fit(
        labelled.repartition(5), texts_per_language=10, settings=FAST_SETTINGS
    )
    assert refitted.languages == model.languages == list(ALPHABETS)
    np.testing.assert_allclose(
        refitted.network.filters, model.network.filters, atol=1e-5
    )


def test_prediction_uses_full_text(model, docs_of):
    text = make_random_text(50, 3000, ALPHABETS["aa"]) + make_random_text(
        51, 9000, ALPHABETS["bb"]
    )
    row = model.predict(docs_of([(1, text)])).first()
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.75, abs=0.03)


def test_predict_handles_edge_cases(model, docs_of):
    rows = [*make_edge_case_rows(), (20, "12 + 3 = 15 🙂")]
    predicted = model.predict(docs_of(rows)).collect()
    assert sort_rows((row.doc_id, row.text) for row in predicted) == sort_rows(rows)
    for row in predicted:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_filters_out_mixed_language_and_non_alphabetic_text(model, docs_of):
    mixed = "".join(
        make_random_text(60, 400, alphabet) for alphabet in ALPHABETS.values()
    )
    docs = docs_of(
        [
            (1, make_random_text(61, 30, ALPHABETS["cc"])),
            (2, mixed),
            (3, "..."),
            (4, None),
        ]
    )
    assert model.keep_identified(docs).collect() == docs.where("doc_id = 1").collect()


def test_empty_training_set(labelled, docs_of):
    model = LanguageModel.fit(labelled.limit(0))
    docs = docs_of([(1, "word"), (2, "1")])
    assert {(row.lang_pred, row.score) for row in model.predict(docs).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in model.keep_identified(docs).collect()] == [1]
    assert model.predict(docs_of([])).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = init_network(3, NetworkSettings(window_bytes=16), rng)
    windows = rng.integers(97, 123, (4, 16), np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss(name, delta):
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        return -np.log(
            perturbed.classify([w.tobytes() for w in windows])[range(4), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name
