"""Test that each corpus pipeline stage is applied and produces valid input for the next."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm.corpus import read_table
from halfstar.sources.scratch import materialize, new_folder
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_expected_documents(spark, folder_of, plain_ids):
    clean_texts = {n: make_random_text(n, 80) for n in range(12)}
    rows = [(n, f"{text}\nShared footer") for n, text in clean_texts.items()]
    rows += [
        (20, "12345"),
        (21, None),
        (22, "shared FOOTER"),
        (23, clean_texts[3].upper()),
    ]
    rows += [
        (n, f"{make_random_text(n, 90)} {make_random_text(99, 60)}") for n in (30, 31)
    ] + [(32, "echo " * 70)]
    data_dir = folder_of(rows)

    docs = read_table(spark, data_dir, "documents")
    dropped_ids = {}
    input_dtypes = docs.dtypes
    previous_ids = dict(rows).keys()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids[name], previous_ids = (
            previous_ids - rows_by_id.keys(),
            rows_by_id.keys(),
        )
        assert docs.dtypes == input_dtypes
    assert list(dropped_ids.values()) == [{20, 21}, {22}, {23}, {32}]
    expected = clean_texts | {n: make_random_text(n, 90) for n in (30, 31)}
    assert {
        n: " ".join(split_words(row.text)) for n, row in rows_by_id.items()
    } == expected
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())

    chunks = corpus_pipeline.run(spark, data_dir).select("doc_id", "length").collect()
    assert dict(chunks) == {n: len(plain_ids(text)) for n, text in expected.items()}


@pytest.mark.parametrize("name", ["line_dedup", "substring_dedup"])
def test_text_is_unchanged_when_nothing_is_removed(spark, docs_of, name):
    docs = docs_of(make_edge_case_rows()[:7])
    assert sort_rows(STAGES[name](spark, docs, "").collect()) == sort_rows(
        docs.collect()
    )


def test_interrupted_run_resumes_and_publishes_all_tokens(
    spark, folder_of, plain_ids, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    clean_texts = {n: make_random_text(n, 80) for n in range(5)}
    data_dir = folder_of([*clean_texts.items(), (7, clean_texts[0]), (8, None)])
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], ("line_dedup", fail), *stages[2:]]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("language_id", fail), *stages[1:]])
    published = corpus_pipeline.publish(spark, data_dir, str(tmp_path))

    assert [published.facts[name]["n_rows"] for name, _ in stages[:-1]] == [6, 6, 5, 5]
    assert (
        dict(published.read("substring_dedup").select("doc_id", "text").collect())
        == clean_texts
    )
    (sequence,) = published.read(corpus_pipeline.SEQUENCES).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    chunks = [
        ids[a:b] for a, b in pairwise([*sequence.piece_offsets, sequence.n_tokens])
    ]
    assert len(ids) == 4096 and sorted(chunks) == sorted(
        map(plain_ids, clean_texts.values())
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.publish(spark, folder_of([]), str(tmp_path))


def test_empty_table_leaves_only_final_output_in_scratch_dir(spark, folder_of):
    scratch_dir = Path(new_folder(spark, "unused")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
