"""Tests for published tables, scratch tables, and jobs that update stored state."""

import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set, count

from halfstar.functions.scale import RatingScale
from halfstar.operators import current, model_store
from halfstar.operators.baseline import BaselineModel
from halfstar.plans import inputs, recommending
from halfstar.sources import scratch
from halfstar.sources import store as store_module
from halfstar.sources.files import Files
from halfstar.sources.store import TableStore
from halfstar.sources.tables import read_table
from tests.compare import assert_same_table, to_sorted_rows, run_sql, get_reference_sql
from tests.samples import TEST, TRAIN, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_interrupted_transaction_leaves_tables_unchanged(spark, store):
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.publish("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.publishing() as txn:
        txn.replace("numbers", spark.range(5))
        raise KeyboardInterrupt
    previous_df = store.read("numbers")
    assert store.publish("numbers", spark.range(7)).count() == 7
    assert previous_df.count() == 2
    assert sorted(
        pq.read_table(folder).num_rows for folder in store.unused_folders()
    ) == [2, 5]


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.publishing() as txn:
        txn.replace("numbers", spark.range(1))
        store.publish("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_compaction_preserves_upserts_and_appends(ratings_of, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 3)
    rng = random.Random(2)
    expected = {}
    appended_rows = []
    for step, n_users in enumerate([12, 2, 3, 0, 9, 1]):
        users = rng.sample(range(15), n_users)
        batch = {
            user: [(user, k, step) for k in range(rng.randint(1, 3))] for user in users
        }
        rows = [row for group in batch.values() for row in group]
        with store.publishing() as txn:
            txn.upsert("lists", ratings_of(rows), ["user_id"])
            txn.append("log", ratings_of(rows))
        expected = expected | batch
        appended_rows = appended_rows + rows
        assert to_sorted_rows(store.read("lists")) == sorted(sum(expected.values(), []))
        assert len(store.latest().folders("lists")) < 3
    assert to_sorted_rows(store.read("log")) == sorted(appended_rows)


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        Files(spark).write_text(str(tmp_path), "{}", replace=True)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        path = Path.from_uri(scratch.materialize(spark.range(3)).inputFiles()[0])
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert outer_df.count() == 3


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df, _ = checkpoint.replace(spark.range(3))
    auxiliary_df = checkpoint.alongside(spark.range(2))
    paths = [Path.from_uri(df.inputFiles()[0]) for df in (first_df, auxiliary_df)]
    second_df, metrics = checkpoint.replace(first_df.union(auxiliary_df), n=count("*"))
    assert second_df.count() == metrics["n"] == 5
    assert not any(path.exists() for path in paths)


def test_finds_latest_version_without_directory_listing(store, monkeypatch):
    monkeypatch.delattr(Files, "matching_names")
    for number in range(18):
        with store.publishing() as txn:
            txn.facts["number"] = number
        assert store.latest().facts == {"number": number}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_published_model_scores_after_scratch_cleanup(spark, ratings_of, store):
    with scratch.scratch_scope(spark):
        doubled_df = ratings_of(
            [(user, item, 2 * rating) for user, item, rating in TRAIN]
        )
        model_store.publish_model(
            store, BaselineModel.fit(doubled_df, RatingScale(2, 10))
        )
    model = model_store.load_model(store.latest())
    scored_df = model.score(ratings_of(TEST), model.predictions.penalized())
    assert [row[3] for row in to_sorted_rows(scored_df)] == [
        9.853788,
        6.4,
        4.663069,
        7.496403,
        1.853788,
    ]


def test_event_merge_handles_duplicate_and_out_of_order_events(
    spark, awkward_dir, store
):
    events_df = read_table(spark, awkward_dir, "rating_events")
    with store.publishing() as txn:
        current.load_history(txn, inputs.history(spark, awkward_dir))
    for predicate in ("kind = 'withdraw'", "event_id > 200", "event_id < 300"):
        with store.publishing() as txn:
            current.apply_events(txn, events_df.where(predicate))
    expected = run_sql(get_reference_sql("merge_rating_events"), awkward_dir)
    assert_same_table(current.get_current_ratings(store.latest()).toArrow(), expected)

    quarantine_df = store.read(current.QUARANTINE_TABLE)
    rejected_df = (
        events_df.where(current.rejection_reason().isNotNull())
        .select("event_id")
        .distinct()
    )
    assert to_sorted_rows(quarantine_df.select("event_id")) == to_sorted_rows(
        rejected_df
    )
    reasons = quarantine_df.agg(collect_set("reason")).first()[0]
    assert sorted(reasons) == ["bad_rating", "missing_id", "unknown_kind"]


def test_new_user_job_writes_json_and_reports_users_with_few_ratings(
    spark, tmp_path, store
):
    new_user_ratings = [(944, 10, 4), (944, 30, 2), (944, 30, 2), (945, 10, None)]
    new_user_ratings += [(946, item, 3) for item in range(100, 120)]
    movies = [(40, "Delta")]
    data_dir = write_tables(
        tmp_path, ratings=TRAIN, newcomer_ratings=new_user_ratings, movies=movies
    )
    recommending.recommend_newcomers(spark, data_dir, store.path, n=2)
    version = store.latest()
    assert to_sorted_rows(version.read("thin_sheets")) == [(944, 2), (945, 0)]
    assert pq.read_table(*version.folders("lists")).num_rows == 8

    records_df = spark.read.json(f"{store.path}/{version.facts['records']}").orderBy(
        "user_id"
    )
    first, second = records_df.collect()
    assert (first.user_id, second.user_id) == (944, 946)
    for entries in (first.baseline, first.popularity):
        assert [(entry.item_id, entry.title) for entry in entries] == [
            (40, "Delta"),
            (50, None),
        ]
