"""Tests that streaming results are independent of delivery order, batching and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.plans import feeds
from halfstar.plans.inputs_sql import FEED
from halfstar.plans.registry import JOBS
from halfstar.sources.files import Files
from halfstar.sources.store import TableStore
from halfstar.sources.tables import stream_table
from halfstar.streaming import aggregates, lines
from halfstar.streaming.sinks import finish
from tests import samples
from tests.compare import (
    assert_job_matches_sql,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)

EVENT_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ == feeds.__name__ and job is not feeds.stream_ingest_ratings
]


def split_shuffled_rows(rows):
    rows = random.Random(9).sample(rows, len(rows))
    return rows[::2], rows[1::2]


def inject_failure_before_batch_commit(patch):
    """Inject a failure after the output is visible but before the micro-batch is committed."""
    remove_folder = Files.remove_folder

    def remove_and_fail(fs, path):
        remove_folder(fs, path)
        raise RuntimeError("stopped by the test")

    patch.setattr(Files, "remove_folder", remove_and_fail)


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_handles_out_of_order_events_and_batch_replay(
    spark, tmp_path, monkeypatch, name
):
    tables = samples.make_edge_case_tables()
    first_batch, second_batch = split_shuffled_rows(tables["rating_events"])
    data_dir = samples.write_tables(
        tmp_path, ratings=tables["ratings"], rating_events=first_batch
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        inject_failure_before_batch_commit(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            JOBS[name](spark, data_dir, output_dir)
    samples.write_tables(tmp_path, rating_events=second_batch + first_batch[:50])
    assert_job_matches_sql(spark, name, data_dir, output_dir=output_dir)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name",
    ["stream_current_item_means", "stream_rating_sessions", "stream_recommendations"],
)
def test_single_event_avoids_full_store_scan(spark, tmp_path, name):
    # Small Parquet pages make a small table behave like a large one. Disable vectored reads
    # because the file system statistics do not count them.
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "1000")
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    timestamp_expr = (
        "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, pmod(hash(id), 999983))"
    )
    events_df = spark.range(150_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS event_id",
        "xxhash64(id DIV 2) AS user_id",
        "id % 7 AS item_id",
        "'rate' AS kind",
        "double(1 + id % 5) AS rating",
        f"{timestamp_expr} AS rated_at",
        f"{timestamp_expr} AS received_at",
    )
    for table in ("ratings", "rating_events"):
        events_df.write.parquet(f"{tmp_path}/{table}.parquet")
    JOBS[name](session, str(tmp_path), str(tmp_path / "out"))
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out").rglob("*.parquet")
    )

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    event = (1, events_df.first().user_id, 3, "rate", 4, None, datetime(2025, 1, 2))
    samples.write_tables(tmp_path, rating_events=[event])
    bytes_read_before = get_bytes_read()
    JOBS[name](session, str(tmp_path), str(tmp_path / "out"))
    assert 0 < get_bytes_read() - bytes_read_before < stored_bytes / 4


def test_late_and_null_timestamp_events_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    feeds.stream_daily_item_ratings(spark, awkward_dir, str(tmp_path))
    late_events_sql = f"""WITH {FEED} SELECT * EXCLUDE (kind) FROM feed
        WHERE rated_at IS NULL OR received_at > rated_at + INTERVAL 24 HOURS"""
    late_events_df = spark.read.parquet(str(tmp_path / "late_events"))
    assert_same_table(late_events_df.toArrow(), run_sql(late_events_sql, awkward_dir))


def test_every_line_is_loaded_or_quarantined_once(spark, tmp_path):
    all_lines = samples.make_edge_case_tables()["rating_lines"]
    output_dir = str(tmp_path / "out")
    for batch in (*split_shuffled_rows(all_lines), []):
        data_dir = samples.write_tables(tmp_path, rating_lines=batch)
        assert_job_matches_sql(
            spark, "stream_ingest_ratings", data_dir, output_dir=output_dir
        )
    stream_df = stream_table(spark, data_dir, "rating_lines")
    loaded = lines.read_loaded_lines(stream_df, f"{output_dir}/lines")
    valid_ids = {line_id for (line_id,) in loaded.typed.select("line_id").collect()}
    invalid_lines = [
        (line_id, line) for line_id, _, line in all_lines if line_id not in valid_ids
    ]
    assert to_sorted_rows(loaded.quarantine.select("line_id", "line")) == invalid_lines


def test_updates_or_clears_recommendations_only_for_users_with_new_ratings(
    spark, tmp_path
):
    def ingest_and_count_recommendations(*user_item_pairs):
        events = [
            (user * 100 + item, user, item, "rate", 3) for user, item in user_item_pairs
        ]
        data_dir = samples.write_tables(tmp_path, rating_events=events)
        recommendations_df = feeds.stream_recommendations(
            spark, data_dir, str(tmp_path / "out")
        )
        return to_sorted_rows(recommendations_df.groupBy("user_id").count())

    samples.write_tables(tmp_path, ratings=samples.TRAIN)
    assert ingest_and_count_recommendations((1, 40), (9, 10)) == [(1, 2), (9, 5)]
    assert ingest_and_count_recommendations((1, 50), (1, 60)) == [(9, 5)]


def test_running_stream_updates_output_table(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path, rating_events=[(1, 1, 10, "rate", 5)])
    store = TableStore(spark, str(tmp_path / "out"))
    conf_before = spark.conf.getAll
    events_df = stream_table(spark, data_dir, "rating_events")
    query = aggregates.start_statistics(
        events_df, store.path, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        samples.write_tables(tmp_path / "next", rating_events=[(2, 2, 10, "rate", 2)])
        staged_file = tmp_path / "next" / "rating_events.parquet" / "0.parquet"
        staged_file.rename(tmp_path / "rating_events.parquet" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    global_stats_df = store.read(aggregates.STATISTICS_TABLE).where("side = 'global'")
    assert to_sorted_rows(global_stats_df) == [("global", 0, 2, 3.5, 2, 5)]
    assert spark.conf.getAll == conf_before


def test_watermark_evicts_state_without_double_counting(spark, tmp_path):
    january, march = (
        (month, 1, 10, "rate", 4, None, datetime(2025, month, 1)) for month in (1, 3)
    )
    store = TableStore(spark, str(tmp_path / "out"))
    n_evicted = 0
    for batch in ([january, march], [january, march]):
        data_dir = samples.write_tables(tmp_path, rating_events=batch)
        events_df = aggregates.with_watermark(
            stream_table(spark, data_dir, "rating_events"), "7 days"
        )
        query = aggregates.start_statistics(events_df, store.path)
        finish(query)
        states = [
            state
            for progress in query.recentProgress
            for state in progress.stateOperators
        ]
        n_evicted += sum(state.numRowsRemoved for state in states)
        assert all("rocksdbGetCount" in state.customMetrics for state in states)
    assert n_evicted == 1
    assert to_sorted_rows(
        store.read(aggregates.STATISTICS_TABLE).select("n_ratings").distinct()
    ) == [(2,)]
