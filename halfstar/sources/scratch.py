"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table and reading it back truncates its lineage in a way that survives executor loss. It
also gives the planner accurate size statistics, so the table is broadcast only if it is small.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.sources.files import Files

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active `scratch_scope`, or else in the checkpoint directory."""
    parent = _scratch_dir.get() or f"{get_checkpoint_dir(spark)}/halfstar"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames built in the block may depend on those tables, so they must be consumed inside it.
    Tables written outside any scope remain in the checkpoint directory, like Spark's checkpoints.
    """
    scope_dir = new_folder(spark, "scope")
    token = _scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        Files(spark).remove_folder(scope_dir)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to a new directory, computing the aggregate metrics `totals` in the same pass.

    Returns the DataFrame read back from storage and the observed metric values.
    """
    observation = Observation()
    if totals:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in totals.items())
        )
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df, observation.get if totals else {}


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute `rows` once and return the stored table and the values of the `totals` metrics."""
    return write_table(rows, new_folder(rows.sparkSession, "table"), **totals)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return the stored table."""
    return materialize_with_metrics(rows)[0]


class IterationCheckpoint:
    """Checkpoint for an iterative job. Each version is deleted once the next is fully written.

    It is bound to the `scratch_scope` it was created in, so each iteration can use its own scope.
    """

    def __init__(self) -> None:
        self._folders: list[str] = []
        self._home = copy_context()

    def replace(
        self, rows: DataFrame, **totals: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version, like `materialize_with_metrics`.

        DataFrames backed by previous versions become unreadable.
        """
        path = self._home.run(new_folder, rows.sparkSession, "table")
        result = write_table(rows, path, **totals)
        for stale_path in self._folders:
            Files(rows.sparkSession).remove_folder(stale_path)
        self._folders = [path]
        return result

    def alongside(self, rows: DataFrame) -> DataFrame:
        """Materialize an auxiliary table that is deleted together with the current version."""
        self._folders.append(self._home.run(new_folder, rows.sparkSession, "table"))
        return write_table(rows, self._folders[-1])[0]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each table write in the block completes.

    Otherwise they occupy executor disk space until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
