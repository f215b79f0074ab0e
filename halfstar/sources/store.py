"""Versioned Parquet table store with atomic multi-table commits.

A store is a directory. Each run writes its data to new subdirectories of `data/` (segments), then
commits a small manifest to `manifests/` listing each table's segments. Readers use the latest
manifest, so they never see output from an incomplete run. Files are never overwritten or deleted.
"""

import bisect
import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit
from pyspark.sql.types import StructType

from halfstar.sources.buckets import BUCKET, cluster_by_bucket
from halfstar.sources.files import Files
from halfstar.sources.scratch import write_table

# Segment count that triggers compaction of a table's recent small segments.
MAX_SEGMENTS = 16


class Snapshot:
    """A view of a store's tables at one version, with that run's JSON metadata in `facts`."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any]
    ) -> None:
        self._spark = spark
        self._path = path
        self._tables = manifest["tables"]
        self.facts = manifest["facts"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet segments, oldest first."""
        return [
            f"{self._path}/{segment['folder']}"
            for segment in self._tables[name]["segments"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, excluding tombstones."""
        df = self._combine(name, self.folders(name))
        tombstone_col = self._tables[name].get("deleted_if_null")
        return df.where(isnotnull(tombstone_col)) if tombstone_col else df

    def exported(self, name: str) -> str:
        """Return the path of the directory written by `export`."""
        return f"{self._path}/{self.facts[name]}"

    def _combine(self, name: str, segment_paths: Sequence[str]) -> DataFrame:
        """Merge segments on read, dropping rows whose key appears in a later segment."""
        keys = self._tables[name]["keys"]
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not segment_paths:
            return self._spark.createDataFrame([], schema).limit(0)
        base, *deltas = (
            self._spark.read.schema(schema).parquet(path) for path in segment_paths
        )
        if not keys or not deltas:
            return reduce(DataFrame.unionByName, deltas, base)
        changes = reduce(
            DataFrame.unionByName,
            (df.withColumn("_segment", lit(index)) for index, df in enumerate(deltas)),
        )
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("_segment")))
        latest = (
            changes.withColumn("_age", rank)
            .where(col("_age") == 1)
            .drop("_segment", "_age")
        )
        return latest.unionByName(base.join(changes.select(*keys), keys, "left_anti"))


class Transaction(Snapshot):
    """Uncommitted changes on top of a store's latest version, visible only to the writer."""

    def clear(self) -> None:
        """Remove all tables and metadata from the pending version."""
        self._tables.clear()
        self.facts.clear()

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "keys": [], "segments": []}
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **totals: Column,
    ) -> dict[str, Any]:
        """Overwrite the table with `rows` and return `n_rows` plus the `totals` aggregates."""
        segment, metrics = self._write(name, rows, partition_by, **totals)
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "keys": [],
            "segments": [segment],
        }
        return metrics

    def export(self, name: str, rows: DataFrame, kind: str, **options: Any) -> None:
        """Export `rows` as JSON or text for other systems, recording the path in `facts[name]`."""
        self.facts[name] = f"data/{name}-{uuid.uuid4().hex}"
        rows.write.save(self.exported(name), kind, **options)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return them, read back from storage."""
        return self.upsert(name, rows, keys=())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        deleted_if_null: str | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with matching `keys`; return the written rows.

        Only `rows` are written; superseded rows are filtered out on read. A row with a null in the
        `deleted_if_null` column is a tombstone: it deletes its key and is excluded from reads.
        """
        self.declare(name, rows.schema)
        table = self._tables[name]
        segment, metrics = self._write(name, rows)
        if not metrics["n_rows"]:
            return self._combine(name, [])
        table["segments"].append(segment)
        table.update(keys=list(keys), deleted_if_null=deleted_if_null)
        written = self._combine(name, self.folders(name)[-1:])
        if len(table["segments"]) >= MAX_SEGMENTS:
            self._compact(name)
        return written

    def _compact(self, name: str) -> None:
        """Compact recent segments, skipping leading ones larger than all later ones combined."""
        segments = self._tables[name]["segments"]
        sizes = [segment["n_rows"] for segment in segments]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged, _ = self._write(name, self._combine(name, self.folders(name)[start:]))
        segments[start:] = [merged]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **totals: Column,
    ) -> tuple[dict[str, Any], dict[str, Any]]:
        folder = f"data/{name}-{uuid.uuid4().hex}"
        path = f"{self._path}/{folder}"
        rows = cluster_by_bucket(rows) if BUCKET in rows.columns else rows
        _, metrics = write_table(rows, path, partition_by, n_rows=count("*"), **totals)
        return {"folder": folder, "n_rows": metrics["n_rows"]}, metrics


class TableStore:
    """A directory of tables that are committed atomically. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._files = Files(spark)

    def exists(self) -> bool:
        """Return whether the store has a committed version."""
        return self._last_manifest() is not None

    def latest(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        manifest = self._last_manifest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return Snapshot(self._spark, self.path, manifest)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.latest().read(name)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes, if any, when the block exits successfully."""
        previous = self._last_manifest() or {"version": 0, "tables": {}, "facts": {}}
        manifest = copy.deepcopy(previous)
        yield Transaction(self._spark, self.path, manifest)
        if manifest != previous:
            manifest["version"] += 1
            path = self._manifest_path(manifest["version"])
            self._files.write_text(path, json.dumps(manifest, indent=2), replace=False)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return its rows, read back from the store."""
        with self.publishing() as txn:
            txn.replace(name, rows)
        return txn.read(name)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or aborted runs, for a retention job to delete.

        Deleting them is safe only when no run is writing and no reader uses an earlier version.
        """
        names = self._files.matching_names(f"{self.path}/data/*")
        manifest = json.dumps(self._last_manifest())
        folders = (f"data/{name}" for name in names)
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if json.dumps(folder) not in manifest
        ]

    def _last_manifest(self) -> dict[str, Any] | None:
        """Load the latest manifest. Versions are consecutive, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            json.loads(self._files.read_text(self._manifest_path(latest)))
            if latest
            else None
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}.json"
