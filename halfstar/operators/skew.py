"""Skew-resistant joins for data where one user, item or pair has a large share of the rows.

Adaptive query execution splits a skewed join only if nothing else uses the join's partitioning,
and never in a stateful streaming query. Known hot keys are therefore salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.store import Transaction, Snapshot

# Keys with fewer rows than this are too small to cause straggler tasks.
MIN_HOT_ROWS = 100_000
# Narrow rows per task: the minimum that justifies the task overhead, and the target maximum.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 4_000_000
# Caps the task count at this multiple of the session's partitions, overriding MAX_ROWS_PER_TASK.
MAX_WAVES = 16
# Lookups with at most this many narrow rows can be broadcast.
MAX_BROADCAST_KEYS = 200_000
# Estimated size of one group in an aggregation hash table, measured in narrow rows.
ROWS_PER_GROUP = 8
SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Choose a partition count for `n_rows`: one per core, adjusted for the per-task row limits."""
    cores = spark.sparkContext.defaultParallelism
    min_partitions = min(cores, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    max_partitions = MAX_WAVES * max(cores, get_shuffle_partitions(spark))
    return max(
        1, min_partitions, min(max_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    )


def choose_core_aligned_partitions(spark: SparkSession, n_rows: float) -> int:
    """Round `choose_num_partitions` to a multiple of the core count to avoid idle cores.

    Partition counts below the core count are returned unchanged.
    """
    n_partitions = choose_num_partitions(spark, n_rows)
    cores = spark.sparkContext.defaultParallelism
    return n_partitions if n_partitions < cores else round(n_partitions / cores) * cores


def sized(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast or shuffle hash hint to the smaller side of a join, of at most `n_rows` rows.

    The planner relies on file sizes, which make millions of narrow rows look small. Neither
    strategy sorts the larger side, so it is not buffered in memory or spilled.
    """
    return rows.hint("broadcast" if n_rows <= MAX_BROADCAST_KEYS else "shuffle_hash")


def get_hot_key_threshold(spark: SparkSession, n_rows: int) -> float:
    """Return the row count above which a key is hot. At most two keys per partition can qualify."""
    return max(MIN_HOT_ROWS, n_rows / (2 * get_shuffle_partitions(spark)))


def find_hot_keys(rows: DataFrame, n_rows: int, *columns: str) -> dict[str, list[int]]:
    """Return the `xxhash64` of the hot keys in each of `columns`, in one pass over `n_rows` rows."""
    hot_hashes = {column: [] for column in columns}
    threshold = get_hot_key_threshold(rows.sparkSession, n_rows)
    if n_rows > threshold:
        counts = rows.select(posexplode(array(*columns))).groupBy("pos", "col").count()
        hashes_df = counts.where(col("count") > threshold).select(
            "pos", xxhash64("col")
        )
        for column_index, key_hash in sorted(hashes_df.collect()):
            hot_hashes[columns[column_index]].append(key_hash)
    return hot_hashes


def salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    """Add a salt column to spread hot keys across partitions. `hot` holds their `xxhash64` values.

    The salt is derived from the partition ID rather than row content, so exact duplicates are
    spread too and a retried task assigns the same salts.
    """
    salt = spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(SALT, when(xxhash64(*keys).isin(*hot), salt).otherwise(0))


def replicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    """Replicate hot-key rows once for each salt value that `salt_hot_keys` can assign."""
    max_salt = when(
        xxhash64(*keys).isin(*hot), get_shuffle_partitions(rows.sparkSession) - 1
    )
    return rows.withColumn(SALT, explode(sequence(lit(0), max_salt.otherwise(0))))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, for joining to a fact table with many."""

    rows: DataFrame
    keys: Sequence[str]
    hot: Sequence[int] = ()
    totals: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def build(
        cls, rows: DataFrame, keys: Sequence[str], weight_col: str, **totals: Column
    ) -> "Lookup":
        """Materialize `rows` and detect hot keys from `weight_col`, each row's fact row count.

        The result's `totals` holds the requested aggregates, plus `n_keys`, `total_weight` and
        `max_weight`.
        """
        table, metrics = materialize_with_metrics(
            rows,
            n_keys=count("*"),
            total_weight=coalesce(F.sum(weight_col), lit(0)),
            max_weight=coalesce(F.max(weight_col), lit(0)),
            **totals,
        )
        threshold = get_hot_key_threshold(rows.sparkSession, metrics["total_weight"])
        hot_hashes = []
        if metrics["max_weight"] > threshold:
            hashes_df = table.where(col(weight_col) > threshold).select(xxhash64(*keys))
            hot_hashes = sorted({key_hash for (key_hash,) in hashes_df.collect()})
        return cls(table, keys, hot_hashes, metrics)

    @classmethod
    def load(cls, version: Snapshot, name: str) -> "Lookup":
        """Load the lookup that `save` stored under `name`."""
        return cls(version.read(name), **version.facts[name])

    def save(self, transaction: Transaction, name: str) -> None:
        """Write the table and its metadata to `transaction` under `name`."""
        transaction.replace(name, self.rows)
        transaction.facts[name] = {
            "keys": list(self.keys),
            "hot": list(self.hot),
            "totals": self.totals,
        }

    def with_rows(self, rows: DataFrame) -> "Lookup":
        """Return a copy backed by `rows`, with the same join keys and hot keys."""
        return replace(self, rows=rows)

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a copy with only the join keys and `columns`."""
        return self.with_rows(self.rows.select(*self.keys, *columns))

    def where(self, condition: Column) -> "Lookup":
        """Return a copy filtered by `condition`."""
        return self.with_rows(self.rows.where(condition))

    def renamed(self, **names: str) -> "Lookup":
        """Return a copy with columns renamed, given as `old="new"`."""
        keys = [names.get(key, key) for key in self.keys]
        return replace(self, rows=self.rows.withColumnsRenamed(names), keys=keys)

    def sized(self, n_rows: int | None = None) -> "Lookup":
        """Return a copy with a join hint suited to `n_rows` rows (default: one per key)."""
        n_rows = self.totals["n_keys"] if n_rows is None else n_rows
        hot_hashes = self.hot if n_rows > MAX_BROADCAST_KEYS else ()
        return replace(self, rows=sized(self.rows, n_rows), hot=hot_hashes)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Repartition the `facts` this lookup summarizes by key, sized for in-memory aggregation.

        Useful before an aggregation with nearly as many groups as rows, where map-side partial
        aggregation would buffer all of its input without reducing it.
        """
        n_partitions = choose_num_partitions(
            facts.sparkSession, self.totals["total_weight"] * ROWS_PER_GROUP
        )
        if not self.hot:
            return facts.repartition(n_partitions, *self.keys)
        return (
            salt_hot_keys(facts, self.keys, self.hot)
            .repartition(n_partitions, *self.keys, SALT)
            .drop(SALT)
        )

    def attach_to(
        self, facts: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Join `facts` to this lookup on its keys (inner, left, semi or anti), salting hot keys."""
        join_keys = [*self.keys, *also_on]
        if not self.hot:
            return facts.join(self.rows, join_keys, how)
        salted_facts = salt_hot_keys(facts, self.keys, self.hot)
        replicated_lookup = replicate_hot_keys(self.rows, self.keys, self.hot)
        return salted_facts.join(replicated_lookup, [*join_keys, SALT], how).drop(SALT)


def join_lookups(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join `facts` to lookups that have one key column and were built from another dataset.

    The hot keys in `facts` may differ from those in that dataset, so small lookups are broadcast
    and large ones are salted using key counts from `facts` itself.
    """
    large_lookup_keys = [
        lookup.keys[0]
        for lookup in lookups
        if lookup.totals["n_keys"] > MAX_BROADCAST_KEYS
    ]
    hot_hashes = (
        find_hot_keys(facts, facts.count(), *large_lookup_keys)
        if large_lookup_keys
        else {}
    )
    for lookup in lookups:
        (key,) = lookup.keys
        lookup_df = lookup.rows if key in hot_hashes else broadcast(lookup.rows)
        facts = replace(lookup, rows=lookup_df, hot=hot_hashes.get(key, ())).attach_to(
            facts, "left"
        )
    return facts


def count_by(rows: DataFrame, key: str, name: str, **totals: Column) -> Lookup:
    """Build a lookup of row counts per `key`, stored in the column `name`."""
    return Lookup.build(
        rows.groupBy(key).agg(count("*").alias(name)), [key], name, **totals
    )
