"""Ranking and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from halfstar.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **weights: Column
) -> DataFrame:
    """Add a running total of each of `weights` per `keys` group, including the current row.

    Rows are range-partitioned by the sort order. Each partition computes a local running total and
    offsets it by the total of the preceding partitions. The partitioned data is materialized
    because range boundaries are sampled, and both steps must see the same boundaries. `keys` may
    be empty, and the key columns must not contain nulls.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    # This window has one row per range, so its size is bounded by the number of partitions.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(offset_window), lit(0))
                for name in weights
            }
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(totals)
        .select(*df.columns, *weights)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `order_by`, with a 1-based `rank` column.

    For small `n`, Spark's window group limit keeps only `n` rows per group in each task before the
    shuffle. Above that threshold Spark would sort each group in a single task, so ranks are
    computed over range partitions instead.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).where(col("rank") <= n)
    ranked = with_running_totals(df, keys, order_by, rank=lit(1)).where(
        col("rank") <= n
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the overall top `n` rows by `order_by`, with a 1-based `rank` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)
