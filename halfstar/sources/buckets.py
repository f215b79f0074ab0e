"""Hash bucketing for selective key lookups in large Parquet tables.

Each file is sorted by bucket, so a bucket filter can use Parquet statistics and dictionaries to
skip non-matching row groups and pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod

BUCKET = "key_bucket"
N_BUCKETS = 4096


def with_bucket_column(df: DataFrame, *keys: str) -> DataFrame:
    """Add a `BUCKET` column computed from the hash of `keys`."""
    return df.withColumn(BUCKET, pmod(F.hash(*keys), lit(N_BUCKETS)))


def cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance and sort `df` by bucket for writing. Skewed buckets are split across files."""
    return df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


def matching_buckets_filter(df: DataFrame) -> Column:
    """Build a filter for the buckets in `df` that can be pushed down to the scan."""
    return bucket_filter(df.agg(collect_set(BUCKET)).first()[0])


def bucket_filter(buckets: list[int]) -> Column:
    """Build a filter for `buckets`, using one SQL string so it takes a single JVM call."""
    return expr(f"{BUCKET} IN ({', '.join(map(str, buckets))})" if buckets else "false")
