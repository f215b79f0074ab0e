"""Spark session setup tuned for these jobs. The library does not require these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("halfstar")
    return builder.config(map=SETTINGS | (overrides or {})).getOrCreate()
