"""Collect shuffle and broadcast metrics from Spark's executed query plans."""

from collections import defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql.readwriter import DataFrameWriter

_METRICS = {
    "Exchange": {
        "shuffled_bytes": "dataSize",
        "shuffled_rows": "shuffleRecordsWritten",
    },
    "BroadcastExchange": {"broadcast_rows": "numOutputRows"},
}


class PlanMetrics:
    """Metrics and output columns for each exchange operator in the plans measured so far."""

    def __init__(self):
        self._values = defaultdict(list)

    def measure(self, df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        self._walk(execution.executedPlan())

    def of(self, name, *columns):
        """Return metric `name` for each operator whose output includes all of `columns`."""
        return [
            value
            for value, output_cols in self._values[name]
            if output_cols >= set(columns)
        ]

    def _walk(self, node):
        node_name = node.nodeName()
        for name, spark_metric in _METRICS.get(node_name, {}).items():
            columns = {
                field.partition("#")[0]
                for field in node.output().mkString(";").split(";")
            }
            self._values[name].append(
                (node.metrics().apply(spark_metric).value(), columns)
            )
        if node_name == "AdaptiveSparkPlan":
            self._walk(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            self._walk(node.plan())
        children = node.children()
        for index in range(children.size()):
            self._walk(children.apply(index))


@contextmanager
def measured_writes():
    """Yield a `PlanMetrics` that records every Parquet write made inside the context."""
    metrics = PlanMetrics()
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **options):
        metrics.measure(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        yield metrics
