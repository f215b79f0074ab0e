"""Helpers for comparing Spark results against DuckDB reference queries."""

import importlib.util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.registry import JOBS
from halfstar.sources.tables import SCHEMAS


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL from a job's companion `_sql` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_job_matches_sql(
    spark: SparkSession, job_name: str, data_dir: str, **options
) -> DataFrame:
    """Run a job, assert that its result matches its reference SQL, and return the result."""
    result = JOBS[job_name](spark, data_dir, **options)
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(job_name), data_dir))
    return result


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, rounding doubles to six decimal places."""
    rows = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(exact_cols + float_cols, names=table.column_names)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
