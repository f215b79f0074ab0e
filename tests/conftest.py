"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.dataset
import pytest

from halfstar.session import build_session
from halfstar.sources import scratch
from tests import samples

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny queries, which do not benefit from the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = dict.fromkeys(samples.SCHEMAS, ())
    return samples.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def ratings_of(spark):
    """Return a factory that builds a DataFrame from (user, item, rating) tuples."""
    return lambda rows: spark.createDataFrame(
        samples.make_arrow_table("newcomer_ratings", rows)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_tables(monkeypatch):
    """Record the columns and row count of every scratch table that a test writes."""
    tables, original_write = [], scratch.write_table

    def record_write(df, path, **totals):
        result = original_write(df, path, **totals)
        tables.append((df.columns, pyarrow.dataset.dataset(path).count_rows()))
        return result

    monkeypatch.setattr(scratch, "write_table", record_write)
    return tables
