"""Load parsed text lines into a store, quarantining invalid lines."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from halfstar.errors import DataCheckError
from halfstar.sources.store import Transaction
from halfstar.sources.text import is_ok

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedLines:
    """Ingested lines, stored in the Parquet partitions `area=typed` and `area=quarantine`."""

    rows: DataFrame

    @property
    def typed(self) -> DataFrame:
        """The parsed values of the valid lines."""
        return self.rows.where(col("area") == "typed").drop("area", "status", "line")

    @property
    def quarantine(self) -> DataFrame:
        """The invalid lines, with their raw text and parse status."""
        return self.rows.where(col("area") == "quarantine").drop("area")


def route_lines(parsed_df: DataFrame, good: Column | None = None) -> DataFrame:
    """Add the `area` partition column and null out the raw text of valid lines.

    `good` is the validity predicate. By default, a line is valid if its status is ok.
    """
    good = is_ok() if good is None else good
    area = when(good, "typed").otherwise("quarantine")
    return parsed_df.withColumns({"area": area, "line": when(~good, col("line"))})


def load_lines(
    txn: Transaction,
    table_name: str,
    parsed_df: DataFrame,
    *,
    strict: bool = False,
    expected_lines: int | None = None,
    good: Column | None = None,
    partition_by: Sequence[str] = (),
) -> LoadedLines:
    """Write valid and invalid lines to separate partitions of `table_name` in a single pass.

    Raises `DataCheckError` on a line count mismatch, or on any invalid line if `strict` is set.
    In either case the transaction is not committed.
    """
    routed_df = route_lines(parsed_df, good)
    counts = txn.replace(
        table_name, routed_df, ["area", *partition_by], n_bad=count("line")
    )
    loaded = LoadedLines(txn.read(table_name))
    require_line_count(table_name, counts["n_rows"], expected_lines)
    if counts["n_bad"] and strict:
        first_invalid = loaded.quarantine.orderBy("line_id").first()
        raise DataCheckError(
            f"{table_name} has {counts['n_bad']} bad lines, such as {first_invalid.line!r} ({first_invalid.status})"
        )
    if counts["n_bad"]:
        log.info(
            "%s: %d of %d lines set aside",
            table_name,
            counts["n_bad"],
            counts["n_rows"],
        )
    return loaded


def require_line_count(name: str, n_lines: int, expected_lines: int | None) -> None:
    """Raise `DataCheckError` if `expected_lines` is set and differs from `n_lines`."""
    if expected_lines is not None and n_lines != expected_lines:
        raise DataCheckError(
            f"{name} has {n_lines} lines, but {expected_lines} were expected"
        )
