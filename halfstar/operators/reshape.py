"""Helpers for unpivoting metrics computed in a single pass from columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

Cases = Mapping[str, Mapping[str, Column]]


def labelled_structs(label_col: str, cases: Cases) -> Column:
    """Build an array with one struct per case: its name in `label_col`, followed by its columns."""
    return array(
        *(
            struct(
                lit(case).alias(label_col),
                *(value.alias(name) for name, value in columns.items())
            )
            for case, columns in cases.items()
        )
    )


def explode_cases(label_col: str, cases: Cases) -> Column:
    """Return a generator column that explodes each input row into one row per case."""
    return inline(labelled_structs(label_col, cases))


def aggregate_cases(
    df: DataFrame, label_col: str, cases: Cases, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per case and group from a single aggregation over `df`.

    `cases` maps each case name to its aggregate expressions, keyed by output column name. Without
    `by`, every case produces a row even if `df` is empty.
    """
    aggregated = df.groupBy(*by).agg(labelled_structs(label_col, cases).alias("cases"))
    return aggregated.select(*by, inline("cases"))
