"""Floating-point arithmetic helpers and comparisons that are insensitive to summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, asc, col, floor, lit, rint, sqrt

DECIMALS = 9
# Differences up to this size are floating-point noise.
EPSILON = 10.0**-DECIMALS


def fast_round(value: Column, decimals: int = DECIMALS) -> Column:
    """Round `value` using double arithmetic, much cheaper than the decimal-based `round`."""
    factor = 10.0**decimals
    return rint(value * factor) / factor


def floor_to_bucket(value: Column, width: float) -> Column:
    """Round `value` down to a multiple of `width`, ignoring floating-point noise."""
    return floor(fast_round(value) / width) * width


def order_by_score_desc(
    score_col: str, tie_break_col: str = "item_id", decimals: int = DECIMALS
) -> list[Column]:
    """Return sort keys: `score_col` descending (rounded to ignore noise), then `tie_break_col`."""
    return [fast_round(col(score_col), decimals).desc(), asc(tie_break_col)]


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def double(value: float | None) -> Column:
    """Return a literal of type double, even if `value` is null."""
    return lit(value).cast("double")


def l2_norm(vector_col: str) -> Column:
    """Compute the Euclidean norm of a numeric array column."""
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
