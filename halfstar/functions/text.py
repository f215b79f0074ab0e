"""Helpers for parsing numeric text fields and normalizing titles for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Padding characters: the space and the ASCII control characters below it.
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

# Valid field formats, excluding padding. Spark's casts alone would also accept NaN, 1e0 or 4d.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"


def trim_field(field: Column) -> Column:
    """Strip leading and trailing spaces and control characters from `field`."""
    return btrim(field, lit(_TRIM_CHARS))


def parse_id(field: Column) -> Column:
    """Parse a field as a 64-bit integer, ignoring padding. Return null if invalid."""
    return when(_matches_pattern(field, INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a field in plain decimal notation, ignoring padding. Return null if invalid."""
    return when(_matches_pattern(field, DECIMAL_PATTERN), field.try_cast("double"))


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")


def starts_with_fields(line: Column, *patterns: str) -> Column:
    """Return whether the leading tab-separated fields match `patterns`, ignoring padding."""
    padding = r"[\x00-\x08\x0a-\x20]*+"
    fields_pattern = r"\t".join(padding + pattern + padding for pattern in patterns)
    return line.rlike(rf"\A{fields_pattern}(?:\t|\z)")


def extract_release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def normalize_title(title: Column) -> Column:
    """Normalize the Unicode composition, case and spacing of `title` for comparison."""

    # Spark has no built-in function for Unicode normalization.
    @pandas_udf("string")
    def normalize_nfc(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC")

    non_ascii = when(octet_length(title) > length(title), title)
    return regexp_replace(
        trim(lower(coalesce(normalize_nfc(non_ascii), title))), " +", " "
    )
