"""Numeric parsing and arithmetic expressions with explicit null handling."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import column, matches_fully

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null for invalid input or on overflow."""
    return F.when(
        matches_fully(text, INTEGER_PATTERN), column(text).try_cast(data_type)
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number. Unlike a cast, return null for ``NaN``, ``1d``, ``0x1p3`` and ``1e999``."""
    number = column(text).try_cast("double")
    return F.when(
        matches_fully(text, DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_identifier(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an unsigned integer, allowing the ``.0`` suffix spreadsheets may add. Return null for invalid input."""
    return F.when(
        matches_fully(text, r"[0-9]++(?:\.0)?"),
        F.substring_index(column(text), ".", 1).try_cast(data_type),
    )


def infer_narrowest_type(text: Column | str) -> Column:
    """Aggregate trimmed values to the narrowest type that fits them all: ``bigint``, ``double`` or ``string``."""
    type_rank = (
        F.when(parse_integer(text).isNotNull(), 0)
        .when(matches_fully(text, DECIMAL_PATTERN), 1)
        .when(column(text).isNotNull(), 2)
    )
    return F.coalesce(
        F.get(F.lit(["bigint", "double", "string"]), F.max(type_rank)), F.lit("string")
    )


def weighted_value(value: Column | str, weight: Column | str) -> Column:
    """Multiply ``value`` by ``weight`` as doubles. Return null if either is null."""
    return column(value).cast("double") * column(weight).cast("double")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column(value)), F.lit(0))
