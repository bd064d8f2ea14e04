"""Row filters, written as simple predicates that Spark pushes down to the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import column, quote_name


def filter_equals(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Return rows where the column equals ``value``."""
    return df.filter(column(col_name) == value)


def within_period(
    df: DataFrame, start_col: str, end_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return rows whose date range falls entirely within the period, inclusive of both bounds."""
    return df.filter((column(start_col) >= start_date) & (column(end_col) <= end_date))


def matches_patterns(
    like: Mapping[str, Sequence[str]], not_like: Mapping[str, Sequence[str]]
) -> Column:
    """Return a predicate that is true if each column matches all its ``like`` and none of its ``not_like`` patterns."""
    includes = [
        column(name).like(pattern)
        for name, patterns in like.items()
        for pattern in patterns
    ]
    excludes = [
        ~column(name).like(pattern)
        for name, patterns in not_like.items()
        for pattern in patterns
    ]
    return reduce(and_, includes + excludes, F.lit(True))


def filter_patterns(
    df: DataFrame,
    like: Mapping[str, Sequence[str]],
    not_like: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Filter rows by SQL ``LIKE`` patterns. Rows with a null in any of the filtered columns are dropped."""
    return df.filter(matches_patterns(like, not_like))


def all_not_null(cols: Sequence[str]) -> Column:
    """Return a predicate that is true if all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quote_name(name)} IS NOT NULL" for name in cols))


def filter_null_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(column(col_name).isNull())


def drop_blank_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows where all columns other than those in ``ignore`` are null."""
    return df.dropna(
        how="all",
        subset=[quote_name(name) for name in df.columns if name not in ignore],
    )
