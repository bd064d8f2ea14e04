"""Upsert helpers that keep the latest row per key, even when versions arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import column, quote_name
from tidemill.operators.columns import project

LOADED_AT_COLUMN = "loaded_at"
FIRST_LOADED_AT_COLUMN = "first_loaded_at"


def loaded_before(cutoff: datetime, timestamp_col: str = LOADED_AT_COLUMN) -> Column:
    """Return a predicate for rows loaded before ``cutoff``. Both are naive, so the session time zone has no effect."""
    return column(timestamp_col) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def split_by_load_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows loaded before ``cutoff`` and rows loaded at or after it."""
    return df.filter(loaded_before(cutoff)), df.filter(~loaded_before(cutoff))


def with_first_loaded_at(incoming: DataFrame) -> DataFrame:
    """Initialize ``first_loaded_at`` from ``loaded_at`` to prepare incoming rows for ``latest_versions``."""
    return incoming.withColumn(FIRST_LOADED_AT_COLUMN, F.col(LOADED_AT_COLUMN))


def latest_versions(
    versions: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate versions to the latest row per key.

    Selects the entire row with the highest ``precedence``, breaking ties on the remaining columns; nulls sort lowest.
    Each row also keeps the key's earliest ``first_loaded_at``. Since only max and min are used, the merge is
    idempotent and independent of load order.
    """
    other_cols = [
        name
        for name in versions.columns
        if name not in (*keys, *precedence, FIRST_LOADED_AT_COLUMN)
    ]
    merged = versions.groupBy(*map(quote_name, keys)).agg(
        F.max(F.struct(*map(quote_name, [*precedence, *other_cols]))).alias("_latest"),
        F.min(FIRST_LOADED_AT_COLUMN).alias(FIRST_LOADED_AT_COLUMN),
    )
    return project(merged.select("*", "_latest.*"), versions.columns)


def merge_action(since: datetime) -> Column:
    """Classify each key as ``kept``, ``inserted`` or ``updated`` by the rows loaded at or after ``since``."""
    return (
        F.when(loaded_before(since), "kept")
        .when(loaded_before(since, FIRST_LOADED_AT_COLUMN), "updated")
        .otherwise("inserted")
        .alias("merge_action")
    )
