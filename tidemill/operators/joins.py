"""Null-safe equi-joins: null keys match each other, as the maintainers of the mapping files expect.

Unless the caller adds a broadcast hint, Spark broadcasts a side only when it is under the session's threshold, and
shuffles both otherwise. A shuffle join partitions on the null-safe form of the keys, so each side gets its own
exchange, even if it was just grouped by those keys. This plan shape lets adaptive query execution (AQE) split a
skewed key on the left side across many tasks. Keep the large side on the left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import quote_name
from tidemill.operators.columns import project, rename


def join_on_pairs(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on keys with different names on each side, keeping both sets of key columns."""
    key_pairs = zip(left_on, right_on, strict=True)
    return left.join(
        right,
        F.expr(
            " AND ".join(f"{quote_name(a)} <=> {quote_name(b)}" for a, b in key_pairs)
        ),
        how,
    )


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys with the same name, keeping the left key columns. ``how`` is ``inner`` or a left join type."""
    right_keys = {key: f"_right_{key}" for key in on}
    return join_on_pairs(
        left, rename(right, right_keys), on, list(right_keys.values()), how
    ).drop(*right_keys.values())


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a lookup table after removing its exact duplicates.

    Unmatched rows get nulls, and rows with multiple matches fan out. Non-key columns present on both sides get
    the suffixes ``_x`` and ``_y``.
    """
    overlapping_cols = (set(df.columns) & set(lookup.columns)) - set(on)
    left = rename(df, {name: f"{name}_x" for name in overlapping_cols})
    right = rename(lookup.distinct(), {name: f"{name}_y" for name in overlapping_cols})
    return join_on(left, right, on, "left")


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``other``."""
    return join_on(df, project(other, on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key does not exist in ``other``."""
    return join_on(df, project(other, on).distinct(), on, "left_anti")
