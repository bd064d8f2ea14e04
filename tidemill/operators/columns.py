"""Select, rename, clean and add columns. Column names are always literal and case-sensitive."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.masks import position_flag, position_label
from tidemill.functions.text import column, quote_name, trim


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``cols`` that are missing from the DataFrame."""
    present = set(df.columns)
    if missing := [name for name in cols if name not in present]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any are missing."""
    require_columns(df, cols)
    return df.select(*map(quote_name, cols))


def drop_if_present(df: DataFrame, cols: Collection[str]) -> DataFrame:
    """Drop the given columns if they exist, matching names case-sensitively."""
    retained_cols = [
        (f"c{index}", name) for index, name in enumerate(df.columns) if name not in cols
    ]
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return renamed.select(
        *(F.col(temp_name).alias(name) for temp_name, name in retained_cols)
    )


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def trim_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names."""
    return df.toDF(*(name.strip() for name in df.columns))


def trim_strings(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Trim all string columns except those in ``keep``. Whitespace-only values become empty strings, not null."""
    return df.withColumns(
        {
            name: trim(name)
            for name, dtype in df.dtypes
            if dtype == "string" and name not in keep
        }
    )


def with_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add or overwrite columns with literal values."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def fill_column_nulls(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Replace nulls in one column with ``value``."""
    return df.withColumn(col_name, F.coalesce(column(col_name), F.lit(value)))


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns, and null with ``'0'`` in string columns, including keys."""
    return df.fillna(0).fillna("0")


def with_row_total(df: DataFrame, cols: Sequence[str], output_col: str) -> DataFrame:
    """Add the row-wise sum of the given columns, ignoring nulls."""
    return df.withColumn(
        output_col,
        F.expr(" + ".join(f"coalesce({quote_name(name)}, 0D)" for name in cols)),
    )


def decode_positions(df: DataFrame, padded_mask: Column | str, width: int) -> DataFrame:
    """Add ``pos_1`` to ``pos_<width>``, each holding the mask's digit at that position if it is 0 or 1, else null."""
    return df.withColumns(
        {
            position_label(pos): position_flag(padded_mask, pos)
            for pos in range(1, width + 1)
        }
    )
