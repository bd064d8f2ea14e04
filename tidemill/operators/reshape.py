"""Operators for pivoting, unpivoting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.functions.text import column, quote_name


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot ``value_cols`` into name/value rows, keeping null values."""
    return df.unpivot(
        [quote_name(name) for name in id_cols],
        [quote_name(name) for name in value_cols],
        var_name,
        value_name,
    )


def unpivot_non_id_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns except ``id_cols``, casting values to double and replacing NaN with null."""
    value_cols = [name for name in df.columns if name not in id_cols]
    cast_exprs = [
        f"nanvl(double({quoted}), NULL) AS {quoted}"
        for quoted in map(quote_name, value_cols)
    ]
    return unpivot_columns(
        df.selectExpr(*map(quote_name, id_cols), *cast_exprs),
        id_cols,
        value_cols,
        var_name,
        value_name,
    )


def pivot_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot on ``pivot_col``, summing ``value_col`` into one column per label. Labels with no values get 0.

    Conditional aggregation over known labels needs one shuffle, whereas ``pivot`` needs two.
    """
    pivot_expr = column(pivot_col)
    value_expr = column(value_col)
    sum_exprs = [
        total(F.when(pivot_expr == label, value_expr)).alias(label) for label in labels
    ]
    return df.groupBy(*map(quote_name, group_cols)).agg(*sum_exprs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
