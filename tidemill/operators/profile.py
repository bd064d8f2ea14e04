"""Column-level data profiling. Each profile is computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import quote_name
from tidemill.operators.reshape import union_by_name, unpivot_columns
from tidemill.runtime import create_literal_df

# 2^14 registers estimate a distinct count with a standard error of 0.8%, using at most 16 KB.
SKETCH_PRECISION = 14

# Sketches from the scan tasks are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def null_counts(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, ``null_count`` (including NaN) and ``any_null`` for each column, per group."""
    names, count_exprs = [], []
    for name, dtype in df.dtypes:
        if name not in within:
            col = quote_name(name)
            is_missing = (
                f"{col} IS NULL OR isnan({col})"
                if dtype in ("double", "float")
                else f"{col} IS NULL"
            )
            names.append(name)
            count_exprs.append(F.expr(f"count_if({is_missing}) AS {col}"))
    wide_df = df.groupBy(*map(quote_name, within)).agg(
        F.count("*").alias("_rows"), *count_exprs
    )
    long_df = unpivot_columns(
        wide_df, [*within, "_rows"], names, "column_name", "null_count"
    )
    return long_df.selectExpr(
        *map(quote_name, within),
        "column_name",
        "_rows AS row_count",
        "null_count",
        "null_count > 0 AS any_null",
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, and counts of populated and missing values."""
    dtypes = [
        "timestamp" if dtype.startswith("timestamp") else dtype
        for _, dtype in df.dtypes
    ]
    column_no = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    return null_counts(df).select(
        "column_name",
        column_no.alias("column_no"),
        F.element_at(F.lit(dtypes), column_no).alias("data_type"),
        "row_count",
        F.expr("row_count - null_count AS filled_count"),
        F.col("null_count").alias("missing_count"),
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``filled_count``) and HyperLogLog ``distinct_estimate``."""
    cols = [quote_name(name) for name in df.columns]
    hash_exprs = [f"if({col} IS NULL, NULL, xxhash64({col})) AS {col}" for col in cols]
    agg_exprs = [
        F.expr(
            f"struct(count({col}) AS filled, hll_sketch_agg({col}, {SKETCH_PRECISION}) AS sketch) AS {col}"
        )
        for col in cols
    ]
    hashed = df.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS _group", *hash_exprs
    )
    # Add a row of nulls so that every column appears in the result even when the input is empty.
    grouped = (
        union_by_name(
            [hashed, create_literal_df(df.sparkSession, [(0,)], "_group int")]
        )
        .groupBy("_group")
        .agg(*agg_exprs)
    )
    return (
        unpivot_columns(grouped, [], df.columns, "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("summary.filled").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )
