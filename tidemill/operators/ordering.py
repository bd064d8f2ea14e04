"""Sort and number rows without shuffling an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.text import column
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort for writing: ascending with nulls first within each file, and files overlap only on a boundary key.

    Ties are broken by source partition ID, which lets a hot key spread across several tasks and files even
    if all its rows are exact duplicates.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*map(column, keys), "_origin")
        .drop("_origin")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``.

    Spark applies the window group limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*map(column, within)).orderBy(*map(column, order_by))
    return df.withColumn(name, F.row_number().over(window)).filter(column(name) <= n)


def preview(
    df: DataFrame, n: int, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return a deterministic preview of the first ``n`` rows, overall or per group, ascending with nulls last."""
    top_rows = top_n_per_group(
        df, n, [column(name).asc_nulls_last() for name in order_by], within, "row_no"
    )
    return top_rows.select("row_no", *map(column, df.columns))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, overall or per group, for groups of any size.

    Rows are sorted into range partitions and materialized so that positions are stable across task retries. A row's
    number is its position in its partition plus the row counts of earlier partitions; only those counts are windowed.
    """
    sorted_df = materialize(
        df.orderBy(*map(column, [*within, *order_by])).withColumns(
            {
                "_all": F.lit(0),
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    keys = [*within, "_all"]
    stats = sorted_df.groupBy(*map(column, keys), "_slice").agg(
        F.count("*").alias("rows"), F.max("_place").alias("end")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy(*map(column, keys)).orderBy("_slice")
    )
    offsets = stats.select(
        *map(column, within), "_slice", (running_count - F.col("end")).alias("_shift")
    )
    joined = join_on(sorted_df, offsets, [*within, "_slice"])
    return joined.select(
        *map(column, df.columns), (F.col("_place") + F.col("_shift")).alias(name)
    )
