"""Sums, counts and duplicate detection. Hot keys are partially aggregated first to avoid skewing a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemill.functions.numbers import total
from tidemill.functions.text import column, quote_name
from tidemill.operators.columns import project
from tidemill.operators.filters import all_not_null
from tidemill.operators.joins import join_on

_HOT_GROUP_ROWS = 1_000
_MAX_HOT_GROUPS = 10_000

_BUCKETS = 1 << 16
_CROWDED_BUCKET_ROWS = 50_000
_TASK_ROWS = 200_000
_MAX_ROWS_PER_TASK = 1_000_000
# Spark's default bypass merge threshold. Above this many partitions, tasks buffer shuffle output instead of streaming.
_BYPASS_MERGE_PARTITIONS = 200

# Sums a DataFrame by the given keys. Must return the same result when applied to its own partial aggregates.
type Summation = Callable[[DataFrame, Sequence[str]], DataFrame]


def group_sum(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum a measure with SQL semantics: null keys form groups, and an all-null group sums to null."""
    return df.groupBy(*map(quote_name, keys)).agg(F.sum(column(measure)).alias(measure))


def partitioned_sum(
    df: DataFrame, keys: Sequence[str], partition_by: Sequence[str], sum_fn: Summation
) -> DataFrame:
    """Compute ``sum_fn(df, keys)`` with bounded partition sizes, for wide, high-cardinality keys.

    Aggregating in the scan stage would load nearly every row of a compressed file into one task's hash table, so rows
    are first repartitioned on ``partition_by``, a few narrow columns from ``keys``. An eager row count over a fixed
    number of hash buckets determines the partition count. Rows in skewed buckets are repartitioned on all keys
    instead, and salted with their source partition ID for a partial sum, which distributes even exact duplicates.
    """
    if not set(partition_by) <= set(keys):
        raise ValueError(
            f"rows can be dealt only by keys of the sum, not by {sorted(set(partition_by) - set(keys))}"
        )
    bucket = f"pmod(xxhash64({', '.join(map(quote_name, partition_by))}), {_BUCKETS})"
    bucket_sizes = dict(
        count_by(df.selectExpr(f"{bucket} AS bucket"), ["bucket"]).collect()
    )
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > _CROWDED_BUCKET_ROWS
    }
    total_rows = sum(bucket_sizes.values())
    skewed_rows = sum(skewed_buckets.values())
    if not skewed_buckets:
        return sum_fn(_repartition_by_keys(df, partition_by, total_rows), keys)

    is_skewed = F.expr(f"{bucket} IN ({', '.join(map(str, skewed_buckets))})")
    sums = sum_fn(
        _repartition_by_keys(
            df.filter(~is_skewed), partition_by, total_rows - skewed_rows
        ),
        keys,
    )
    salted = df.filter(is_skewed).withColumn("_salt", F.spark_partition_id())
    salted_keys = [*keys, "_salt"]
    partial_sums = sum_fn(
        _repartition_by_keys(salted, salted_keys, skewed_rows), salted_keys
    ).drop("_salt")
    # Cast back to the same schema, since summing decimals twice widens their precision.
    return sums.union(
        sum_fn(_repartition_by_keys(partial_sums, keys, skewed_rows), keys).to(
            sums.schema
        )
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, letting partitions grow up to a row limit to stay within the bypass merge threshold."""
    preferred = min(ceil(row_count / _TASK_ROWS), _BYPASS_MERGE_PARTITIONS)
    partitions = max(
        preferred,
        ceil(row_count / _MAX_ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(partitions, *map(quote_name, keys))


def sum_by_non_null_keys(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum a measure by key, dropping rows with any null key. An all-null group sums to 0."""
    return (
        df.filter(all_not_null(keys))
        .groupBy(*map(quote_name, keys))
        .agg(total(measure).alias(measure))
    )


def reaggregate_measures(
    df: DataFrame, measures: Sequence[str], keep_null_keys: bool = False
) -> DataFrame:
    """Re-aggregate after cleaning: sum ``measures`` by all other columns, which are returned sorted by name."""
    keys = sorted(set(df.columns) - set(measures))
    rows = df if keep_null_keys else df.filter(all_not_null(keys))
    return rows.groupBy(*map(quote_name, keys)).agg(
        *(total(measure).alias(measure) for measure in measures)
    )


def sum_all_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every numeric non-key column, dropping the remaining columns."""
    measures = [
        field.name
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, NumericType)
    ]
    return df.groupBy(*map(quote_name, keys)).agg(
        *(total(measure).alias(measure) for measure in measures)
    )


def fill_missing_counts(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a row of zeros for each row of ``keys`` that is missing from ``counts``."""
    return sum_all_by(counts.unionByName(keys, allowMissingColumns=True), keys.columns)


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*map(quote_name, keys)).agg(F.count("*").alias(output_col))


def count_and_sum(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the ``row_count`` and the sum of the measure (0 if all null) per key, including null keys."""
    return df.groupBy(*map(quote_name, keys)).agg(
        F.count("*").alias("row_count"), total(measure).alias(measure)
    )


def value_counts(df: DataFrame, col_name: str, within: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return count_by(df.filter(column(col_name).isNotNull()), [*within, col_name])


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Return the distinct values, or combinations of values, including null."""
    return project(df, cols).distinct()


def find_multi_valued_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return keys with more than one distinct non-null value, along with their ``value_count``."""
    counts = df.groupBy(*map(quote_name, keys)).agg(
        F.count_distinct(column(value_col)).alias("value_count")
    )
    return counts.filter("value_count > 1")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their ``occurrences``, treating nulls as equal."""
    return count_by(df, keys, "occurrences").filter("occurrences > 1")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named group-level aggregates to every row, handling skewed groups. Null keys form groups.

    A plain window would shuffle all rows of a hot key to one task. Instead, aggregates for a capped number of the
    largest groups are precomputed and broadcast, and their rows are salted with the source partition ID.
    The remaining groups, none of which can be larger than those, use the window.
    """
    hot_totals = [
        aggregate.alias(f"_hot_{name}") for name, aggregate in aggregates.items()
    ]
    groups = df.groupBy(*map(quote_name, keys)).agg(
        F.count("*").alias("_size"), *hot_totals
    )
    hot = (
        groups.filter(F.col("_size") >= _HOT_GROUP_ROWS)
        .orderBy(F.desc("_size"))
        .limit(_MAX_HOT_GROUPS)
    )

    is_hot = F.col("_size").isNotNull()
    salted = join_on(df, F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id())
    )
    window = Window.partitionBy(*map(quote_name, keys), "_salt")
    result_cols = [
        F.when(is_hot, column(f"_hot_{name}"))
        .otherwise(aggregate.over(window))
        .alias(name)
        for name, aggregate in aggregates.items()
    ]
    return salted.select(*map(quote_name, df.columns), *result_cols)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate key, along with the key's ``occurrences``."""
    return with_group_totals(df, keys, {"occurrences": F.count("*")}).filter(
        "occurrences > 1"
    )
