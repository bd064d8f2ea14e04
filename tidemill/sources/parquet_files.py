"""Plain Parquet tables, for results that can be rebuilt from their inputs and should be readable by any engine."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.columns import project
from tidemill.operators.ordering import order_by_keys
from tidemill.sources.storage import Storage

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored table."""
    Storage(df.sparkSession).require_replaceable(path)
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write a table sorted by ``keys``, so that lookups can skip most files using Parquet min/max statistics."""
    return write_table(order_by_keys(df, keys), path)


def list_partitions(spark: SparkSession, path: str, partition_col: str) -> list[str]:
    """List the partition values that have a directory under ``path``, as strings."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in Storage(spark).names(path)
        if name.startswith(prefix)
    ]


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, values: Collection[int | str]
) -> DataFrame:
    """Overwrite the partitions listed in ``values`` or present in ``df``, and return the stored table.

    A listed partition with no rows in ``df`` is truncated. All other partitions are untouched.
    """
    storage = Storage(df.sparkSession)
    existing_files = {
        directory: storage.names(directory)
        for directory in (f"{path}/{partition_col}={value}" for value in values)
    }
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    log.info("wrote partitions of %s", path)
    for directory, files in existing_files.items():
        # Spark generates new file names on every write, so an unchanged listing means no rows were written.
        if storage.names(directory) == files:
            write_table(df.drop(partition_col).limit(0), directory)
    return project(df.sparkSession.read.schema(df.schema).parquet(path), df.columns)
