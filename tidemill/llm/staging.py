"""Stage intermediate tables in the cluster's shared directory, so executor loss reruns one step, not the whole job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemill.runtime import session_setting, get_shared_dir
from tidemill.sources.storage import Storage

# Materializes a DataFrame in the shared directory and returns a DataFrame that reads it back.
type Stage = Callable[[DataFrame], DataFrame]


def materialize_to_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Its shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit."""
    with Storage(spark).scratch_folder(get_shared_dir(spark)) as staging_dir:
        table_ids = count()
        yield lambda df: materialize_to_parquet(
            df, f"{staging_dir}/table-{next(table_ids)}"
        )
