"""CSV output partitioned by period: evidence, reports and copies that are published exactly once."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.text import column
from tidemill.runtime import run_concurrently
from tidemill.sources.csv_files import WRITE_OPTIONS, write_csv
from tidemill.sources.parquet_files import list_partitions
from tidemill.sources.storage import Storage, validate_plain_name

log = logging.getLogger(__name__)

_PERIOD_COLUMN = "period"


def get_period_dir(root: str, period: str) -> str:
    """Return the partition directory for a period."""
    return f"{root}/{_PERIOD_COLUMN}={validate_plain_name(period)}"


def write_periods(
    df: DataFrame,
    root: str,
    period_name: str,
    periods: Collection[str] = (),
    keep_period: bool = True,
) -> None:
    """Write CSV files with headers, partitioned by the ``period_name`` column, in a single pass.

    Periods present in ``df`` are overwritten, and any of ``periods`` with no rows gets a header-only file. Other
    periods are untouched. If ``keep_period`` is false, the period appears only in the directory name.
    """
    storage = Storage(df.sparkSession)
    existing_files = {
        period: storage.names(get_period_dir(root, period)) for period in periods
    }
    output_df = df.withColumn(_PERIOD_COLUMN, column(period_name))
    if not keep_period:
        output_df = output_df.drop(period_name)
    writer = output_df.write.partitionBy(_PERIOD_COLUMN).mode("overwrite")
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic").csv(root)
    log.info("wrote periods under %s", root)
    for period, files in existing_files.items():
        # Spark generates new file names on every write, so an unchanged listing means no rows were written.
        if storage.names(get_period_dir(root, period)) == files:
            write_csv(
                output_df.drop(_PERIOD_COLUMN).limit(0), get_period_dir(root, period)
            )


def list_periods(spark: SparkSession, root: str) -> list[str]:
    """List the periods that have a directory under ``root``."""
    return list_partitions(spark, root, _PERIOD_COLUMN)


class Publisher:
    """Publishes each period once to a load location, with an identical copy in a review location.

    A period is published once its directory exists in the load location. It is committed by a single rename after
    both copies are written, so a run that fails before then publishes nothing and the next run needs no cleanup.
    The load location requires atomic directory renames and does not support concurrent runs.
    """

    def __init__(self, spark: SparkSession, load_root: str, review_root: str) -> None:
        self.spark = spark
        self.load_root = load_root
        self.review_root = review_root
        self._storage = Storage(spark)

    def published_periods(self) -> list[str]:
        """List the published periods."""
        return list_periods(self.spark, self.load_root)

    def edition(self, period: str) -> str:
        """Return a version token that changes whenever the period is republished."""
        return min(
            self._storage.names(get_period_dir(self.load_root, period)), default=""
        )

    def publish(self, df: DataFrame, period_name: str, periods: Sequence[str]) -> None:
        """Publish the rows for ``periods``, raising ``FileExistsError`` if any period is already published.

        ``df`` is read once per copy, so it should be materialized.
        """
        if already_published := sorted(set(periods) & set(self.published_periods())):
            raise FileExistsError(f"already published: {', '.join(already_published)}")
        with self._storage.scratch_folder(self.load_root) as staging_dir:
            roots = (staging_dir, self.review_root)
            run_concurrently(
                self.spark,
                [
                    partial(write_periods, df, root, period_name, periods)
                    for root in roots
                ],
            )
            for period in periods:
                self.commit(staging_dir, period)

    def commit(self, staging_dir: str, period: str) -> None:
        """Move a staged period into the load location."""
        self._storage.rename(
            get_period_dir(staging_dir, period), get_period_dir(self.load_root, period)
        )
        log.info("published %s", get_period_dir(self.load_root, period))
