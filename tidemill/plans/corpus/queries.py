"""Entry points for the notice stamping jobs, which read the ``source_files`` table from a data directory.

Jobs that persist results write to ``output``, which defaults to a new directory in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.corpus.stamping import (
    DEFAULT_NOTICE,
    summarize_coverage,
    failed_files,
    stamp_files,
)
from tidemill.runtime import new_work_dir
from tidemill.sources.csv_files import write_csv
from tidemill.sources.parquet_files import write_table
from tidemill.sources.tables import load_table


def stamp_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    notice: str = DEFAULT_NOTICE,
) -> DataFrame:
    """Add the notice to every source file and notebook that doesn't already have it.

    Returns one row per file, with its ``status`` and ``new_text``. The input is not modified: the updated corpus is
    written to ``stamped_files`` and failures to ``failed_files``.
    """
    return _stamp_and_write(load_table(spark, data_dir, "source_files"), notice, output)


def stamp_notebooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    notice: str = DEFAULT_NOTICE,
) -> DataFrame:
    """Add the notice to notebook metadata, ignoring all other files.

    Returns one row per ``.ipynb`` file and writes the same outputs as ``stamp_corpus``. An existing licence entry is
    preserved regardless of its value.
    """
    notebooks = load_table(spark, data_dir, "source_files").filter(
        F.col("file_path").endswith(".ipynb")
    )
    return _stamp_and_write(notebooks, notice, output)


def notice_coverage(
    spark: SparkSession, data_dir: str, notice: str = DEFAULT_NOTICE
) -> DataFrame:
    """Report each repository's notice coverage before stamping.

    Returns one row per repository and comment style, with counts of files that have the notice, are missing it or
    can't be stamped.
    """
    return summarize_coverage(
        stamp_files(load_table(spark, data_dir, "source_files"), notice, dry_run=True)
    )


def _stamp_and_write(files: DataFrame, notice: str, output: str | None) -> DataFrame:
    output = output or new_work_dir(files.sparkSession, "stamping")
    stamped_files = write_table(stamp_files(files, notice), f"{output}/stamped_files")
    write_csv(failed_files(stamped_files), f"{output}/failed_files")
    return stamped_files.select("file_path", "status", "new_text")
