"""Exactly-once ingestion of uploaded files into one table per feed.

Each run writes the files not yet in the manifest as a numbered load, then commits them to the manifest. If a run stops
before the commit, the next run reuses its load number and overwrites the partial load. Output directory layout:

``tables/<feed>/load=<n>``
    The rows returned by the feed's reader.
``reports/<feed>/load=<n>``
    The reader's reports on invalid files and values, with reasons.
``manifest``
    One row per file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.operators.filters import filter_equals
from tidemill.operators.joins import anti_join, join_on
from tidemill.operators.reshape import union_by_name
from tidemill.plans.uploads.feeds import READERS
from tidemill.runtime import materialize_as_table, run_concurrently
from tidemill.sources.parquet_files import write_table
from tidemill.sources.versioned import VersionedTable

_MANIFEST_SCHEMA = "file_path string, feed string, outcome string, stored_rows bigint, bad_values bigint"


class Inbox:
    """The feed tables and manifest under one output directory. Files are identified by path."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self.manifest = VersionedTable(spark, f"{output}/manifest", _MANIFEST_SCHEMA)

    def ingest(self, files: DataFrame) -> DataFrame:
        """Ingest new files from a DataFrame of ``file_path``, ``feed`` and ``file_bytes``; return the full manifest.

        A file's ``outcome`` is the first match among ``unknown_feed``, ``empty``, ``unreadable``, ``incomplete``
        and ``loaded``. Rows are written only for loaded files and incomplete workbooks.
        """
        load_no = self.manifest.version().number + 1
        new_files_df = materialize_as_table(
            anti_join(files, self.manifest.read(), ["file_path"])
        )
        if load_no > 1 and new_files_df.isEmpty():
            return self.manifest.read()

        audit_df = union_by_name(
            run_concurrently(
                self.spark,
                [partial(self._store, new_files_df, feed, load_no) for feed in READERS],
            )
        )
        file_stats_df = audit_df.groupBy("file_path").agg(
            F.bool_or(F.col("problem").startswith("unreadable")).alias("unreadable"),
            F.bool_or(F.col("problem").startswith("missing")).alias("incomplete"),
            total("stored_rows").alias("stored_rows"),
            total("bad_values").alias("bad_values"),
        )
        outcome = (
            F.when(~F.col("feed").isin(*READERS), "unknown_feed")
            .when(F.length("file_bytes") == 0, "empty")
            .when(F.col("unreadable"), "unreadable")
            .when(F.col("incomplete"), "incomplete")
            .otherwise("loaded")
        )
        self.manifest.append(
            join_on(new_files_df, file_stats_df, ["file_path"], "left")
            .withColumn("outcome", outcome)
            .fillna(0)
        )
        return self.manifest.read()

    def rows(self, feed: str) -> DataFrame:
        """Read a feed's rows from all committed loads."""
        stored_df = self.spark.read.parquet(f"{self.output}/tables/{feed}")
        return stored_df.filter(F.col("load") <= self.manifest.version().number).drop(
            "load"
        )

    def _store(self, files: DataFrame, feed: str, load_no: int) -> DataFrame:
        """Write one feed's rows and reports; return one audit row per stored row, invalid value and file problem."""
        result = READERS[feed](filter_equals(files, "feed", feed))
        records_df = result.write_reports(
            f"{self.output}/reports/{feed}/load={load_no}"
        )
        stored_df = write_table(
            records_df, f"{self.output}/tables/{feed}/load={load_no}"
        )
        report_dfs = [
            (
                report_df
                if name == "problems"
                else report_df.selectExpr("file_path", "1 AS bad_values")
            )
            for name, report_df in result.reports.items()
        ]
        return union_by_name(
            [stored_df.selectExpr("file_path", "1 AS stored_rows"), *report_dfs]
        )
