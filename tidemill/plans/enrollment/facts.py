"""Load the string-typed enrollment feed into the typed fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by
from tidemill.operators.constraints import VIOLATIONS_TYPE, conform, flag_violations
from tidemill.operators.merge import LOADED_AT_COLUMN
from tidemill.plans.enrollment.tables import FACT
from tidemill.sources.parquet_files import write_table
from tidemill.sources.storage import validate_plain_name

FEED_SCHEMA = f"{', '.join(f'{name} string' for name in FACT.columns)}, {LOADED_AT_COLUMN} timestamp_ntz"


def count_type_violations(feed: DataFrame) -> DataFrame:
    """Count the feed's schema violations by column, invalid value and reason."""
    _, rejected_df = conform(feed, FACT)
    return count_by(
        rejected_df.select(F.inline("misfits")), ["column_name", "bad_value", "reason"]
    )


class FactStore:
    """Storage for the fact table and its quarantined rows under one directory.

    The table has no key to distinguish duplicate rows from a rerun load. Each load therefore writes to its own named
    partition, which is overwritten when a completed or interrupted load is rerun. A load reads, validates and writes
    the feed in one pass, partitioned by validity; the few invalid rows are then copied to the quarantine.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.loads_path = f"{folder}/loads"
        self.quarantine_path = f"{folder}/quarantine"

    def load(self, feed: DataFrame, load_name: str) -> None:
        """Store valid rows and quarantine invalid ones. Fail if the feed is missing any of the 32 columns."""
        partition = f"load={validate_plain_name(load_name)}"
        flagged_df = write_table(
            flag_violations(feed, FACT),
            f"{self.loads_path}/{partition}",
            partition_by=["fits"],
        )
        write_table(
            flagged_df.filter("NOT fits").select("rejected.*"),
            f"{self.quarantine_path}/{partition}",
        )

    def facts(self) -> DataFrame:
        """Read the valid, typed rows of all loads. ``loaded_at`` is null if the source feed lacked it."""
        flagged_df = self._read(
            self.loads_path,
            f"{FACT.schema}, {LOADED_AT_COLUMN} timestamp_ntz, fits boolean",
        )
        return flagged_df.filter("fits").drop("fits")

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows of all loads."""
        return self._read(
            self.quarantine_path, f"{FEED_SCHEMA}, misfits {VIOLATIONS_TYPE}"
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, load string").parquet(path)
