"""Streaming jobs that append each incoming row to a table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemill.operators.aggregates import sum_all_by
from tidemill.operators.merge import LOADED_AT_COLUMN
from tidemill.operators.reshape import union_by_name
from tidemill.plans.corpus.stamping import stamp_files
from tidemill.plans.enrollment.facts import FactStore
from tidemill.streaming.jobs import StreamJob


def build_enrollment_load_job(feed_df: DataFrame, output: str) -> StreamJob:
    """Build a job that writes each micro-batch to the fact table as a named load and returns daily load counts."""
    store = FactStore(feed_df.sparkSession, output)

    def compute_daily_counts() -> DataFrame:
        load_day_expr = f"date({LOADED_AT_COLUMN}) AS load_day"
        loaded_df = store.facts().selectExpr(
            load_day_expr, "1 AS loaded_rows", "0 AS quarantined_rows", "enrollments"
        )
        quarantined_df = store.quarantined().selectExpr(
            load_day_expr, "1 AS quarantined_rows"
        )
        return sum_all_by(union_by_name([loaded_df, quarantined_df]), ["load_day"])

    writer = feed_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: store.load(batch_df, f"batch-{batch_id}")
    )
    return StreamJob(writer, output, compute_daily_counts)


def build_corpus_stamping_job(
    files_df: DataFrame, notice: str, output: str
) -> StreamJob:
    """Build a job that stamps new files and appends them to a corpus. Invalid files are marked failed with a reason."""
    stamped_df = stamp_files(files_df, notice)
    path = f"{output}/stamped_files"
    writer = stamped_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer,
        output,
        lambda: files_df.sparkSession.read.schema(stamped_df.schema).parquet(path),
    )
