"""Simulate refresh failures and restarts to validate a cluster's storage before publishing a real quarter."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.plans.media.quarters import Quarter
from tidemill.plans.media.refresh import MediaRefresh, MediaSources
from tidemill.plans.media.warehouse import read_published
from tidemill.runtime import create_literal_df, new_work_dir
from tidemill.sources.publishing import Publisher
from tidemill.sources.storage import Storage


class _FaultInjectingPublisher(Publisher):
    """Publisher that fails on commit, after all files are written but before the load copy becomes visible."""

    def commit(self, staging_dir: str, period: str) -> None:
        raise InterruptedError(f"stopped before publishing {period}")


def simulate_restart(
    spark: SparkSession, sources: MediaSources, quarter: Quarter
) -> DataFrame:
    """Run the refresh six times and return each attempt's status and the published totals after it.

    The attempts are: missing argument, unexpected argument, interrupted before publishing, valid run, rerun, and
    rerun after the load copy is deleted. All output goes to a new work directory, never a production one.
    """
    output_dir = new_work_dir(spark, "refresh_drill")
    valid_args = {
        "start_date": quarter.first_day,
        "end_date": quarter.last_day,
        "refresh_qtr": quarter.label,
    }
    incomplete_args = {
        name: value for name, value in valid_args.items() if name != "end_date"
    }

    # The load location is a temporary directory, so exiting the block deletes the load copy.
    with Storage(spark).scratch_folder(output_dir) as load_root:
        publisher_args = (spark, load_root, f"{output_dir}/review")
        refresh = MediaRefresh(
            spark, sources, output_dir, publisher=Publisher(*publisher_args)
        )
        failing_refresh = MediaRefresh(
            spark,
            sources,
            output_dir,
            publisher=_FaultInjectingPublisher(*publisher_args),
        )
        attempts = [
            _run_refresh_attempt(refresh, incomplete_args),
            _run_refresh_attempt(refresh, {**valid_args, "tactic": "any"}),
            _run_refresh_attempt(failing_refresh, valid_args),
            _run_refresh_attempt(refresh, valid_args),
            _run_refresh_attempt(refresh, valid_args),
        ]
    attempts.append(_run_refresh_attempt(refresh, valid_args))

    rows = [
        (attempt_number, *attempt)
        for attempt_number, attempt in enumerate(attempts, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "call_no int, status string, load_rows bigint, load_impressions bigint",
    )


def _run_refresh_attempt(
    refresh: MediaRefresh, arguments: dict[str, Any]
) -> tuple[str, int, int]:
    try:
        status = refresh.run(**arguments).status.value
    except InterruptedError:
        status = "interrupted"
    if not (quarters := refresh.publisher.published_periods()):
        return status, 0, 0
    return (
        status,
        *read_published(refresh.publisher, quarters)
        .agg(F.count("*"), total("impressions"))
        .first(),
    )
