"""Quarterly refresh: validate the delivery data, then publish its weekly impressions exactly once.

The output directory contains the following, each with one subdirectory per quarter:

``load``
    Published CSV files for the warehouse to load. Existing quarters are never overwritten.
``review``
    An identical copy for manual review.
``exceptions``
    Published rows whose campaign has no event key.
``check_results``
    The result of each check.
``evidence/<check>``
    The violations found by a failed check.

If the hierarchy is a CSV file, its rows with a non-numeric campaign ID are written to ``unreadable_hierarchy_rows``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tidemill.operators.filters import filter_equals
from tidemill.operators.quality import Severity, evaluate_quality_gate
from tidemill.plans.media import checks, weekly
from tidemill.plans.media.extract import read_delivery, placements, filter_quarter_rows
from tidemill.plans.media.mappings import (
    read_hierarchy,
    read_products,
    find_malformed_hierarchy_rows,
)
from tidemill.plans.media.quarters import (
    QUARTER,
    Quarter,
    parse_period,
    quarter_labels,
    get_period_bounds,
)
from tidemill.runtime import materialize, materialize_as_table, run_concurrently
from tidemill.sources.csv_files import write_csv
from tidemill.sources.publishing import Publisher, write_periods
from tidemill.sources.tables import Source, is_csv, get_table_path

log = logging.getLogger(__name__)

REQUIRED_ARGUMENTS = frozenset({"start_date", "end_date", "refresh_qtr"})


class Status(StrEnum):
    """The final status of a quarter's refresh."""

    SUCCESS = "success"
    PENDING = (
        "pending"  # on hold until the delivery data is corrected or stops changing
    )
    FAILED = "failed"  # invalid arguments, no delivery data, an invalid product map, or already published
    ERROR = "error"  # the product map join would have fanned out rows


@dataclass(frozen=True)
class RefreshOutcome:
    """The result of refreshing a quarter, with either the first failed check or the ``rows`` to publish.

    Delivery rows with a null key are dropped, and impressions are double-counted for campaigns with multiple hierarchy
    rows. ``null_counts`` maps each nullable column to its null count in the published rows; these only raise a warning.
    """

    refresh_qtr: str | None
    status: Status
    stopped_at: int | None = None
    message: str = ""
    published_rows: int = 0
    published_impressions: int = 0
    exception_rows: int = 0
    lost_rows: int = 0
    lost_impressions: int = 0
    doubled_impressions: int = 0
    null_counts: Mapping[str, int] = field(default_factory=dict)
    rows: DataFrame | None = field(default=None, repr=False, compare=False)


@dataclass(frozen=True)
class MediaSources:
    """The three input sources. The two lookup tables may also be CSV files (Latin-1 encoded for the product map)."""

    delivery: Source
    products: Source
    hierarchy: Source

    @classmethod
    def from_folder(cls, data_dir: str) -> MediaSources:
        """Build the sources from the three table paths under ``data_dir``."""
        return cls(
            *(
                get_table_path(data_dir, name)
                for name in ("ad_delivery", "product_map", "campaign_hierarchy")
            )
        )


@dataclass(frozen=True)
class _RefreshInputs:
    """The input DataFrames for a run, plus the delivery summary shared by its checks."""

    delivery: DataFrame
    products: DataFrame
    hierarchy: DataFrame
    placements: DataFrame


class MediaRefresh:
    """Runs the quarterly refresh and writes the results to an output directory.

    ``dry_run`` runs the checks and writes reports, even for a published quarter, but publishes nothing.
    ``keep_null_keys`` publishes rows with a null key, which are dropped by default. ``further_columns`` publishes any
    hierarchy columns beyond the seven attributes. Pass a ``publisher`` to override the load and review locations.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: MediaSources,
        output: str,
        dry_run: bool = False,
        keep_null_keys: bool = False,
        further_columns: bool = False,
        publisher: Publisher | None = None,
    ) -> None:
        self.spark = spark
        self.sources = sources
        self.output = output
        self.dry_run = dry_run
        self.keep_null_keys = keep_null_keys
        self.further_columns = further_columns
        self.publisher = publisher or Publisher(
            spark, f"{output}/load", f"{output}/review"
        )

    def run(self, /, **arguments: Any) -> RefreshOutcome:
        """Refresh one quarter, given exactly ``start_date``, ``end_date`` and ``refresh_qtr``.

        Invalid arguments return a failed outcome before any data is read.
        """
        try:
            quarter = _parse_requested_quarter(arguments)
        except ValueError as error:
            return _log_outcome(
                RefreshOutcome(None, Status.FAILED, checks.ARGUMENTS_CHECK, str(error))
            )
        return self.backfill([quarter])[0]

    def rows_of(self, quarter: Quarter) -> DataFrame:
        """Refresh one quarter and return its publishable rows, or an empty DataFrame if the refresh was blocked."""
        if (publishable_df := self.backfill([quarter])[0].rows) is not None:
            return publishable_df
        delivery, products, hierarchy = self._sources([quarter])
        return weekly.select_publishable_rows(
            weekly.weekly_rows(
                filter_quarter_rows(delivery.limit(0), [quarter]), products, hierarchy
            )
        )

    def backfill(self, quarters: Sequence[Quarter]) -> list[RefreshOutcome]:
        """Refresh multiple quarters using shared scans of the delivery data, and return their outcomes in input order.

        Each quarter succeeds or fails independently. Already published quarters are left unchanged.
        """
        outcomes = {
            label: RefreshOutcome(
                label,
                Status.FAILED,
                checks.UNPUBLISHED_CHECK,
                "the quarter's load copy exists",
            )
            for label in self.publisher.published_periods()
            if not self.dry_run
        }
        if unpublished := [
            quarter for quarter in quarters if quarter.label not in outcomes
        ]:
            outcomes.update(
                {outcome.refresh_qtr: outcome for outcome in self._refresh(unpublished)}
            )
        return [_log_outcome(outcomes[quarter.label]) for quarter in quarters]

    def _refresh(self, quarters: Sequence[Quarter]) -> list[RefreshOutcome]:
        inputs = self._open(quarters)
        blocked, report_tasks = self._check(inputs, quarters)
        passing = [quarter for quarter in quarters if quarter.label not in blocked]
        if not passing:
            run_concurrently(self.spark, report_tasks)
            return list(blocked.values())

        (df, outcomes), *_ = run_concurrently(
            self.spark, [partial(self._prepare, inputs, passing), *report_tasks]
        )
        # Publish last, so that a published quarter is guaranteed to have all of its other outputs.
        ready_labels = [
            outcome.refresh_qtr
            for outcome in outcomes
            if outcome.status == Status.SUCCESS
        ]
        if ready_labels and not self.dry_run:
            self.publisher.publish(
                df.filter(df[QUARTER].isin(ready_labels)), QUARTER, ready_labels
            )
        return [*outcomes, *blocked.values()]

    def _sources(
        self, quarters: Sequence[Quarter]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            read_delivery(
                self.spark, self.sources.delivery, *get_period_bounds(quarters)
            ),
            read_products(self.spark, self.sources.products, quarters),
            read_hierarchy(self.spark, self.sources.hierarchy, self.further_columns),
        )

    def _open(self, quarters: Sequence[Quarter]) -> _RefreshInputs:
        delivery, products, hierarchy = self._sources(quarters)
        # Snapshot the manually maintained product map so that a mid-run edit can't bypass the checks.
        shared_dfs = (products, placements(filter_quarter_rows(delivery, quarters)))
        products_snapshot, placements_df = run_concurrently(
            self.spark, [partial(materialize, df) for df in shared_dfs]
        )
        return _RefreshInputs(delivery, products_snapshot, hierarchy, placements_df)

    def _check(
        self, inputs: _RefreshInputs, quarters: Sequence[Quarter]
    ) -> tuple[dict[str, RefreshOutcome], list[Callable]]:
        """Run checks 2 to 9 in a single query. Return the blocked quarters' outcomes and the report-writing tasks."""
        labels = quarter_labels(self.spark, quarters)
        brand_check = checks.check_brand_names_not_null(
            inputs.placements, inputs.products
        )
        all_checks = [
            *checks.build_pre_join_checks(inputs.placements, inputs.products, labels),
            checks.check_product_join_row_count(inputs.placements, inputs.products),
            brand_check,
        ]
        summary = materialize(evaluate_quality_gate(all_checks, labels))
        results = summary.collect()

        report_tasks = [
            partial(write_periods, summary, f"{self.output}/check_results", QUARTER)
        ]
        for check in all_checks:
            evidence_dir = checks.evidence_folder(self.output, check)
            failed_labels = {
                row[QUARTER]
                for row in results
                if row.check_no == check.number and not row.passed
            }
            if labels_to_write := failed_labels | checks.find_reported_quarters(
                self.spark, evidence_dir, quarters
            ):
                evidence = (
                    _get_unbranded_evidence(inputs, quarters, failed_labels)
                    if check is brand_check
                    else check.findings.evidence
                )
                report_tasks.append(
                    partial(
                        write_periods, evidence, evidence_dir, QUARTER, labels_to_write
                    )
                )
        if is_csv(self.sources.hierarchy):
            malformed_df = find_malformed_hierarchy_rows(
                self.spark, self.sources.hierarchy
            )
            report_tasks.append(
                partial(
                    write_csv, malformed_df, f"{self.output}/unreadable_hierarchy_rows"
                )
            )
        return _get_blocked_quarters(results), report_tasks

    def _prepare(
        self, inputs: _RefreshInputs, quarters: Sequence[Quarter]
    ) -> tuple[DataFrame, list[RefreshOutcome]]:
        """Build the publishable rows for passing quarters, write their exception reports and compute their metrics."""
        delivery = filter_quarter_rows(inputs.delivery, quarters)
        totals = weekly.weekly_rows(
            delivery, inputs.products, inputs.hierarchy, self.keep_null_keys
        )
        totals = materialize_as_table(totals)
        publishable_df = weekly.select_publishable_rows(totals)

        def write_exceptions() -> None:
            exceptions_dir = f"{self.output}/exceptions"
            stale_labels = checks.find_reported_quarters(
                self.spark, exceptions_dir, quarters
            )
            exceptions = weekly.exceptions(totals.filter("_complete"), QUARTER)
            write_periods(
                exceptions, exceptions_dir, QUARTER, stale_labels, keep_period=False
            )

        def build_outcome(as_checked: bool, **metrics: Any) -> RefreshOutcome:
            if not as_checked:
                return RefreshOutcome(
                    metrics[QUARTER],
                    Status.PENDING,
                    message="the delivery changed after it was checked",
                )
            return RefreshOutcome(
                status=Status.SUCCESS,
                rows=filter_equals(publishable_df, QUARTER, metrics[QUARTER]),
                **metrics,
            )

        metrics_df = weekly.reconcile_quarter_totals(
            totals,
            inputs.placements,
            weekly.get_nullable_columns(totals, self.keep_null_keys),
        )
        metric_rows, _ = run_concurrently(
            self.spark, [metrics_df.collect, write_exceptions]
        )
        return publishable_df, [
            build_outcome(**row.asDict(recursive=True)) for row in metric_rows
        ]


def _get_unbranded_evidence(
    inputs: _RefreshInputs, quarters: Sequence[Quarter], failed_labels: set[str]
) -> DataFrame:
    """Return the full rows that violate check 9. This requires a wide scan, so only the failing quarters are read."""
    failing = [quarter for quarter in quarters if quarter.label in failed_labels]
    df = (
        filter_quarter_rows(inputs.delivery, failing)
        if failing
        else filter_quarter_rows(inputs.delivery.limit(0), quarters)
    )
    return checks.find_unbranded_rows(df, inputs.products)


def _parse_requested_quarter(arguments: dict[str, Any]) -> Quarter:
    if arguments.keys() != REQUIRED_ARGUMENTS:
        raise ValueError(
            f"expected exactly {sorted(REQUIRED_ARGUMENTS)}, got {sorted(arguments)}"
        )
    return Quarter(
        arguments["refresh_qtr"],
        *parse_period(arguments["start_date"], arguments["end_date"]),
    )


def _get_blocked_quarters(results: Sequence[Row]) -> dict[str, RefreshOutcome]:
    """Map each quarter that is blocked from publishing to the outcome of its first blocking check."""
    blocked: dict[str, RefreshOutcome] = {}
    for result in sorted(results, key=lambda result: result.check_no):
        if not result.passed and result.severity != Severity.WARN:
            message = f"{result.check_name}: {result.violations} found"
            blocked.setdefault(
                result[QUARTER],
                RefreshOutcome(
                    result[QUARTER],
                    _status_for_failure(result),
                    result.check_no,
                    message,
                ),
            )
    return blocked


def _status_for_failure(failure: Row) -> Status:
    if failure.check_no == checks.ROW_COUNT_CHECK:
        return Status.ERROR
    return Status.PENDING if failure.severity == Severity.HOLD else Status.FAILED


def _log_outcome(outcome: RefreshOutcome) -> RefreshOutcome:
    is_clean = outcome.status == Status.SUCCESS and not any(
        outcome.null_counts.values()
    )
    log.log(logging.INFO if is_clean else logging.WARNING, "%s", outcome)
    return outcome
