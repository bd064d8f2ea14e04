"""Fiscal calendar definitions and helpers for assigning delivery rows to quarters."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.runtime import create_literal_df
from tidemill.sources.storage import validate_plain_name

QUARTER = "refresh_qtr"
QUARTER_LENGTH = timedelta(weeks=13)
START_OF_FY22 = date(2021, 6, 14)


def parse_period(start_date: date | str, end_date: date | str) -> tuple[date, date]:
    """Parse a period's start and end dates. Raise ``ValueError`` if either is not YYYY-MM-DD or they are reversed."""
    for day in (start_date, end_date):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
            raise ValueError(f"{day!r} is not a date of the form YYYY-MM-DD")
    first_day = date.fromisoformat(str(start_date))
    last_day = date.fromisoformat(str(end_date))
    if first_day > last_day:
        raise ValueError(
            f"the period starts on {first_day}, after its end on {last_day}"
        )
    return first_day, last_day


@dataclass(frozen=True)
class Quarter:
    """A refresh period with inclusive bounds. The label also identifies its directories and product map version."""

    label: str
    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        validate_plain_name(self.label)


def fiscal_quarter(label: str) -> Quarter:
    """Build a ``Quarter`` from a label such as FY23Q2, using a calendar of contiguous 13-week quarters."""
    if not (match := re.fullmatch(r"FY([0-9]{2})Q([1-4])", label)):
        raise ValueError(f"{label!r} is not a quarter label such as FY22Q1")
    first_day = (
        START_OF_FY22 + (4 * (int(match[1]) - 22) + int(match[2]) - 1) * QUARTER_LENGTH
    )
    return Quarter(label, first_day, first_day + QUARTER_LENGTH - timedelta(days=1))


HISTORY = tuple(
    fiscal_quarter(f"FY{year}Q{number}") for year in (22, 23) for number in (1, 2, 3, 4)
)
FIRST_QUARTER = HISTORY[0]


def get_period_bounds(quarters: Sequence[Quarter]) -> tuple[date, date]:
    """Return the earliest start date and latest end date across the quarters."""
    return min(quarter.first_day for quarter in quarters), max(
        quarter.last_day for quarter in quarters
    )


def quarter_labels(spark: SparkSession, quarters: Sequence[Quarter]) -> DataFrame:
    """Return the quarter labels as a single-column DataFrame, so reports can include quarters with no rows."""
    return create_literal_df(
        spark, [(quarter.label,) for quarter in quarters], f"{QUARTER} string"
    )


def matching_quarter_labels(quarters: Sequence[Quarter]) -> Column:
    """Return an array column with the labels of the quarters that fully contain a delivery row's week."""
    if len({quarter.label for quarter in quarters}) < len(quarters):
        raise ValueError("a quarter is named twice, which would double its rows")
    label_exprs = (
        f"if({_within_period_sql(q.first_day, q.last_day)}, '{q.label}', '')"
        for q in quarters
    )
    return F.expr(f"array_remove(array({', '.join(label_exprs)}), '')")


def assign_quarters(delivery: DataFrame, quarters: Sequence[Quarter]) -> DataFrame:
    """Assign each row to every quarter that fully contains its week, dropping weeks that cross a quarter boundary.

    All quarters share one scan. Contiguous quarters are merged into date range filters, so the scan skips any gaps.
    """
    date_ranges: list[list[date]] = []
    for quarter in sorted(quarters, key=lambda quarter: quarter.first_day):
        if date_ranges and (quarter.first_day - date_ranges[-1][1]).days <= 1:
            date_ranges[-1][1] = max(date_ranges[-1][1], quarter.last_day)
        else:
            date_ranges.append([quarter.first_day, quarter.last_day])
    filtered_df = delivery.filter(
        " OR ".join(_within_period_sql(*date_range) for date_range in date_ranges)
    )
    return filtered_df.withColumn(QUARTER, F.explode(matching_quarter_labels(quarters)))


def _within_period_sql(first_day: date, last_day: date) -> str:
    return f"bda_start_week >= DATE '{first_day}' AND bda_end_week <= DATE '{last_day}'"
