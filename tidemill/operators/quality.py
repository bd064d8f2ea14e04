"""Data quality checks that return the failing rows, and a quality gate that aggregates their results.

Every check is evaluated separately for each value of a ``scope`` column, such as a quarter, so any number of
periods can be checked in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import total
from tidemill.functions.text import column
from tidemill.operators.aggregates import (
    duplicate_rows,
    find_multi_valued_keys,
    find_duplicate_keys,
    sum_by_non_null_keys,
)
from tidemill.operators.columns import project
from tidemill.operators.filters import filter_null_rows
from tidemill.operators.joins import anti_join, join_on
from tidemill.operators.reshape import union_by_name


class Severity(StrEnum):
    """How a failed check affects the run."""

    STOP = "stop"  # Fail the run immediately
    HOLD = (
        "hold"  # Let the other checks report, then fail the run until the data is fixed
    )
    WARN = "warn"  # Report only


@dataclass(frozen=True)
class CheckResult:
    """The two lazily evaluated outputs of a check.

    ``violations`` has the scope column and a ``violations`` column that sums to each scope's violation count.
    ``evidence`` has the scope column and the details needed to fix the violations.
    """

    violations: DataFrame
    evidence: DataFrame


@dataclass(frozen=True)
class Check:
    """A check's number, name, severity and result."""

    number: int
    name: str
    severity: Severity
    findings: CheckResult


def _count_violations(
    df: DataFrame, scope: str, weight: Column | str | None = None
) -> DataFrame:
    """Count each row as one violation, or as ``weight`` violations if given."""
    return df.select(
        column(scope),
        (F.lit(1) if weight is None else column(weight))
        .cast("bigint")
        .alias("violations"),
    )


def check_not_empty(df: DataFrame, scopes: DataFrame) -> CheckResult:
    """Count one violation for each value in the single-column DataFrame ``scopes`` that has no rows in ``df``."""
    (scope,) = scopes.columns
    empty_scopes = anti_join(scopes, df, [scope])
    return CheckResult(_count_violations(empty_scopes, scope), empty_scopes)


def check_unique(df: DataFrame, scope: str, keys: Sequence[str]) -> CheckResult:
    """Count rows with a duplicate key. The evidence lists the key once per occurrence."""
    keys_df = project(df, [scope, *keys])
    violations = _count_violations(
        find_duplicate_keys(keys_df, keys_df.columns), scope, "occurrences"
    )
    return CheckResult(
        violations, duplicate_rows(keys_df, keys_df.columns).drop("occurrences")
    )


def check_not_null(
    df: DataFrame,
    scope: str,
    col_name: str,
    by: Sequence[str],
    measure: str,
    weight: str | None = None,
) -> CheckResult:
    """Count rows where a column is null. The evidence sums their measure, grouped by the ``by`` columns.

    If ``df`` is already aggregated, ``weight`` names the column holding each row's source row count.
    """
    missing = filter_null_rows(df, col_name)
    return CheckResult(
        _count_violations(missing, scope, weight),
        sum_by_non_null_keys(missing, [scope, *by], measure),
    )


def check_functional_dependency(
    df: DataFrame,
    scope: str,
    key: str,
    value_col: str,
    detail: DataFrame,
    measure: str,
    count_col: str = "value_count",
) -> CheckResult:
    """Count keys that map to more than one value. Run it in both directions to check a one-to-one relationship.

    The evidence sums the measure of the ``detail`` rows with a violating key, grouped by their other columns, and
    reports the number of distinct values in ``count_col``.
    """
    violating_keys = find_multi_valued_keys(
        df, [scope, key], value_col
    ).withColumnRenamed("value_count", count_col)
    group_cols = [name for name in detail.columns if name != measure]
    evidence = sum_by_non_null_keys(
        join_on(detail, violating_keys, [scope, key]), [*group_cols, count_col], measure
    )
    return CheckResult(
        _count_violations(violating_keys, scope),
        project(evidence, [*group_cols, measure, count_col]),
    )


def check_mapped(
    df: DataFrame,
    scope: str,
    lookup: DataFrame,
    key: str,
    by: Sequence[str],
    measure: str,
) -> CheckResult:
    """Count distinct keys, including null, missing from the lookup. The evidence sums their measure over ``by``."""
    unmapped = anti_join(df, lookup, [scope, key])
    keys = project(unmapped, [scope, key]).distinct()
    return CheckResult(
        _count_violations(keys, scope),
        sum_by_non_null_keys(unmapped, [scope, key, *by], measure),
    )


def compute_join_fanout(
    df: DataFrame, scope: str, lookup: DataFrame, on: Sequence[str], weight: str
) -> DataFrame:
    """Compute each scope's ``rows_before`` and ``rows_after`` for a left join to the lookup, without running that join.

    Each row of ``df`` represents ``weight`` source rows, and exact duplicates in the lookup count once.
    """
    joined = join_on(df, find_duplicate_keys(lookup.distinct(), on), on, "left")
    return joined.groupBy(column(scope)).agg(
        F.sum(column(weight)).alias("rows_before"),
        F.sum(column(weight) * F.coalesce("occurrences", F.lit(1))).alias("rows_after"),
    )


def check_row_count(
    df: DataFrame, scope: str, lookup: DataFrame, on: Sequence[str], weight: str
) -> CheckResult:
    """Count rows a left join to the lookup would add. The evidence is ``compute_join_fanout`` for affected scopes."""
    fanout = compute_join_fanout(df, scope, lookup, on, weight).filter(
        "rows_after > rows_before"
    )
    return CheckResult(
        _count_violations(fanout, scope, F.expr("rows_after - rows_before")), fanout
    )


def check_enriched(
    df: DataFrame,
    scope: str,
    lookup: DataFrame,
    key: str,
    col_name: str,
    weight: str | None = None,
) -> CheckResult:
    """Count rows where the lookup's ``col_name`` column would be null after enrichment.

    The evidence lists each of those rows once, with a ``reason`` of ``unmapped`` or ``null_name``.
    """
    entries = lookup.groupBy(column(scope), column(key)).agg(
        F.bool_and(column(col_name).isNotNull()).alias("_named")
    )
    reason = F.when(F.col("_named").isNull(), "unmapped").otherwise("null_name")
    failed = join_on(df, entries, [scope, key], "left").filter("_named IS NOT TRUE")
    return CheckResult(
        _count_violations(failed, scope, weight),
        failed.withColumn("reason", reason).drop("_named"),
    )


def exception_report(df: DataFrame, check_col: str, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` from the rows where ``check_col`` is null, without deduplicating the result."""
    return project(filter_null_rows(df, check_col), cols)


def evaluate_quality_gate(checks: Sequence[Check], scopes: DataFrame) -> DataFrame:
    """Return the outcome of every check for every value in the single-column DataFrame ``scopes``.

    ``gate_open`` is true when all of the scope's checks passed, ignoring warnings.
    """
    (scope,) = scopes.columns
    checks_by_col = {f"check_{check.number}": check for check in checks}
    counts = [
        check.findings.violations.withColumnRenamed("violations", name)
        for name, check in checks_by_col.items()
    ]
    totals = (
        union_by_name([scopes, *counts])
        .groupBy(column(scope))
        .agg(*(total(name).alias(name) for name in checks_by_col))
    )
    pass_conditions = [
        F.col(name) == 0
        for name, check in checks_by_col.items()
        if check.severity != Severity.WARN
    ]
    gate_open = reduce(and_, pass_conditions, F.lit(True)).alias("gate_open")
    outcomes = [
        F.struct(
            F.lit(check.number).alias("check_no"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity.value).alias("severity"),
            F.col(name).alias("violations"),
            (F.col(name) == 0).alias("passed"),
        )
        for name, check in checks_by_col.items()
    ]
    return totals.select(column(scope), F.inline(F.array(*outcomes)), gate_open)
