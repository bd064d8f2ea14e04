"""Table specifications and the type, length, key and identity constraints that Parquet can't enforce."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, parse_integer
from tidemill.functions.text import column, matches_fully, quote_name, trim
from tidemill.operators.aggregates import with_group_totals
from tidemill.operators.columns import project, require_columns
from tidemill.operators.filters import all_not_null
from tidemill.operators.joins import anti_join, join_on
from tidemill.operators.ordering import number_rows

LOADED = "loaded"
VIOLATIONS_TYPE = (
    "array<struct<column_name: string, bad_value: string, reason: string>>"
)


@dataclass(frozen=True)
class Field:
    """A column called ``name`` in feeds and jobs and ``declared_name`` in the catalog. ``length`` is in code points."""

    name: str
    declared_name: str
    data_type: str = "string"
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If ``parent`` is set, the column named after the parent's primary key is a foreign key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    identity: bool = False
    parent: TableSpec | None = None

    @property
    def columns(self) -> list[str]:
        """The column names used in feeds and jobs."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        """The DDL schema string for the table as used in jobs."""
        return ", ".join(
            f"{quote_name(field.name)} {field.data_type}" for field in self.fields
        )

    def declared_name(self, name: str) -> str:
        """Return a column's name as declared in the catalog."""
        return next(field.declared_name for field in self.fields if field.name == name)


class ConstraintViolation(ValueError):
    """Raised when rows in a strict load violate the target table's constraints."""


def conform(feed: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Validate an all-string feed against a table's types and lengths, returning typed valid rows and rejected rows.

    Numeric values are trimmed, with empty strings becoming null; string columns are unchanged. Rejected rows keep their
    raw values and gain ``misfits``: the ``column_name``, ``bad_value`` and ``reason`` of each violation. Undeclared
    columns pass through, and a missing column raises an error.
    """
    is_invalid, violations, casts = _build_validation_exprs(feed, spec)
    return feed.filter(~is_invalid).withColumns(casts), feed.filter(
        is_invalid
    ).withColumn("misfits", violations)


def flag_violations(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid and rejected rows of ``conform`` in one DataFrame, so they can be written in a single pass.

    Rows where ``fits`` is true have typed values. Other rows have null numeric columns, with their raw values and
    violations in the ``rejected`` struct.
    """
    is_invalid, violations, casts = _build_validation_exprs(feed, spec)
    typed_cols = {
        name: F.when(F.col("fits"), cast_expr) for name, cast_expr in casts.items()
    }
    rejected = F.when(
        ~F.col("fits"),
        F.struct(*map(quote_name, feed.columns), violations.alias("misfits")),
    )
    return feed.withColumn("fits", ~is_invalid).withColumns(
        {**typed_cols, "rejected": rejected}
    )


def _build_validation_exprs(
    feed: DataFrame, spec: TableSpec
) -> tuple[Column, Column, dict[str, Column]]:
    """Build the invalid-row predicate, the array of a row's violations, and the numeric casts for valid rows."""
    require_columns(feed, spec.columns)
    field_groups = defaultdict(list)
    for field in spec.fields:
        if field.data_type != "string" or field.length:
            field_groups[field.data_type, field.length].append(field)
    violations = F.concat(*map(_find_violations, field_groups.values()))
    is_invalid = ~reduce(and_, map(_passes_fast_check, field_groups.values())) & (
        F.size(violations) > 0
    )
    casts = {
        field.name: _cast_numeric(field)
        for field in spec.fields
        if field.data_type != "string"
    }
    return is_invalid, violations, casts


def _cast_numeric(field: Field) -> Column:
    """Cast an already validated value, trimming only in the rare case that the direct cast fails."""
    value = column(field.name)
    return F.when(
        value != "",
        F.coalesce(
            value.try_cast(field.data_type), trim(value).try_cast(field.data_type)
        ),
    )


def _passes_fast_check(fields: Sequence[Field]) -> Column:
    """Build a cheap check that most rows pass: strings within the limit even in bytes, or short unsigned numbers."""
    cols = [quote_name(field.name) for field in fields]
    if fields[0].data_type == "string":
        return (
            F.expr(f"greatest(0, {', '.join(f'octet_length({col})' for col in cols)})")
            <= fields[0].length
        )
    number_pattern = (
        r"[0-9]{0,15}+(?:\.[0-9]++)?+"
        if fields[0].data_type == "double"
        else r"[0-9]{0,9}+"
    )
    return matches_fully(
        F.array_join(F.array(*cols), ",", ""), ",".join([number_pattern] * len(cols))
    )


def _find_violations(fields: Sequence[Field]) -> Column:
    """Build an array of violations for columns that share a type and length.

    Looping one check over an array keeps the generated code small; a copy per column exceeds what the JVM will compile.
    """
    data_type = fields[0].data_type
    length = fields[0].length

    def validate_value(name: Column, value: Column) -> Column:
        if data_type == "string":
            reason = "too_long"
            is_invalid = _exceeds_length(value, length)
        else:
            parsed = (
                parse_decimal(trim(value))
                if data_type == "double"
                else parse_integer(trim(value), data_type)
            )
            reason = f"not_{data_type}"
            is_invalid = parsed.isNull() & (trim(value) != "")
        details = F.struct(
            name.alias("column_name"),
            value.alias("bad_value"),
            F.lit(reason).alias("reason"),
        )
        return F.when(is_invalid, details)

    names = [field.name for field in fields]
    return F.array_compact(
        F.zip_with(F.lit(names), F.array(*map(quote_name, names)), validate_value)
    )


def _exceeds_length(text: Column, max_length: int) -> Column:
    # Check the byte length first: it takes constant time and avoids counting characters for nearly all values.
    return (
        text.isNotNull()
        & (F.octet_length(text) > max_length)
        & (F.length(text) > max_length)
    )


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return a non-null predicate that is true if any string in the row exceeds its maximum length."""
    conditions = [
        _exceeds_length(column(field.name), field.length)
        for field in spec.fields
        if field.length
    ]
    return reduce(or_, conditions, F.lit(False))


def required_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column. Empty and whitespace-only strings don't count as null."""
    return df.filter(~all_not_null(required_cols))


def primary_key_violations(
    incoming: DataFrame, keys: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return the incoming keys that would violate the primary key if appended to the existing rows.

    Each key has its ``new_rows`` and ``existing_rows`` counts and the first applicable ``reason``: ``null_key``,
    ``already_stored`` or ``repeated_in_load``.
    """
    incoming_keys = project(incoming, keys).withColumn("_new", F.lit(True))
    all_keys = incoming_keys.unionByName(
        project(existing, keys), allowMissingColumns=True
    )
    key_counts = all_keys.groupBy(*map(quote_name, keys)).agg(
        F.count("_new").alias("new_rows"),
        F.count_if(F.col("_new").isNull()).alias("existing_rows"),
    )
    reason = (
        F.when(~all_not_null(keys), "null_key")
        .when(F.col("existing_rows") > 0, "already_stored")
        .when(F.col("new_rows") > 1, "repeated_in_load")
    )
    flagged = key_counts.select(
        *map(quote_name, keys), reason.alias("reason"), "new_rows", "existing_rows"
    )
    return flagged.filter("new_rows > 0 AND reason IS NOT NULL")


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key is missing from the parent. Null foreign keys are allowed."""
    return anti_join(child.filter(all_not_null(on)), parent, on)


def load_outcomes(
    feed: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Label each row of a typed feed with the ``outcome`` of appending it to a table with a primary key.

    The first applicable outcome is used: ``null_key``, ``duplicate_key`` (within the feed or against ``existing``),
    ``too_long``, ``unknown_<parent>`` (a foreign key missing from ``parents``), or otherwise ``loaded``.
    """
    key = [spec.primary_key]
    incoming = project(feed, spec.columns).withColumn("_new", F.lit(True))
    all_rows = incoming.unionByName(project(existing, key), allowMissingColumns=True)
    rows = with_group_totals(all_rows, key, {"occurrences": F.count("*")}).filter(
        "_new"
    )
    outcome = (
        F.when(~all_not_null(key), "null_key")
        .when(F.col("occurrences") > 1, "duplicate_key")
        .when(exceeds_max_length(spec), "too_long")
    )
    if spec.parent:
        fk = spec.parent.primary_key
        rows = join_on(
            rows, project(parents, [fk]).withColumn("_known", F.lit(True)), [fk], "left"
        )
        outcome = outcome.when(
            all_not_null([fk]) & F.col("_known").isNull(),
            f"unknown_{fk.removesuffix('_id')}",
        )
    return rows.select(
        *map(quote_name, spec.columns), outcome.otherwise(LOADED).alias("outcome")
    )


def assign_ids(
    members: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    table_col: str,
) -> DataFrame:
    """Return the distinct members missing from ``existing``, with surrogate keys assigned.

    IDs continue from the existing maximum without gaps, in natural key order, so they don't depend on input row
    order. Each value of ``table_col`` has its own sequence, so several tables can be processed in one pass.
    """
    key = [table_col, *natural_key]
    new_members = anti_join(project(members, key).distinct(), existing, key)
    offset = F.lit(0)
    for table, max_id in (
        existing.groupBy(column(table_col)).agg(F.max(column(id_col))).collect()
    ):
        offset = F.when(column(table_col) == table, max_id).otherwise(offset)
    return number_rows(new_members, natural_key, id_col, within=[table_col]).withColumn(
        id_col, column(id_col) + offset
    )
