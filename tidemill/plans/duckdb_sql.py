"""DuckDB SQL expression helpers shared across domains."""

from __future__ import annotations

from tidemill.functions.text import WHITESPACE

_WHITESPACE = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)


def trim_sql(expr: str) -> str:
    """Strip Unicode whitespace from an expression."""
    return f"trim({expr}, {_WHITESPACE})"


def label(expr: str) -> str:
    """Trim, uppercase and replace ``/`` and ``,`` with ``-``. Map sharp s to SS, which DuckDB's ``upper`` doesn't."""
    return f"translate(upper(replace({trim_sql(expr)}, 'ß', 'SS')), '/,', '--')"


def total(expr: str) -> str:
    """Sum an expression as a BIGINT, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::BIGINT"
