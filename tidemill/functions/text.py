"""Column expressions for cleaning strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Null markers used in manually maintained CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")


def quote_name(name: str) -> str:
    """Quote a SQL identifier so that it can contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a literal column name to a Column. Column inputs are returned unchanged."""
    return F.col(quote_name(value)) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's built-in ``trim`` strips only spaces.

    Searching that many characters costs several times as much as reading the value. When given a column name, a
    fast path therefore skips values whose first and last bytes are visible ASCII, which covers nearly all of them.
    """
    if isinstance(text, Column):
        return F.btrim(text, F.lit(WHITESPACE))
    quoted_col = quote_name(text)
    last_byte = f"substring(binary({quoted_col}), -1)"
    is_trimmed = f"{quoted_col} >= '!' AND {quoted_col} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return F.expr(
        f"if({is_trimmed}, {quoted_col}, btrim({quoted_col}, '{WHITESPACE}'))"
    )


def normalize_label(text: Column | str) -> Column:
    """Trim and uppercase a label, and replace ``/`` and ``,`` with ``-``."""
    label = F.upper(trim(text))
    for separator in "/,":
        label = F.replace(label, F.lit(separator), F.lit("-"))
    return label


def replace_values(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive matches. Substrings and nulls are left unchanged."""
    replaced = original = column(text)
    for old, new in replacements.items():
        replaced = F.when(original == old, new).otherwise(replaced)
    return replaced


def null_if_missing(
    text: Column | str, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = column(text)
    return F.when(~text.isin(*tokens), text) if tokens else text


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")
