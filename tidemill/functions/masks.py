"""Helpers for positional masks: strings of 0/1 digits, indexed from 1 at the left.

Masks are kept as strings until they are decoded, because twenty digits overflow a 64-bit integer and a double
would lose precision in the trailing positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import column, matches_fully, trim

_FRACTION_PATTERN = r"(?:\.[0-9]*+)?"


def is_numeric_mask(mask: Column | str) -> Column:
    """Check whether the trimmed mask is ASCII digits with an optional fractional part. Nulls propagate."""
    return matches_fully(trim(mask), f"[0-9]++{_FRACTION_PATTERN}")


def raw_digits(mask: Column | str) -> Column:
    """Extract the trimmed mask's integer part, keeping leading zeros; empty if the mask isn't numeric."""
    return F.coalesce(
        F.regexp_extract(trim(mask), rf"\A([0-9]++){_FRACTION_PATTERN}\z", 1), F.lit("")
    )


def canonical_digits(mask: Column | str) -> Column:
    """Extract the trimmed mask's integer part without leading zeros; empty if it is zero or the mask isn't numeric."""
    return F.coalesce(
        F.regexp_extract(trim(mask), rf"\A0*+([0-9]*+){_FRACTION_PATTERN}\z", 1),
        F.lit(""),
    )


def pad_mask(digits: Column | str, width: Column | int) -> Column:
    """Left-pad to ``width`` to restore lost leading zeros. Longer masks are never truncated."""
    digits = column(digits)
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def widen_mask(
    digits: Column | str, old_width: Column | int, new_width: Column | int
) -> Column:
    """Left-pad to ``old_width`` and append a zero per new position, unless the length is already ``new_width``."""
    digits = column(digits)
    new_width = F.lit(new_width)
    trailing_zeros = F.repeat(F.lit("0"), new_width - old_width)
    widened = F.concat(pad_mask(digits, old_width), trailing_zeros)
    return F.when(F.length(digits) == new_width, digits).otherwise(widened)


def position_flag(padded_mask: Column | str, position: int) -> Column:
    """Return the digit at ``position`` if it is 0 or 1, else null."""
    digit = F.substring(column(padded_mask), position, 1)
    return F.when(digit == "1", 1).when(digit == "0", 0)


def position_bits(padded_mask: Column | str, width: Column | int) -> Column:
    """Pack the first ``width`` positions into an integer bitmask, setting bit ``i - 1`` if position ``i`` is 1."""
    digits = F.translate(
        F.left(column(padded_mask), F.lit(width)), "23456789", "00000000"
    )
    return F.conv(F.reverse(digits), 2, 10).cast("int")


def position_label(position: int) -> str:
    """Return the label used for a position in the mapping sheets and output columns."""
    return f"pos_{position}"


def position_labels(width: int) -> list[str]:
    """Return the labels for positions 1 to ``width``."""
    return [position_label(position) for position in range(1, width + 1)]
