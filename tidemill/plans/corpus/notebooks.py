"""Set the licence in notebook metadata.

This uses a Python UDF because Spark's JSON functions reorder keys and can't distinguish a null from a missing key.
"""

from __future__ import annotations

import json
import re
import uuid
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LICENCE_KEY = "license"

# Numbers that Python can't round-trip are preserved during the rewrite as strings prefixed with this sentinel.
_RAW_NUMBER_SENTINEL = uuid.uuid4().hex


def stamp_json(
    text: Column, notice: str, key: str = LICENCE_KEY, dry_run: bool = False
) -> Column:
    """Add ``metadata.<key>`` to a notebook, returning a struct with its ``stamped_text`` or a failure ``reason``.

    Both fields are null if the input is null or the key already exists, whatever its value. With ``dry_run``, the
    stamped text is empty, since serializing a notebook costs several times as much as parsing it.
    """
    result_type = pa.struct({"stamped_text": pa.string(), "reason": pa.string()})

    @F.arrow_udf("stamped_text string, reason string")
    def stamp(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _stamp_notebook(raw_json, notice, key, dry_run)
                for raw_json in texts.to_pylist()
            ],
            result_type,
        )

    return stamp(text)


def _stamp_notebook(
    text: str | None, notice: str, key: str, dry_run: bool
) -> tuple[str | None, str | None]:
    if text is None:
        return None, None
    try:
        notebook = json.loads(
            text,
            parse_float=partial(_parse_json_number, float),
            parse_int=partial(_parse_json_number, int),
            parse_constant=_reject_json_constant,
        )
        match notebook:
            case {"metadata": dict(metadata)} if key in metadata:
                return None, None
            case {"metadata": dict(metadata)}:
                metadata[key] = notice
            case {"metadata": _}:
                return None, "metadata is not an object"
            case dict():
                notebook["metadata"] = {key: notice}
            case _:
                return None, "not a JSON object"
        serialized = (
            "" if dry_run else json.dumps(notebook, indent=4, ensure_ascii=False)
        )
    except (ValueError, RecursionError) as error:
        return None, f"not valid JSON: {error}"
    serialized = re.sub(f'"{_RAW_NUMBER_SENTINEL}([^"]+)"', r"\1", serialized)
    # Lone surrogates are valid in JSON but not in UTF-8, so they must stay escaped.
    return serialized.encode(errors="backslashreplace").decode(), None


def _parse_json_number(kind: type[float | int], text: str) -> float | int | str:
    """Parse a JSON number, or return its sentinel-prefixed text if it can't be round-tripped losslessly."""
    try:
        value = kind(text)
        return (
            value
            if repr(value) == text or Decimal(repr(value)) == Decimal(text)
            else _RAW_NUMBER_SENTINEL + text
        )
    except (ValueError, ArithmeticError):
        return _RAW_NUMBER_SENTINEL + text


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
