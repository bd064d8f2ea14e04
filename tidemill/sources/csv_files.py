"""Read and write CSV files with headers in the spreadsheet dialect: quotes are doubled and whitespace is preserved."""

from __future__ import annotations

import codecs
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.functions.numbers import infer_narrowest_type
from tidemill.functions.text import MISSING_TOKENS, null_if_missing, quote_name, trim
from tidemill.sources.storage import Storage

log = logging.getLogger(__name__)

# Quoted values may contain line breaks, so each file is read by a single task. Large tables arrive as many files.
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps Python codec names to Spark encoding names where they differ.
_SPARK_ENCODINGS = {"iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


def read_csv_strings(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    na_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read all columns as strings to preserve leading zeros and long masks. Values in ``na_values`` become null.

    The read fails if headers differ between files, since their columns would be misaligned.
    """
    codec = codecs.lookup(encoding).name
    reader = spark.read.options(
        **READ_OPTIONS, encoding=_SPARK_ENCODINGS.get(codec, codec), enforceSchema=False
    )
    return _nullify_na_values(reader.csv(path), na_values)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    encoding: str = "utf-8",
    na_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV into a typed DataFrame, inferring the narrowest type for columns not in ``column_types``."""
    return cast_string_columns(
        read_csv_strings(spark, path, encoding, na_values), column_types or {}
    )


def read_written_csv(
    spark: SparkSession, paths: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read the output of ``write_csv``. Only empty values become null, and a schema mismatch fails the read."""
    reader = spark.read.options(
        **READ_OPTIONS, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(paths)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous one. An empty DataFrame writes just the header."""
    Storage(df.sparkSession).require_replaceable(path)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    log.info("wrote %s", path)


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the columns of an all-string DataFrame to ``column_types``, inferring unspecified types in one pass."""
    if untyped_columns := [name for name in df.columns if name not in column_types]:
        inferred_types = df.agg(
            *(infer_narrowest_type(trim(name)) for name in untyped_columns)
        ).first()
        column_types = {
            **column_types,
            **dict(zip(untyped_columns, inferred_types, strict=True)),
        }
    return df.withColumns(
        {
            name: trim(name).cast(column_types[name])
            for name in df.columns
            if column_types[name] != "string"
        }
    )


def round_trip_csv(
    df: DataFrame, path: str, infer_columns: Collection[str] = ()
) -> DataFrame:
    """Write a DataFrame as CSV and read it back, converting missing-value tokens to null.

    Columns in ``infer_columns`` get the narrowest type that fits their values. All others keep their original type,
    so digit strings such as masks are never corrupted by numeric parsing.
    """
    write_csv(df, path)
    raw_df = read_written_csv(
        df.sparkSession,
        path,
        ", ".join(f"{quote_name(name)} string" for name in df.columns),
    )
    return cast_string_columns(
        _nullify_na_values(raw_df, MISSING_TOKENS),
        {name: data_type for name, data_type in df.dtypes if name not in infer_columns},
    )


def _nullify_na_values(df: DataFrame, na_values: Sequence[str]) -> DataFrame:
    return df.select(
        *(null_if_missing(name, na_values).alias(name) for name in df.columns)
    )
