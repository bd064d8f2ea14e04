"""Per-file schema inference for uploaded CSV files, used to detect schema drift and read typed values."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import infer_narrowest_type
from tidemill.functions.text import trim
from tidemill.operators.filters import filter_equals
from tidemill.operators.joins import join_on
from tidemill.plans.benefits.programmes import MASK_HEADER_PREFIX
from tidemill.plans.media.mappings import PRODUCT_ENCODING
from tidemill.plans.uploads.feeds import ReadResult
from tidemill.runtime import materialize
from tidemill.sources.grids import get_cell, read_csv_blocks

# Masks look like numbers, but have leading zeros and may exceed 64 bits.
MASK_COLUMNS = (f"{MASK_HEADER_PREFIX}*",)


def infer_csv_schemas(files: DataFrame) -> DataFrame:
    """Infer the schema of each CSV file in a DataFrame of ``file_path``, ``feed`` and ``file_bytes``.

    ``loses_zeros`` flags columns whose leading zeros would be lost in a numeric cast.
    """
    return _describe_columns(_parse_csv_uploads(files))


def read_typed_cells(
    files: DataFrame, keep_text: Collection[str] = MASK_COLUMNS
) -> ReadResult:
    """Read every cell of every CSV file, cast to the type inferred for its column in that file.

    Columns in ``keep_text`` remain strings; a trailing ``*`` matches by prefix. Strings are left unchanged, and
    casting never introduces nulls. Unreadable files are listed in ``problems``.
    """
    blocks_df = _parse_typed_blocks(files, keep_text)
    records_df = blocks_df.select("file_path", "columns", F.inline("records"))
    cells_df = records_df.select("file_path", "row_no", "cells", F.inline("columns"))
    cell = get_cell(F.col("column_no") - 1)
    data_type = F.col("inferred_type")
    typed_df = cells_df.select(
        "file_path",
        (F.col("row_no") - 1).cast("bigint").alias("record_no"),
        "column_no",
        "column_name",
        data_type,
        *(
            F.when(data_type == name, _cast_cell(cell, name)).alias(f"{name}_value")
            for name in ("bigint", "double", "string")
        ),
    )
    return ReadResult(
        typed_df,
        {
            "problems": blocks_df.filter("problem IS NOT NULL").select(
                "file_path", "problem"
            )
        },
    )


def read_typed_file(
    files: DataFrame, file_path: str, keep_text: Collection[str] = MASK_COLUMNS
) -> DataFrame:
    """Read one CSV file into a DataFrame with the file's columns, typed as in ``read_typed_cells``.

    Raises ``ValueError`` with the reason if the file is missing or unreadable.
    """
    blocks_df = _parse_typed_blocks(
        filter_equals(files, "file_path", file_path), keep_text
    )
    problem, columns = blocks_df.select("problem", "columns").first() or (
        "no such CSV file",
        None,
    )
    if problem:
        raise ValueError(f"{file_path}: {problem}")
    typed_columns = [
        _cast_cell(get_cell(F.lit(column_no - 1)), data_type).alias(name)
        for column_no, name, data_type in columns
    ]
    return blocks_df.select(F.inline("records")).select(*typed_columns)


def _cast_cell(cell: Column, data_type: str) -> Column:
    return cell if data_type == "string" else trim(cell).cast(data_type)


def _parse_csv_uploads(files: DataFrame) -> DataFrame:
    encoding = F.when(F.col("feed") == "product_map", PRODUCT_ENCODING).otherwise(
        "utf-8-sig"
    )
    return read_csv_blocks(files.filter("feed != 'workbook'"), encoding)


def _parse_typed_blocks(files: DataFrame, keep_text: Collection[str]) -> DataFrame:
    """Parse the files once and attach each file's schema to its blocks as ``columns``, to avoid shuffling cells."""
    blocks_df = materialize(_parse_csv_uploads(files))
    name = F.col("column_name")
    matches = [
        name.startswith(pattern[:-1]) if pattern.endswith("*") else name == pattern
        for pattern in keep_text
    ]
    data_type = F.when(reduce(or_, matches, F.lit(False)), "string").otherwise(
        F.col("inferred_type")
    )
    columns = F.sort_array(
        F.collect_list(F.struct("column_no", name, data_type.alias("inferred_type")))
    )
    file_schemas_df = (
        _describe_columns(blocks_df).groupBy("file_path").agg(columns.alias("columns"))
    )
    return join_on(blocks_df, file_schemas_df, ["file_path"], "left")


def _describe_columns(blocks_df: DataFrame) -> DataFrame:
    cells_df = (
        blocks_df.select("file_path", "header", F.inline_outer("records"))
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .withColumn("cell", trim(get_cell(F.col("place"))))
    )
    column_stats_df = cells_df.groupBy(
        "file_path", (F.col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        infer_narrowest_type("cell").alias("inferred_type"),
        F.count("row_no").alias("record_count"),
        F.count("cell").alias("filled_count"),
        F.count_if(F.col("cell").rlike(r"\A0[0-9]")).alias("zero_led"),
    )
    return column_stats_df.withColumn(
        "loses_zeros", F.expr("inferred_type != 'string' AND zero_led > 0")
    ).drop("zero_led")
