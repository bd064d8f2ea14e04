"""Read many small tabular files, each with its own header.

Spark's CSV reader applies one schema to all files. Here each file is a row of ``file_path`` and ``file_bytes``, which
a task splits into *blocks*: the header and a bounded number of records, all as strings. Spark then handles column
resolution, casting and cleaning. Every sheet produces a block 0, as does every unreadable file.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemill.functions.text import MISSING_TOKENS, null_if_missing, trim
from tidemill.runtime import create_literal_df
from tidemill.sources.storage import Storage, open_file_system

# Sheet name, header, and (row number, cells) records.
type Sheet = tuple[
    str | None, Sequence[str], Iterable[tuple[int, Sequence[str | None]]]
]

_RECORDS_PER_BLOCK, _BLOCKS_IN_MEMORY = 2000, 16
_BYTES_PER_TASK = 64 << 20
_MAX_FIELD_SIZE = 2**31 - 1
_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet": pa.string(),
        "block_no": pa.int32(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "records": pa.list_(
            pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())})
        ),
    }
)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file at or under ``path`` as bytes. ``feed`` is the file's top-level subdirectory, or empty.

    Spark's built-in readers skip empty files and names starting with ``.`` or ``_``, so the driver lists the files
    and executors read them. Only the checksum sidecars that Hadoop writes for local files are excluded.
    """
    uri = Storage(spark).absolute(path)
    fs, root = open_file_system(uri)
    root_info = fs.get_file_info(root)
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(FileSelector(root, recursive=True))
    )
    checksum_paths = {
        f"{posixpath.dirname(file.path)}/.{file.base_name}.crc" for file in entries
    }
    files = [
        file for file in entries if file.is_file and file.path not in checksum_paths
    ]

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with fs.open_input_file(root + name) as stream:
                yield pa.record_batch({"name": [name], "file_bytes": [stream.read()]})

    num_tasks = max(
        sum(file.size for file in files) // _BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    names_df = create_literal_df(
        spark, [(file.path.removeprefix(root),) for file in files], "name string"
    )
    files_df = names_df.repartition(max(1, min(num_tasks, len(files)))).mapInArrow(
        read_contents, "name string, file_bytes binary"
    )
    file_path = F.concat(F.lit(path.rstrip("/")), "name")
    feed = F.regexp_extract("name", "^/([^/]+)/", 1)
    return files_df.select(
        file_path.alias("file_path"), feed.alias("feed"), "file_bytes"
    )


def read_blocks(
    files_df: DataFrame,
    read_sheets: Callable[..., Iterable[Sheet]],
    *reader_args: Column,
) -> DataFrame:
    """Split files into blocks with ``read_sheets(file_bytes, *reader_args)``.

    If parsing raises ``ValueError``, the file yields no records, only a block with the error in ``problem``. A file
    with too many blocks to buffer is therefore parsed twice: once to validate it and once to stream its blocks.
    """

    def parse_file(path: str, inputs: Sequence[object]) -> Iterator[pa.RecordBatch]:
        return (
            block
            for sheet in read_sheets(*inputs)
            for block in _iter_sheet_blocks(path, sheet)
        )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *inputs in zip(*batch.to_pydict().values(), strict=True):
                try:
                    block_iter = parse_file(path, inputs)
                    buffered_blocks = list(islice(block_iter, _BLOCKS_IN_MEMORY))
                    blocks = (
                        parse_file(path, inputs)
                        if sum(1 for _ in block_iter)
                        else buffered_blocks
                    )
                except (ValueError, OverflowError) as error:
                    blocks = [
                        _build_block(
                            file_path=path, block_no=0, problem=f"unreadable: {error}"
                        )
                    ]
                yield from blocks

    blocks_df = files_df.select("file_path", "file_bytes", *reader_args).mapInArrow(
        split_files, from_arrow_schema(_BLOCK_SCHEMA)
    )
    # Each file is parsed by a single task, so repartition to process a large file's blocks in parallel.
    return blocks_df.repartition("file_path", "block_no")


def _iter_sheet_blocks(path: str, sheet: Sheet) -> Iterator[pa.RecordBatch]:
    name, header, records = sheet
    chunks = batched(records, _RECORDS_PER_BLOCK)
    for block_no, chunk in enumerate(chain([next(chunks, ())], chunks)):
        yield _build_block(
            file_path=path, sheet=name, block_no=block_no, header=header, records=chunk
        )


def _build_block(**fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], _BLOCK_SCHEMA)


def read_csv_blocks(
    files_df: DataFrame, encoding: Column | str = "utf-8-sig"
) -> DataFrame:
    """Split CSV files into blocks with trimmed headers, skipping empty lines.

    ``encoding`` is a Python codec name or a column of codec names. The default ignores a byte-order mark.
    """
    blocks_df = read_blocks(files_df, _read_csv, F.lit(encoding).alias("encoding"))
    return blocks_df.withColumn("header", F.transform("header", trim))


def _read_csv(content: bytes, encoding: str) -> Iterator[Sheet]:
    rows = _iter_csv_rows(content, encoding)
    if (header := next(rows, None)) is None:
        raise ValueError("the file is empty")
    yield None, header, enumerate(rows, start=2)


def _iter_csv_rows(content: bytes, encoding: str) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    try:
        yield from filter(
            None,
            csv.reader(
                io.TextIOWrapper(io.BytesIO(content), encoding, newline=""), strict=True
            ),
        )
    except csv.Error as error:
        raise ValueError(str(error)) from error


def get_header_index(header_name: Column | str) -> Column:
    """Return the zero-based index of ``header_name`` in a block's header, or -1 if it is missing."""
    return (F.array_position("header", F.lit(header_name)) - 1).cast("int")


def get_cell(index: Column, na_values: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return a record's cell at ``index``, or null if the index is out of range or the value is in ``na_values``."""
    return null_if_missing(F.get("cells", index), na_values)


def explode_records(
    blocks_df: DataFrame,
    column_headers: Mapping[str, Column | str],
    na_values: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Return one row per record, with its block's columns, ``row_no``, ``cells`` and one column per mapped header."""
    indexed_df = blocks_df.withColumns(
        {name: get_header_index(header) for name, header in column_headers.items()}
    )
    records_df = indexed_df.select("*", F.inline("records")).drop("records")
    return records_df.withColumns(
        {name: get_cell(F.col(name), na_values) for name in column_headers}
    )
