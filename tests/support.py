"""Test helpers for comparing tables and reading job output without Spark."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


class DataFolder:
    """A folder of Parquet input tables registered as DuckDB views."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def replace_table(self, name, df):
        self._database.from_arrow(df.toArrow()).create_view(name)

    def sql(self, statement):
        return pa.table(self._database.sql(statement))

    def rows(self, statement):
        return self._database.sql(statement).fetchall()


def assert_tables_equal(actual, expected):
    """Assert two Arrow tables have the same column names, types and rows, ignoring row order and float rounding."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sorted_rows(table):
    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([value for value in row if not isinstance(value, float)]),
            floats,
            repr(row),
        )

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def row_multiset(rows):
    """Return a Counter of row tuples from a DataFrame or iterable, for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_csv_files(folder):
    """Read each CSV file in a folder, sorted by filename, as a list of rows with the header first."""
    files = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files


def csv_rows(folder):
    """Return the rows of all CSV files in a folder as dicts keyed by header, in file order."""
    files = read_csv_files(folder)
    assert files, f"no CSV file in {folder}"
    return [
        dict(zip(header, row, strict=True)) for header, *rows in files for row in rows
    ]


def read_parquet_files(folder, *columns):
    """Read the given columns of each Parquet file under a folder, sorted by filename, as a list of tuples."""
    paths = sorted(Path(folder).rglob("*.parquet"), key=lambda path: path.name)
    return [
        list(zip(*pq.ParquetFile(path).read(columns).to_pydict().values(), strict=True))
        for path in paths
    ]


def file_states(folder):
    """Map each file under a folder to its size and modification time, to check that no file changed."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
