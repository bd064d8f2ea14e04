"""Tests for CSV I/O, versioned tables, period publishing and the shared directory."""

import random
import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    read_csv_files,
    csv_rows,
    file_states,
    read_parquet_files,
)
from tidemill.operators.aggregates import sum_all_by
from tidemill.runtime import (
    run_concurrently,
    get_shared_dir,
    create_literal_df,
    new_work_dir,
)
from tidemill.sources.csv_files import (
    read_csv,
    read_csv_strings,
    read_written_csv,
    round_trip_csv,
    write_csv,
)
from tidemill.sources.parquet_files import write_table
from tidemill.sources.publishing import Publisher, write_periods
from tidemill.sources.tables import repartition_if_needed
from tidemill.sources.versioned import MergeOnReadTable, VersionedTable

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def inject_write_failure(df):
    """Return a DataFrame that raises at execution time, so a write fails after it has started."""
    return df.repartition(2).withColumn(
        df.columns[-1], F.raise_error("made-up failure").cast(df.dtypes[-1][1])
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, output):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        '"',
        '""',
        '\\"',
        "a,b\\",
        "#x",
        "﻿x",
        "\x00",
        "NA",
        "007",
        "text",
    ]
    df = frame(
        "text string, n int, last string",
        *((text, 1, text) for text in texts),
        (None, None, None),
    )
    write_csv(df, output)
    assert row_multiset(read_written_csv(spark, output, df.schema)) == row_multiset(df)


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_does_not_overwrite_unrelated_files(frame, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(frame("a int", (1,)), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_written_csv_fails_on_schema_mismatch(spark, frame, output):
    write_csv(frame("a int, b int", (1, 2)), output)
    with pytest.raises(SPARK_ERRORS):
        read_written_csv(spark, output, "b int, a int").collect()


def test_schema_inference_ignores_null_tokens_and_respects_overrides(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes(
        "year,share,name,mask\r\n2024,1,Crème,001\r\nNA,.5, 7,n/a\r\n".encode("latin-1")
    )
    typed_df = read_csv(spark, str(path), {"mask": "string"}, encoding="latin-1")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert row_multiset(typed_df) == row_multiset(
        [(2024, 1.0, "Crème", "001"), (None, 0.5, " 7", None)]
    )


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv_strings(spark, str(tmp_path)).collect()


def test_staging_casts_only_requested_columns_and_overwrites_previous_files(
    frame, output
):
    round_trip_csv(frame("year string, mask string", ("1999", "1")), output)
    staged_df = round_trip_csv(
        frame("year string, mask string", ("2024", "00000000000000000001")),
        output,
        ["year"],
    )
    assert row_multiset(staged_df) == row_multiset([(2024, "00000000000000000001")])


def test_versioned_table_replaces_only_specified_partitions(spark, frame, output):
    schema = "part string, n int"
    table = VersionedTable(spark, output, schema, partition_by="part")
    assert table.is_new() and table.read().isEmpty()
    table.append(frame(schema, ("a", 1), ("b/ %20é", 2), ("c", 3)), notes={"seen": 1})
    snapshot_df = table.read()
    files_before = file_states(output)

    table.replace(
        frame(schema, ("a", 4)), partitions=["a", "b/ %20é"], notes={"also": 2}
    )
    assert row_multiset(table.read()) == row_multiset([("a", 4), ("c", 3)])
    assert table.version().notes == {"seen": 1, "also": 2}
    assert snapshot_df.count() == 3
    assert files_before.items() <= file_states(output).items()


def test_open_table_sees_commits_from_another_writer(spark, frame, output):
    reader = VersionedTable(spark, output, "n int")
    writer = VersionedTable(spark, output, "n int")
    for value in range(2):
        writer.append(frame("n int", (value,)))
    assert row_multiset(reader.read()) == row_multiset([(0,), (1,)])


def test_failed_write_leaves_versioned_table_unchanged(spark, frame, output):
    table = VersionedTable(spark, output, "n int")
    table.append(frame("n int", (1,)))
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_write_failure(table.read()), notes={"done": True})
    assert (row_multiset(table.read()), table.version().notes) == (
        row_multiset([(1,)]),
        {},
    )
    table.replace(table.read().selectExpr("n + 1 AS n"))
    unused_dirs = table.unused_folders()
    for path in unused_dirs:
        shutil.rmtree(path)
    assert len(unused_dirs) == 2 and row_multiset(table.read()) == row_multiset([(2,)])


def test_empty_period_is_overwritten_with_header_only_file(frame, output):
    write_periods(frame("q string, n int", ("a", 1), ("b", 2), ("c", 3)), output, "q")
    write_periods(frame("q string, n int", ("a", 4)), output, "q", periods=["a", "b"])
    assert csv_rows(f"{output}/period=a") == [{"q": "a", "n": "4"}]
    assert read_csv_files(f"{output}/period=b") == [[["q", "n"]]]
    assert csv_rows(f"{output}/period=c") == [{"q": "c", "n": "3"}]


def test_period_is_published_atomically_and_only_once(spark, frame, output):
    publisher = Publisher(spark, f"{output}/load", f"{output}/review")
    df = frame("q string, n int", ("a", 1))
    with pytest.raises(SPARK_ERRORS):
        publisher.publish(inject_write_failure(df), "q", ["a"])
    assert publisher.published_periods() == []

    publisher.publish(df, "q", ["a"])
    files_before = file_states(output)
    with pytest.raises(FileExistsError):
        publisher.publish(df, "q", ["a"])
    assert file_states(output) == files_before
    assert (
        csv_rows(f"{output}/load/period=a")
        == csv_rows(f"{output}/review/period=a")
        == [{"q": "a", "n": "1"}]
    )


def test_work_dirs_are_unique_and_under_shared_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first_dir = Path(new_work_dir(session, "job"))
    second_dir = Path(new_work_dir(session, "job"))
    assert first_dir != second_dir and first_dir.is_relative_to(tmp_path)


def test_shared_dir_must_be_configured_outside_local_mode():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        session.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    shared_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_concurrent_write_from_stale_version_fails(spark, frame, output, monkeypatch):
    stale_writer = VersionedTable(spark, output, "n int")
    first_writer = VersionedTable(spark, output, "n int")
    monkeypatch.setattr(
        stale_writer, "version", Mock(return_value=stale_writer.version())
    )
    first_writer.append(frame("n int", (1,)))
    with pytest.raises(FileExistsError):
        stale_writer.append(frame("n int", (2,)))
    assert row_multiset(first_writer.read()) == row_multiset([(1,)])


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_upserts_have_low_write_amplification(spark, output):
    table = MergeOnReadTable(
        spark, output, "key bigint, n bigint", lambda df: sum_all_by(df, ["key"])
    )
    rng, expected = random.Random(8), Counter()
    for batch_id in range(30):
        keys = rng.sample(range(10_000), 500)
        expected.update(keys)
        table.upsert(
            create_literal_df(spark, [(key, 1) for key in keys], table.schema),
            notes={"batch": batch_id},
        )
    assert dict(table.read().collect()) == expected
    assert (
        table.version().notes == {"batch": 29} and len(table.version().folders[""]) <= 8
    )
    # A full table rewrite on every upsert would write ten times as many rows as changed.
    assert sum(map(len, read_parquet_files(output, "key"))) < 3 * 30 * 500


def test_only_tables_with_too_few_files_are_repartitioned(spark, tmp_path, monkeypatch):
    few_files_path, many_files_path = (
        str(tmp_path / name) for name in ("100% few", "many")
    )
    spark.range(0, 800, 1, 1).selectExpr("0 AS same").write.parquet(few_files_path)
    spark.range(0, 800, 1, 4).write.parquet(many_files_path)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    partition_counts_df = (
        repartition_if_needed(spark.read.parquet(few_files_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert [row_count for _, row_count in partition_counts_df.collect()] == [100] * 8
    for df in (spark.read.parquet(many_files_path), spark.range(5)):
        assert repartition_if_needed(df) is df
