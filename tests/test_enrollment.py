"""What the enrollment loads store, and that repeating or stopping one does no harm."""

from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import (
    assert_tables_equal,
    row_multiset,
    csv_rows,
    file_states,
    read_parquet_files,
)
from tidemill.cli import main
from tidemill.operators.constraints import ConstraintViolation
from tidemill.plans.enrollment import accounts, duckdb_sql, merges, queries
from tidemill.plans.enrollment.facts import FactStore
from tidemill.plans.enrollment.tables import CLIENTS, USERS
from tidemill.sources.storage import Storage
from tidemill.sources.tables import SCHEMAS, load_table
from tidemill.sources.versioned import VersionedTable

IDEMPOTENT_LOADS = {
    queries.load_enrollment_dimensions: duckdb_sql.DIMENSION_MEMBERS,
    queries.extend_county_dimension: duckdb_sql.COUNTIES_BY_LOAD,
    queries.upsert_users: duckdb_sql.CURRENT_USERS,
    queries.upsert_terminated_plans: duckdb_sql.PLAN_STATUSES,
    queries.merge_enrollment_restatements: duckdb_sql.CURRENT_ENROLLMENT,
}


def assert_in_key_order(folder, *keys):
    stored = [
        [(value is not None, value) for value in row]
        for file in read_parquet_files(folder, *keys)
        for row in file
    ]
    assert stored and stored == sorted(stored)


@pytest.mark.parametrize("query", IDEMPOTENT_LOADS, ids=lambda query: query.__name__)
def test_a_load_may_be_stopped_and_repeated(spark, awkward, output, monkeypatch, query):
    create_text, commits = Storage.create_text, []

    def stop_at_second_commit(storage, path, text):
        commits.append(path)
        if commits[1:2] == [path] and commits.count(path) == 1:
            raise InterruptedError
        create_text(storage, path, text)

    monkeypatch.setattr(Storage, "create_text", stop_at_second_commit)
    with pytest.raises(InterruptedError):
        query(spark, awkward.folder, output)
    for _ in range(2):
        assert_tables_equal(
            query(spark, awkward.folder, output).toArrow(),
            awkward.sql(IDEMPOTENT_LOADS[query]),
        )


def test_a_fact_load_is_whole_and_counts_once_per_name(spark, awkward, output):
    loaded = [
        queries.load_enrollment_fact(spark, awkward.folder, output, name).count()
        for name in ("a", "a", "b")
    ]
    assert loaded == [loaded[0], loaded[0], 2 * loaded[0]]
    quarantined = FactStore(spark, output).quarantined().filter("load = 'a'").collect()
    assert [(loaded[0] + len(quarantined),)] == awkward.rows(
        "SELECT count(*) FROM enrollment_feed"
    )
    for row in quarantined:
        assert row.misfits and all(
            row[cell.column_name] == cell.bad_value for cell in row.misfits
        )


@pytest.mark.usefixtures("many_partitions")
def test_dimensions_are_stored_in_id_order_and_rejects_reported(spark, awkward, output):
    members = queries.load_enrollment_dimensions(spark, awkward.folder, output)
    assert_tables_equal(members.toArrow(), awkward.sql(duckdb_sql.DIMENSION_MEMBERS))
    assert_in_key_order(f"{output}/county", "member_id")
    rejected = csv_rows(f"{output}/rejected_members/load=1")
    assert rejected and all(
        len(row["member_name"]) > 50 or len(row["member_code"]) > 10 for row in rejected
    )


@pytest.mark.usefixtures("many_partitions")
def test_accounts_end_with_exactly_the_loaded_rows(spark, awkward, output):
    outcomes = queries.load_users(spark, awkward.folder, output)
    stored = VersionedTable(spark, f"{output}/{USERS.name}", USERS.schema).read()
    assert row_multiset(stored) == row_multiset(
        outcomes.filter("outcome = 'loaded'").drop("outcome")
    )
    assert row_multiset(
        spark.read.parquet(f"{output}/quarantine/{USERS.name}")
    ) == row_multiset(outcomes.filter("outcome != 'loaded'"))
    assert_in_key_order(f"{output}/{USERS.name}", "user_id")
    assert_in_key_order(f"{output}/{CLIENTS.name}", "client_id")
    assert (
        queries.load_users(spark, awkward.folder, output)
        .filter("outcome = 'loaded'")
        .isEmpty()
    )


def test_a_strict_load_writes_all_or_nothing(spark, frame, output):
    clients, users = (
        VersionedTable(spark, f"{output}/{spec.name}", spec.schema)
        for spec in (CLIENTS, USERS)
    )
    with pytest.raises(ConstraintViolation, match="1 null_key"):
        accounts.load_clients(
            frame(CLIENTS.schema, (1, "a", True), (None, "b", None)),
            clients,
            output,
            strict=True,
        )
    assert not Path(output).exists()

    accounts.load_clients(
        frame(CLIENTS.schema, (1, "a", True)),
        clients,
        f"{output}/quarantine",
        strict=True,
    )
    files = file_states(output)
    with pytest.raises(ConstraintViolation, match="1 unknown_client"):
        accounts.load_users(
            frame(USERS.schema, (*"abcd", 1), (*"efgh", 2)),
            users,
            clients,
            output,
            strict=True,
        )
    assert file_states(output) == files


def test_a_strict_load_of_bad_users_leaves_no_clients_behind(
    spark, frame, data_dir, output
):
    folder = data_dir(
        client_orgs=frame(SCHEMAS["client_orgs"], (1, "a", True)),
        user_details=frame(
            SCHEMAS["user_details"], (*"abcd", 1, None), (*"efgh", 2, None)
        ),
    )
    with pytest.raises(ConstraintViolation, match="1 unknown_client"):
        queries.load_users(spark, folder, output, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("query", "loads"),
    [
        (queries.load_enrollment_fact, 1),
        (queries.deploy_declared_tables, 1),
        (queries.merge_enrollment_restatements, 2),
    ],
)
def test_a_load_reads_the_whole_feed_once(spark, typical, scans_of, query, loads):
    query(spark, typical.folder)
    assert (
        sum("stability_index" in scan for scan in scans_of("enrollment_feed")) == loads
    )


def test_one_changed_user_is_one_written_row(spark, typical, output):
    feed, clients = (
        load_table(spark, typical.folder, name)
        for name in ("user_details", "client_orgs")
    )
    table = merges.open_current_users_table(spark, f"{output}/users")
    merges.merge_users(feed, clients, table, f"{output}/rejects")
    users = table.read().count()
    merges.merge_users(
        table.read().limit(1).select(*feed.columns), clients, table, f"{output}/rejects"
    )
    assert (
        table.read().count(),
        sum(map(len, read_parquet_files(table.path, "user_id"))),
    ) == (users, users + 1)


def test_a_restatement_leaves_other_months_untouched(spark, typical, output):
    feed = load_table(spark, typical.folder, "enrollment_feed")
    table = merges.open_current_enrollment_table(spark, output)
    merges.merge_restatements(feed, table, f"{output}/rejects")
    assert row_multiset(spark.read.parquet(f"{output}/rejects")) == row_multiset(
        feed
    ) - row_multiset(feed.dropna(subset=merges.ENROLLMENT_KEY))
    before = table.version().folders
    merges.merge_restatements(
        feed.filter("plan_year = '2024' AND report_month = 'Mar'"),
        table,
        f"{output}/rejects",
    )
    assert [
        month
        for month, folders in table.version().folders.items()
        if folders != before[month]
    ] == ["202403"]


def test_a_late_row_for_an_old_month_does_not_revive_a_plan(spark, frame, output):
    def merge(*rows):
        feed = frame(
            "key_cp_id string, plan_year string, report_month string, is_terminated string, day int",
            *rows,
        )
        return merges.merge_terminated_plans(
            feed.selectExpr(
                "*", "make_timestamp_ntz(2024, 3, day, 0, 0, 0) AS loaded_at"
            ),
            table,
            f"{output}/rejects",
        )

    table = merges.open_terminated_plans_table(spark, output)
    assert merge(("H1", "2024", "Feb", "1", 1)) == 0
    assert (
        merge(
            ("H1", "2023", "Dec", "0", 9),
            ("H1", "2024", "Mar", None, 9),
            (None, "2024", "Mar", "0", 9),
        )
        == 2
    )
    assert row_multiset(table.read().select("bid_id", "is_terminated")) == row_multiset(
        [("H1", 1)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_clustered_files_hold_separate_key_ranges(spark, any_data, output):
    plans = queries.write_clustered_enrollment(spark, any_data.folder, output).collect()
    assert row_multiset(row[:3] for row in plans) == row_multiset(
        any_data.rows(duckdb_sql.PLAN_SIZES)
    )

    files = read_parquet_files(output, "key_cp_id", "fips_state_county_code")
    keys = [
        [(value is not None, value) for value in row] for file in files for row in file
    ]
    assert all(earlier <= later for earlier, later in pairwise(keys))
    assert all(
        row.file_count
        == sum(any(key == row.key_cp_id for key, _ in file) for file in files)
        for row in plans
    )


def test_missing_required_values_are_written_as_evidence(spark, awkward, output):
    for row in queries.required_value_violations(
        spark, awkward.folder, output
    ).collect():
        evidence = spark.read.parquet(f"{output}/evidence/{row.table_name}")
        assert row_multiset(evidence.select(row.column_name)) == row_multiset(
            [(None,)] * row.violations
        )


def test_deployed_tables_have_their_declarations_and_are_not_created_twice(
    spark, awkward, output
):
    command = [
        "run",
        "deploy_declared_tables",
        awkward.folder,
        "--namespace=deployed",
        f"--output={output}",
    ]
    assert main(command) == 0
    users = [
        tuple(row[:2]) for row in spark.sql("DESCRIBE deployed.UserDetails").collect()
    ]
    assert (users[0], users[-1]) == (("UserId", "varchar(100)"), ("ClientID", "bigint"))
    assert ("QMB only", "double") in spark.table(
        "deployed.TrendsCwWithPredictions"
    ).dtypes
    assert_in_key_order(f"{output}/tables/userdetails", "UserId")
    assert_in_key_order(f"{output}/tables/enrollmenttrendsterminatedplans", "BidId")

    files = file_states(output)
    with pytest.raises(FileExistsError, match="UserDetails"):
        main(command)
    assert file_states(output) == files
