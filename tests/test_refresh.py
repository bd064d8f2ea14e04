"""Tests for the media refresh: data quality check failures, input sources and output files."""

import json
import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_tables_equal,
    row_multiset,
    read_csv_files,
    csv_rows,
    file_states,
)
from tidemill.cli import main
from tidemill.plans.media import duckdb_sql, queries, warehouse, weekly
from tidemill.plans.media.extract import build_extract, filter_quarter_rows
from tidemill.plans.media.quarters import HISTORY, fiscal_quarter
from tidemill.plans.media.refresh import MediaRefresh, MediaSources
from tidemill.sources.csv_files import write_csv
from tidemill.sources.tables import SCHEMAS, load_table

REQUEST = {
    "start_date": "2021-06-14",
    "end_date": "2021-09-12",
    "refresh_qtr": "FY22Q1",
}
PRODUCTS = [(" P1", "Brand")]


@pytest.fixture
def sources(frame):
    """Return a factory for inputs with one valid delivery row plus a modified copy per dict of overrides."""

    def build_sources(*overrides, products=PRODUCTS, events=("E1",)):
        schema = StructType.fromDDL(SCHEMAS["ad_delivery"])
        valid_row = dict.fromkeys(schema.names, "x") | {
            "campaign_id": 1,
            "brand": "x_OMD",
            "bda_start_week": date(2021, 6, 14),
            "bda_end_week": date(2021, 6, 20),
            "product_code": "P1",
            "impressions": 10,
            "loaded_at": datetime(2021, 6, 21),
        }
        return MediaSources(
            frame(
                schema,
                *((valid_row | override).values() for override in ({}, *overrides)),
            ),
            frame("billing_code string, new_bda_brand_names string", *products),
            frame(
                SCHEMAS["campaign_hierarchy"],
                *((1, event, *"abcdefgh") for event in events),
            ),
        )

    return build_sources


@pytest.mark.parametrize(
    ("changes", "products", "status", "stopped_at", "evidence_rows"),
    [
        ([], [*PRODUCTS, ("P1", "Brand")], "failed", 3, {"duplicate_product_codes": 2}),
        (
            [{"product_code": None}],
            PRODUCTS,
            "pending",
            4,
            {"missing_product_codes": 1, "unmapped_product_codes": 0},
        ),
        ([{"buy": "other"}], PRODUCTS, "pending", 5, {"campaigns_with_many_buys": 2}),
        ([{"campaign_id": 2}], PRODUCTS, "pending", 6, {"buys_with_many_campaigns": 2}),
        (
            [{"buy": "x "}, {"campaign_id": 2}],
            PRODUCTS,
            "pending",
            5,
            {"buys_with_many_campaigns": 2},
        ),
        (
            [{"product_code": "p1"}],
            PRODUCTS,
            "failed",
            9,
            {"unmapped_product_codes": 1, "missing_brand_names": 1},
        ),
        ([], [("P1", None)], "failed", 9, {"missing_brand_names": 1}),
    ],
)
def test_failed_check_stops_refresh_and_writes_evidence(
    spark, sources, output, changes, products, status, stopped_at, evidence_rows
):
    outcome = MediaRefresh(spark, sources(*changes, products=products), output).run(
        **REQUEST
    )
    assert (outcome.status, outcome.stopped_at, outcome.rows) == (
        status,
        stopped_at,
        None,
    )
    for check, count in evidence_rows.items():
        assert len(csv_rows(f"{output}/evidence/{check}/period=FY22Q1")) == count
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "check_results",
        "evidence",
    ]


def test_successful_rerun_clears_stale_reports(spark, sources, output):
    report_dirs = [
        f"{output}/{name}/period=FY22Q1"
        for name in ("evidence/campaigns_with_many_buys", "exceptions")
    ]
    MediaRefresh(spark, sources(events=[]), output, dry_run=True).run(**REQUEST)
    MediaRefresh(spark, sources({"buy": "other"}), output).run(**REQUEST)
    assert all(map(csv_rows, report_dirs))
    assert MediaRefresh(spark, sources(), output).run(**REQUEST).status == "success"
    assert not any(map(csv_rows, report_dirs))
    assert [len(header) for (header,) in read_csv_files(report_dirs[1])] == [10]


def test_standalone_check_clears_evidence_for_fixed_quarter(
    spark, sources, data_dir, output
):
    evidence_dir = f"{output}/evidence/missing_product_codes/period=FY22Q1"
    queries.check_missing_product_codes(
        spark, data_dir(ad_delivery=sources({"product_code": None}).delivery), output
    )
    assert len(csv_rows(evidence_dir)) == 1
    queries.check_missing_product_codes(
        spark, data_dir(ad_delivery=sources().delivery), output
    )
    assert csv_rows(evidence_dir) == []


def test_delivery_arriving_after_validation_is_not_published(
    spark, sources, output, monkeypatch
):
    late_df = filter_quarter_rows(
        sources({"product_code": None, "impressions": 0}).delivery
    )
    weekly_rows = weekly.weekly_rows
    monkeypatch.setattr(
        weekly, "weekly_rows", lambda _, *args: weekly_rows(late_df, *args)
    )
    outcome = MediaRefresh(spark, sources(), output).run(**REQUEST)
    assert (outcome.status, outcome.message) == (
        "pending",
        "the delivery changed after it was checked",
    )
    assert not Path(output, "load").exists()


def test_backfill_limits_wide_scans_to_required_quarters(
    spark, sources, data_dir, output, scans_of
):
    weeks = [
        {"bda_start_week": quarter.first_day, "bda_end_week": quarter.first_day}
        for quarter in HISTORY[1:4]
    ]
    inputs = sources(
        weeks[0] | {"product_code": "P9"},
        weeks[1],
        weeks[1] | {"buy": "other"},
        weeks[2],
    )
    inputs = replace(
        inputs, delivery=f"{data_dir(ad_delivery=inputs.delivery)}/ad_delivery.parquet"
    )
    assert [
        outcome.stopped_at
        for outcome in MediaRefresh(spark, inputs, output).backfill(HISTORY[:4])
    ] == [None, 9, 5, None]
    scan_dates = [
        re.findall(r"20\d\d-\d\d-\d\d", scan)
        for scan in scans_of("ad_delivery")
        if "campaign_name" in scan
    ]
    assert sorted(scan_dates) == [
        ["2021-06-14", "2021-09-12", "2022-03-14", "2022-06-12"],
        ["2021-09-13", "2021-12-12"],
    ]


def test_extra_hierarchy_columns_are_published_and_malformed_ids_reported(
    spark, sources, tmp_path, output
):
    header = "campaign_id,Event_Key,Event_Name,Hispanic,Campaign,Chapter,Brand_chapter,MT_brand, Region ,buy,dma"
    lines = [
        "1,E,a,b,c,d,e,f, north,old,",
        "1,E,a,b,c,d,e,f,north,new,",
        "1,E,a,b,c,d,e,f,south,,y",
    ]
    (tmp_path / "hierarchy.csv").write_text(
        "\n".join([header, *lines, '"1,002",E,,,,,,,,,'])
    )
    inputs = replace(sources(), hierarchy=str(tmp_path / "hierarchy.csv"))
    outcome = MediaRefresh(spark, inputs, output, further_columns=True).run(**REQUEST)

    assert outcome.rows.columns[-4:] == ["Region", "dma_y", "tactic", "refresh_qtr"]
    load_rows, review_rows = (
        csv_rows(f"{output}/{subdir}/period=FY22Q1") for subdir in ("load", "review")
    )
    published = sorted((row["Region"], row["dma_x"], row["dma_y"]) for row in load_rows)
    assert published == [("north", "X", ""), ("south", "X", "y")]
    assert load_rows == review_rows and (
        outcome.doubled_impressions,
        outcome.null_counts["dma_y"],
    ) == (10, 1)
    assert [
        row["campaign_id"] for row in csv_rows(f"{output}/unreadable_hierarchy_rows")
    ] == ["1,002"]


def test_null_key_losses_exclude_rows_without_brand_name(
    spark, sources, frame, data_dir
):
    overrides = [
        {"dma": None},
        {"dma": None, "client_code": None},
        {"dma": None, "product_code": "P9"},
    ]
    input_dir = data_dir(
        ad_delivery=sources(*overrides, {"product_code": None}).delivery,
        product_map=frame(SCHEMAS["product_map"], ("P1", "Brand", "FY22Q1")),
    )
    losses_df = queries.null_key_losses(spark, input_dir).drop("refresh_qtr")
    assert row_multiset(losses_df) == row_multiset(
        [("dma", 2, 20, 10), ("client_code", 1, 10, 0)]
    )
    assert (
        queries.refresh_reconciliation(spark, input_dir)
        .where("fate = 'null_key'")
        .first()
        .impressions
        == 20
    )


def test_published_null_counts_include_nulls_from_hierarchy_join(
    spark, sources, frame, data_dir
):
    unmatched_campaign = {"campaign_id": 2, "buy": "y", "impressions": 3}
    input_dir = data_dir(
        ad_delivery=sources({"dma": "y"}, unmatched_campaign).delivery,
        product_map=frame(SCHEMAS["product_map"], ("P1", "Brand", "FY22Q1")),
        campaign_hierarchy=frame(
            SCHEMAS["campaign_hierarchy"], (1, "E", " ", "b", "c", None, *"efgh")
        ),
    )
    counts = {
        row.column_name: (row[0], *row[2:])
        for row in queries.published_null_counts(spark, input_dir).collect()
    }
    assert len(counts) == 26 and counts["dma"] == ("FY22Q1", 3, 0, 0, 0)
    assert (counts["event_name"], counts["chapter"]) == (
        ("FY22Q1", 3, 1, 3, 1),
        ("FY22Q1", 3, 3, 23, 2),
    )


def test_dry_run_reports_on_published_quarter_without_modifying_it(
    spark, sources, output
):
    MediaRefresh(spark, sources(), output).run(**REQUEST)
    files_before = file_states(f"{output}/load") | file_states(f"{output}/review")
    assert (
        MediaRefresh(spark, sources(events=[]), output, dry_run=True)
        .run(**REQUEST)
        .exception_rows
        == 1
    )
    assert (
        file_states(f"{output}/load") | file_states(f"{output}/review") == files_before
    )


def test_product_map_changes_after_validation_are_ignored(
    spark, sources, tmp_path, output, monkeypatch
):
    products_path = tmp_path / "products.csv"
    weekly_rows = weekly.weekly_rows
    products_path.write_text("map_code,new_bda_brand_names\nP1,Checked\n")

    def edit_map_then_build_rows(*args):
        products_path.write_text("map_code,new_bda_brand_names\nP1,A\nP1,BB\n")
        return weekly_rows(*args)

    monkeypatch.setattr(weekly, "weekly_rows", edit_map_then_build_rows)
    outcome = MediaRefresh(
        spark, replace(sources(), products=str(products_path)), output
    ).run(**REQUEST)
    assert [row.new_bda_brand_names for row in outcome.rows.collect()] == ["Checked"]


def test_keep_null_keys_publishes_rows_with_null_keys(spark, sources, output):
    outcome = MediaRefresh(
        spark, sources({"dma": None}), output, keep_null_keys=True
    ).run(**REQUEST)
    assert (
        outcome.published_impressions,
        outcome.lost_impressions,
        outcome.exception_rows,
    ) == (20, 0, 0)


def test_backfill_rejects_duplicate_quarters(spark, sources, output):
    with pytest.raises(ValueError, match="twice"):
        MediaRefresh(spark, sources(), output).backfill([HISTORY[0], HISTORY[0]])


def test_refresh_fails_for_empty_period(spark, sources, output):
    outcome = MediaRefresh(spark, sources(), output).run(
        **REQUEST | {"end_date": "2021-06-19"}
    )
    assert (outcome.status, outcome.stopped_at) == ("failed", 2)


@pytest.mark.parametrize(
    "change",
    [
        *({"end_date": day} for day in ("2021-9-12", "2021-09-31", "2020-01-01", None)),
        {"refresh_qtr": ".."},
        {"x": 1},
    ],
)
def test_invalid_arguments_fail_before_reading_sources(spark, output, change):
    outcome = MediaRefresh(
        spark, MediaSources.from_folder("/no/such/folder"), output
    ).run(**REQUEST | change)
    assert (outcome.status, outcome.stopped_at) == ("failed", 1)
    assert not Path(output).exists()


def test_refresh_reports_losses_and_exceptions_and_publishes_identical_copies(
    spark, sources, output
):
    inputs = sources(
        {"dma": " X "},
        {"campaign_target": None, "impressions": 7},
        events=["E1", None, None],
    )
    outcome = MediaRefresh(spark, inputs, output).run(**REQUEST)
    assert (outcome.status, outcome.published_rows, outcome.published_impressions) == (
        "success",
        2,
        40,
    )
    assert (outcome.lost_rows, outcome.lost_impressions) == (1, 7)
    assert (outcome.exception_rows, outcome.doubled_impressions) == (1, 20)

    subdirs = ("load", "review", "exceptions", "check_results")
    load_rows, review_rows, (exception_row,), results = (
        csv_rows(f"{output}/{name}/period=FY22Q1") for name in subdirs
    )
    assert load_rows == review_rows and list(load_rows[0]) == outcome.rows.columns
    assert len(exception_row) == 10 and exception_row["event_key"] == ""
    assert {int(row["check_no"]): row["passed"] for row in results} == dict.fromkeys(
        range(2, 10), "true"
    )


def test_quarter_is_published_when_all_rows_are_dropped(spark, sources, output):
    inputs = sources({"dma": None})
    refresh = MediaRefresh(
        spark, replace(inputs, delivery=inputs.delivery.where("dma IS NULL")), output
    )
    assert refresh.run(**REQUEST).status == "success"
    assert csv_rows(f"{output}/load/period=FY22Q1") == []


def test_partial_output_from_killed_run_is_not_published_and_does_not_block_rerun(
    spark, sources, output
):
    for subdir in ("load/_scratch-killed", "review"):
        Path(output, subdir, "period=FY22Q1").mkdir(parents=True)
        Path(output, subdir, "period=FY22Q1/part-0.csv").write_text("half,a\nfile")
    assert MediaRefresh(spark, sources(), output).run(**REQUEST).status == "success"
    assert [
        spark.read.csv(f"{output}/{name}", header=True).count()
        for name in ("load", "review")
    ] == [1, 1]


def test_restarted_backfill_leaves_published_quarters_unchanged(spark, typical, output):
    refresh = MediaRefresh(spark, MediaSources.from_folder(typical.folder), output)
    refresh.run(**REQUEST)
    published_dirs = [f"{output}/{name}/period=FY22Q1" for name in ("load", "review")]
    files_before = list(map(file_states, published_dirs))
    first_outcome, *other_outcomes = refresh.backfill(HISTORY)
    assert (first_outcome.status, first_outcome.stopped_at) == ("failed", 10)
    assert list(map(file_states, published_dirs)) == files_before
    successful_quarters = [
        outcome.refresh_qtr for outcome in other_outcomes if outcome.status == "success"
    ]
    assert successful_quarters and refresh.publisher.published_periods() == [
        "FY22Q1",
        *successful_quarters,
    ]


def test_quarter_is_loaded_once_per_publication(spark, sources, output):
    refresh = MediaRefresh(spark, sources(), output)
    table = warehouse.open_impressions_table(spark, f"{output}/table")
    refresh.run(**REQUEST)
    assert [warehouse.load_published(refresh.publisher, table) for _ in range(2)] == [
        ["FY22Q1"],
        [],
    ]

    shutil.rmtree(f"{output}/load/period=FY22Q1")
    MediaRefresh(spark, sources({"impressions": 5}), output).run(**REQUEST)
    assert warehouse.load_published(refresh.publisher, table) == ["FY22Q1"]
    assert row_multiset(table.read().select("impressions")) == row_multiset([(15,)])
    assert [
        row["impressions"] for row in csv_rows(f"{output}/review/period=FY22Q1")
    ] == ["15"]


def test_late_arriving_rows_overwrite_only_affected_quarters(spark, awkward, output):
    delivery = load_table(spark, awkward.folder, "ad_delivery")
    table = warehouse.open_extracts_table(spark, output)
    warehouse.store_extracts(delivery, HISTORY, table)
    dirs_before = table.version().folders
    report = warehouse.backfill_late_quarters(
        delivery, HISTORY, table, datetime(2022, 10, 1)
    ).collect()
    rewritten_quarters = {
        quarter
        for quarter, dirs in table.version().folders.items()
        if dirs != dirs_before[quarter]
    }
    assert rewritten_quarters == {row.refresh_qtr for row in report if row.replaced}
    assert 0 < len(rewritten_quarters) < len(dirs_before)


def test_cli_refreshes_from_sql_and_csv_sources(
    spark, typical, tmp_path, output, capsys
):
    products = (
        typical.sql("FROM product_map WHERE refresh_qtr = 'FY22Q1'")
        .to_pandas()
        .drop(columns="refresh_qtr")
    )
    products.rename(columns=" {} ".format).to_csv(
        tmp_path / "products.csv", index=False, encoding="latin-1"
    )
    hierarchy = typical.sql(
        'SELECT * RENAME (event_key AS Event_Key, buy AS " buy") FROM campaign_hierarchy'
    )
    hierarchy.to_pandas().to_csv(tmp_path / "hierarchy.csv", index=False)
    sql = f"SELECT * FROM parquet.`{typical.folder}/ad_delivery.parquet` WHERE bda_start_week >= :start_date"
    argv = ["refresh", f"--delivery={sql}", f"--output={output}"]
    argv += [f"--{name}={tmp_path}/{name}.csv" for name in ("products", "hierarchy")]
    argv += [f"--{name.replace('_', '-')}={value}" for name, value in REQUEST.items()]

    assert [main(argv), main(argv)] == [0, 1]
    first_run, second_run = map(json.loads, capsys.readouterr().out.splitlines())
    expected = typical.rows(
        f"SELECT count(*), sum(impressions) FROM ({duckdb_sql.PUBLISHED_ROWS})"
    )
    assert [
        (first_run["published_rows"], first_run["published_impressions"])
    ] == expected
    assert (second_run["status"], second_run["stopped_at"]) == ("failed", 10)
    brand_names = typical.rows(
        f"SELECT DISTINCT new_bda_brand_names FROM ({duckdb_sql.PUBLISHED_ROWS})"
    )
    assert {
        (row["new_bda_brand_names"],)
        for row in csv_rows(f"{output}/load/period=FY22Q1")
    } == set(brand_names)


def test_build_extract_reads_named_table_and_validates_dates(spark, awkward):
    load_table(spark, awkward.folder, "ad_delivery").createOrReplaceTempView(
        "delivery_facts"
    )
    extract_df = build_extract(spark, "delivery_facts", "2021-06-14", date(2021, 9, 12))
    assert_tables_equal(extract_df.toArrow(), awkward.sql(duckdb_sql.FIRST_EXTRACT))
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        build_extract(spark, "delivery_facts", "2021-06-14' OR '1' = '1", "2021-09-12")


def test_build_extract_reads_csv_with_declared_schema(spark, typical, tmp_path):
    write_csv(
        load_table(spark, typical.folder, "ad_delivery").drop("loaded_at"),
        f"{tmp_path}/delivery.csv",
    )
    extract_df = build_extract(
        spark, f"{tmp_path}/delivery.csv", "2021-06-14", "2021-09-12"
    )
    assert_tables_equal(extract_df.toArrow(), typical.sql(duckdb_sql.FIRST_EXTRACT))


def test_standalone_check_reports_every_quarter(spark, awkward, output):
    evidence_df = queries.check_campaigns_with_many_buys(spark, awkward.folder, output)
    expected = awkward.rows(
        f"SELECT refresh_qtr, passed FROM ({duckdb_sql.GATE_SUMMARY}) WHERE check_no = 5"
    )
    report = csv_rows(f"{output}/reports/campaigns_with_many_buys")
    assert row_multiset(
        (row["refresh_qtr"], row["passed"] == "true") for row in report
    ) == row_multiset(expected)
    assert {row["severity"] for row in report} == {"hold"}
    for quarter, passed in expected:
        files = read_csv_files(
            f"{output}/evidence/campaigns_with_many_buys/period={quarter}"
        )
        assert bool(files) != passed
        assert (
            sum(len(file) - 1 for file in files)
            == evidence_df.where(f"refresh_qtr = '{quarter}'").count()
        )


def test_fiscal_calendar_extends_beyond_history():
    assert fiscal_quarter("FY22Q1").last_day == date(2021, 9, 12)
    assert (fiscal_quarter("FY24Q1").first_day - HISTORY[-1].last_day).days == 1
