"""Tests for the scoring job: a worked example, file-based inputs and written outputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DataFolder,
    assert_tables_equal,
    row_multiset,
    csv_rows,
    file_states,
)
from tests.workbook_builder import build_sheet_xml, build_workbook
from tidemill.cli import main
from tidemill.operators.aggregates import sum_all_by
from tidemill.plans.benefits import duckdb_sql, queries
from tidemill.plans.benefits.inputs import ScoringInputs
from tidemill.plans.benefits.landscape import LISTING_KEY
from tidemill.plans.benefits.programmes import SSBCI, UF
from tidemill.plans.benefits.scoring import score_positions
from tidemill.plans.uploads.queries import read_benefit_files_as_text
from tidemill.sources.tables import SCHEMAS


@pytest.mark.parametrize("copies", [1, 2])
def test_scores_match_worked_example(spark, frame, copies):
    benefit_rows = [("A", 2024, 1, "101"), ("A", 2024, 2, "100"), ("B", 2023, 1, "111")]
    listing_rows = [*[("A", "X")] * copies, ("A", "Y"), ("B", "X")]
    mapping_rows = [
        ("uf", idx, f"pos_{position}", None)
        for position, idx in ((1, 1), (1, 2), (2, 2), (3, 3))
    ]
    mapping_rows += [
        ("main data", idx, None, name) for idx, name in enumerate("abc", start=1)
    ]
    inputs = ScoringInputs.open(
        spark,
        frame(
            SCHEMAS["plan_benefits"],
            *(
                (bid_id, "uf", year, group_id, mask.ljust(14, "0"))
                for bid_id, year, group_id, mask in benefit_rows
            ),
        ),
        frame(
            SCHEMAS["plan_landscape"],
            *((bid_id, "S", county, None) for bid_id, county in listing_rows),
        ),
        frame(SCHEMAS["mapping_sheets"], *mapping_rows),
        frame(
            "state_name string, county string, a double, b double, c double",
            ("S", "X", 10.0, 2.5, 4.0),
        ),
    )
    columns = [
        "county",
        "bid_id",
        "pbp_vbid_group_id",
        "pos_1",
        "pos_2",
        "pos_3",
        UF.total_column,
    ]
    assert row_multiset(score_positions(inputs, UF).select(columns)) == row_multiset(
        [
            ("X", "A", 3, 25 * copies, 0, 4 * copies, 29 * copies),
            ("X", "B", 0, 0, 0, 0, 0),
            ("Y", "A", 3, 0, 0, 0, 0),
        ]
    )


@pytest.mark.usefixtures("many_partitions")
def test_scores_are_sorted_by_key_and_overwrite_previous_output(
    spark, typical, awkward, output
):
    queries.score_uf(spark, typical.folder, output)
    scores = queries.score_uf(spark, awkward.folder, output).collect()
    written_rows = csv_rows(f"{output}/uf_scores")
    assert [tuple(row.values())[:3] for row in written_rows] == sorted(
        row[:3] for row in scores
    )
    assert [float(row[UF.total_column]) for row in written_rows] == [
        row[-1] for row in sorted(scores)
    ]
    masks = awkward.rows(
        "SELECT states_mask FROM plan_benefits WHERE programme = 'uf' AND plan_year = 2024"
    )
    non_numeric_masks = [
        mask
        for (mask,) in masks
        if mask in ("", "NA", "1e3", "-1", ".1", "١٠١", "1\n1")
    ]
    assert sorted(
        row["states_mask"] for row in csv_rows(f"{output}/uf_non_numeric_masks")
    ) == sorted(non_numeric_masks)


@pytest.fixture
def input_files(typical, tmp_path):
    """Export the SSBCI inputs in the CSV and Excel formats that analysts use."""
    export_queries = {
        "benefits": """SELECT bid_id, plan_year AS " Year ", pbp_vbid_group_id, states_mask AS pbp_b19b_states_ehc_ssbci
                       FROM plan_benefits WHERE programme = 'ssbci'""",
        "landscape": """SELECT state_name AS State, county AS County, key_segment1
                        FROM plan_landscape WHERE plan_year IS NULL""",
        "prevalence": "SELECT * RENAME (state_name AS State, county AS County) FROM county_prevalence",
    }
    paths = {name: str(tmp_path / f"{name}.csv") for name in export_queries}
    for name, sql in export_queries.items():
        typical.sql(sql).to_pandas().to_csv(
            paths[name], index=False, encoding="utf-8-sig"
        )
    sheets = {
        sheet: build_sheet_xml(
            ["Index", "CMS data" if sheet == "main data" else "pos_add_ben"],
            *typical.rows(
                f"SELECT idx, coalesce(cms_data, pos_add_ben) FROM mapping_sheets WHERE sheet = '{sheet}'"
            ),
        )
        for sheet in ("ssbci", "uf", "vbid", "main data")
    }
    (tmp_path / "mapping.xlsx").write_bytes(build_workbook(sheets))
    return paths | {"sheets": str(tmp_path / "mapping.xlsx")}


def test_scores_from_files_match_scores_from_tables(spark, typical, input_files):
    scores_df = score_positions(
        ScoringInputs.open(spark, **input_files).of_year(2024), SSBCI
    )
    assert_tables_equal(scores_df.toArrow(), typical.sql(duckdb_sql.SSBCI_SCORES))


def test_cli_scores_requested_year(spark, input_files, output):
    options = [f"--{name}={path}" for name, path in input_files.items()]
    assert (
        main(["score", "ssbci", *options, "--current-year=2023", f"--output={output}"])
        == 0
    )
    rows = csv_rows(f"{output}/ssbci_scores")
    assert {row["plan_year"] for row in rows} == {"2023"}
    assert any(float(row[SSBCI.total_column]) for row in rows)


def test_cli_rejects_file_for_wrong_programme(spark, input_files, output):
    with pytest.raises(SystemExit, match="no uf rows for 2024"):
        main(
            [
                "score",
                "uf",
                *(f"--{name}={path}" for name, path in input_files.items()),
                f"--output={output}",
            ]
        )


def test_listed_once_deduplicates_listings(spark, awkward):
    scores_df = score_positions(
        ScoringInputs.from_folder(spark, awkward.folder).of_year(2024).listed_once(), UF
    )
    actual_df = scores_df.selectExpr(
        "state_name", "county", "bid_id", f"{UF.total_column} AS score_once"
    )
    expected_sql = f"SELECT {', '.join(actual_df.columns)} FROM ({duckdb_sql.DEDUPLICATED_LISTING_SCORES})"
    assert_tables_equal(actual_df.toArrow(), awkward.sql(expected_sql))


def test_scoring_rejects_workbook_with_missing_sheet(spark, input_files, tmp_path):
    (tmp_path / "mapping.xlsx").write_bytes(
        build_workbook({"ssbci": "", "uf": "", "vbid": ""})
    )
    with pytest.raises(ValueError, match="missing sheets: main data"):
        ScoringInputs.open(spark, **input_files)


def test_scores_from_uploads_match_scores_from_equivalent_table(spark, any_data):
    uploaded_data = DataFolder(any_data.folder)
    numeric_columns = ["plan_year", "pbp_vbid_group_id"]
    uploaded_data.replace_table(
        "plan_benefits",
        read_benefit_files_as_text(spark, any_data.folder).withColumns(
            {
                name: F.expr(f"try_cast(regexp_substr({name}, '[0-9]+') AS int)")
                for name in numeric_columns
            }
        ),
    )
    expected = uploaded_data.sql(duckdb_sql.TOTALS_OF_FILED_PLANS)
    totals_df = sum_all_by(
        queries.score_uploaded_benefits(spark, any_data.folder), LISTING_KEY
    )
    assert_tables_equal(totals_df.toArrow(), expected)


def test_uploads_are_scored_independently_and_unlisted_plans_are_reported(
    spark, frame, data_dir, output
):
    header = "bid_id,Year,pbp_vbid_group_id,pbp_b19b_states_ehc_uf\n"
    mask = "1".ljust(14, "0")
    files = {
        "one": f"A,2024,1,{mask}\nB,2024,1,{mask}",
        "two": f"A,2024,1,{mask}\nA,2024,2,{mask}\nA,next,1,{mask}",
    }
    uploads = [
        (name, "benefits", (header + text).encode()) for name, text in files.items()
    ]
    input_dir = data_dir(
        uploaded_files=frame(SCHEMAS["uploaded_files"], *uploads),
        plan_benefits=frame(SCHEMAS["plan_benefits"]),
        plan_landscape=frame(SCHEMAS["plan_landscape"], ("A", "S", "X", None)),
        mapping_sheets=frame(
            SCHEMAS["mapping_sheets"],
            ("uf", 1, "pos_1", None),
            ("main data", 1, None, "a"),
        ),
        county_prevalence=frame(
            "state_name string, county string, a double", ("S", "X", 10.0)
        ),
    )
    scores_df = queries.score_uploaded_benefits(spark, input_dir, output).select(
        "file_path", "bid_id", UF.total_column
    )
    assert row_multiset(scores_df) == row_multiset(
        [("one", "A", 10.0), ("two", "A", 20.0)]
    )
    unlisted_rows = [row.values() for row in csv_rows(f"{output}/unlisted_plans")]
    assert row_multiset(unlisted_rows) == row_multiset(
        [("one", "B", "2024", "1"), ("two", "A", "", "1")]
    )


def test_non_numeric_csv_values_are_reported(spark, input_files, output):
    Path(input_files["prevalence"]).write_text(
        "State,County,copd\nS,X,12%\nS,Y,12%\nS,Z,NA\nT,X, 3.5\n"
    )
    benefits_csv = "bid_id,Year,pbp_vbid_group_id,pbp_b19b_states_ehc_ssbci\nA,2024,1,1\nA,CY24,1,1\n"
    Path(input_files["benefits"]).write_text(benefits_csv)
    main(
        [
            "score",
            "ssbci",
            *(f"--{name}={path}" for name, path in input_files.items()),
            f"--output={output}",
        ]
    )
    assert row_multiset(
        row.values() for row in csv_rows(f"{output}/ssbci_unreadable_cells")
    ) == row_multiset(
        [
            ("plan_benefits", "plan_year", "CY24", "1"),
            ("county_prevalence", "copd", "12%", "2"),
        ]
    )


def snapshot_other_partitions(output, year):
    snapshot = file_states(output)
    return {
        path: state
        for path, state in snapshot.items()
        if "plan_year=" in str(path) and f"={year}" not in str(path)
    }


def test_rescoring_year_overwrites_only_its_partition(spark, typical, awkward, output):
    rows_before = row_multiset(
        queries.score_all_years(spark, typical.folder, output).where(
            "plan_year != 2023"
        )
    )
    files_before = snapshot_other_partitions(output, 2023)
    scores_df = queries.score_all_years(spark, awkward.folder, output, year=2023)
    assert snapshot_other_partitions(output, 2023) == files_before
    assert row_multiset(scores_df.where("plan_year != 2023")) == rows_before
    expected = awkward.sql(f"FROM ({duckdb_sql.YEARLY_TOTALS}) WHERE plan_year = 2023")
    assert_tables_equal(scores_df.where("plan_year = 2023").toArrow(), expected)


def test_stale_scores_are_removed_for_years_missing_from_input(
    spark, typical, empty, output
):
    other_years_count = (
        queries.score_all_years(spark, typical.folder, output)
        .where("plan_year != 2024")
        .count()
    )
    assert (
        queries.score_all_years(spark, empty.folder, output, year=2024).count()
        == other_years_count
        > 0
    )
    assert queries.score_all_years(spark, empty.folder, output).isEmpty()


def test_reloading_current_year_overwrites_only_its_partition(
    spark, frame, data_dir, output
):
    def load_landscape(*plans, **options):
        landscape_df = frame(
            SCHEMAS["plan_landscape"],
            *((bid_id, "S", "X", year) for bid_id, year in plans),
        )
        result_df = queries.stack_landscape_years(
            spark, data_dir(plan_landscape=landscape_df), output, **options
        )
        return sorted(map(tuple, result_df.select("bid_id", "plan_year").collect()))

    assert load_landscape(("A", 2023), ("B", None), ("C", 2024)) == [
        ("A", 2023),
        ("B", 2024),
        ("C", 2024),
    ]
    files_before = snapshot_other_partitions(output, 2024)
    assert load_landscape(("A", 2023), ("D", None)) == [("A", 2023), ("D", 2024)]
    assert load_landscape(("A", 2023)) == [("A", 2023)]
    assert files_before and snapshot_other_partitions(output, 2024) == files_before
    assert load_landscape(("E", 2022), reload_history=True) == [("E", 2022)]
