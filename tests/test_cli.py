"""Tests for the general CLI commands. The scoring and refresh commands are tested with their jobs."""

from pathlib import Path

import pytest

from tests.support import row_multiset, csv_rows
from tidemill.cli import discover_queries, main


@pytest.mark.parametrize(
    ("command", "name", "values"),
    [
        ("plan_lookup --bid-id A", "bid_id", {"A"}),
        ("preview_benefits --rows 3", "row_no", {1, 2, 3}),
        (
            "extract_null_counts --quarters FY22Q2 FY25Q1",
            "refresh_qtr",
            {"FY22Q2", "FY25Q1"},
        ),
        ("primary_key_violations --since 2000-01-01", "existing_rows", {0}),
        ("profile_inputs --tables region", "table_name", {"region"}),
    ],
)
def test_cli_options_are_passed_as_query_parameters(
    spark, awkward, output, command, name, values
):
    query, *options = command.split()
    assert main(["run", query, awkward.folder, *options, "--save", output]) == 0
    assert {row[name] for row in spark.read.parquet(output).collect()} == values


def test_malformed_option_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["run", "media_refresh", "/no/such/folder", "--quarter", "Q5"])
    assert "Q5" in capsys.readouterr().err


def test_reads_uploads_and_infers_schemas_from_folder(spark, tmp_path, output):
    folder = tmp_path / "inbox" / "product_map"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_bytes(
        "map_code,new_bda_brand_names\n007,Crème\n".encode("latin-1")
    )
    (folder / "other.csv").write_bytes(b"code\n")
    assert main(["read", "product_map", str(folder), "--output", output]) == 0
    assert main(["infer", str(folder.parent), "--output", output]) == 0

    assert row_multiset(
        spark.read.parquet(f"{output}/product_map_rows").drop("file_path")
    ) == row_multiset([("007", "Crème")])
    assert [Path(row["file_path"]).name for row in csv_rows(f"{output}/problems")] == [
        "other.csv"
    ]
    lossy_columns_df = spark.read.parquet(f"{output}/file_schemas").filter(
        "loses_zeros"
    )
    assert row_multiset(lossy_columns_df.select("column_name")) == row_multiset(
        [("map_code",)]
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"| `{name}` |" not in readme] == []
