"""Test the upload readers against a reference that reads each file individually with pandas."""

import html
import io
import math
import random
import re
import zipfile

import pandas as pd
import pytest

from tests.support import row_multiset, csv_rows
from tests.workbook_builder import build_sheet_xml, build_workbook
from tidemill.plans.uploads import queries
from tidemill.plans.uploads.feeds import READERS, read_workbooks
from tidemill.plans.uploads.inbox import Inbox
from tidemill.plans.uploads.schemas import read_typed_file
from tidemill.sources.grids import read_binary_files
from tidemill.sources.storage import Storage
from tidemill.sources.tables import SCHEMAS

NULL_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"]
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
HIERARCHY = [
    "campaign_id",
    "Event_Key",
    "Event_Name",
    "Hispanic",
    "Campaign",
    "Chapter",
    "Brand_chapter",
    "MT_brand",
]


def parse_feed_files(dataset, feed, required_columns=()):
    """Yield the path, header and records of each readable file that has the required columns."""
    for path, content in dataset.rows(
        f"SELECT file_path, file_bytes FROM uploaded_files WHERE feed = '{feed}'"
    ):
        encoding = "latin-1" if feed == "product_map" else "utf-8-sig"
        try:
            pdf = pd.read_csv(
                io.BytesIO(content), dtype=str, encoding=encoding, na_filter=False
            )
        except ValueError:
            continue
        header = [name.strip() for name in pdf.columns]
        rows = [
            [None if cell in NULL_TOKENS else cell for cell in row]
            for row in pdf.values
        ]
        if set(required_columns) <= set(header):
            yield path, header, [dict(zip(header, row, strict=True)) for row in rows]


def strip(cell):
    return cell and cell.strip()


def test_product_maps_match_reference(spark, any_data):
    columns = ["map_code", "new_bda_brand_names"]
    expected = [
        (path, *(strip(record[name]) for name in columns))
        for path, _, records in parse_feed_files(any_data, "product_map", columns)
        for record in records
        if any(record.values())
    ]
    assert row_multiset(
        queries.read_latin1_product_maps(spark, any_data.folder)
    ) == row_multiset(expected)


def test_hierarchies_match_reference(spark, any_data, output):
    expected, quarantined_count = set(), 0
    for path, _, records in parse_feed_files(any_data, "hierarchy", HIERARCHY):
        for record in records:
            if any(
                cell
                for name, cell in record.items()
                if name not in ("buy", "product_code_brand_name")
            ):
                raw_id, *attributes = (strip(record[name]) for name in HIERARCHY)
                id_match = re.fullmatch(r"([0-9]+)(\.0)?", raw_id or "")
                if raw_id is None or (id_match and int(id_match[1]) < 2**63):
                    expected.add((path, id_match and int(id_match[1]), *attributes))
                else:
                    quarantined_count += 1
    assert row_multiset(
        queries.read_hierarchy_files(spark, any_data.folder, output)
    ) == row_multiset(expected)
    assert len(csv_rows(f"{output}/quarantine")) == quarantined_count


def test_benefit_files_match_reference(spark, any_data):
    key_columns = ["bid_id", "Year", "pbp_vbid_group_id"]
    expected = [
        (
            path,
            mask.rsplit("_")[-1].replace("vbd", "vbid"),
            *(record[name] for name in [*key_columns, mask]),
        )
        for path, header, records in parse_feed_files(any_data, "benefits", key_columns)
        for mask in header
        if mask.startswith("pbp_b19b_states_ehc_")
        for record in records
    ]
    assert row_multiset(
        queries.read_benefit_files_as_text(spark, any_data.folder)
    ) == row_multiset(expected)


def test_prevalence_files_match_reference(spark, any_data, output):
    expected, non_numeric_cells = [], []
    for path, _, records in parse_feed_files(
        any_data, "prevalence", ["State", "County"]
    ):
        for record in records:
            county_key = (record.pop("State"), record.pop("County"))
            for name, cell in record.items():
                is_number = (
                    cell
                    and DECIMAL.fullmatch(cell.strip())
                    and math.isfinite(float(cell))
                )
                expected.append(
                    (path, *county_key, name, float(cell) if is_number else None)
                )
                non_numeric_cells += [cell.strip()] if cell and not is_number else []
    assert row_multiset(
        queries.read_prevalence_files(spark, any_data.folder, output)
    ) == row_multiset(expected)
    assert sorted(row["cell"] for row in csv_rows(f"{output}/not_numbers")) == sorted(
        non_numeric_cells
    )


def test_inferred_schemas_match_reference(spark, any_data):
    expected = []
    for feed in ("product_map", "hierarchy", "benefits", "prevalence"):
        for path, header, records in parse_feed_files(any_data, feed):
            for position, name in enumerate(header, start=1):
                cells = [record[name].strip() for record in records if record[name]]
                is_numeric = bool(cells) and all(map(DECIMAL.fullmatch, cells))
                is_bigint = is_numeric and all(
                    c.lstrip("+-").isdigit() and -(2**63) <= int(c) < 2**63
                    for c in cells
                )
                data_type = (
                    "bigint" if is_bigint else "double" if is_numeric else "string"
                )
                loses_leading_zeros = is_numeric and any(
                    re.match("0[0-9]", c) for c in cells
                )
                expected.append(
                    (
                        path,
                        position,
                        name,
                        data_type,
                        len(records),
                        len(cells),
                        loses_leading_zeros,
                    )
                )
    assert row_multiset(
        queries.infer_file_schemas(spark, any_data.folder)
    ) == row_multiset(expected)


def test_each_malformed_file_is_reported_once(spark, awkward, output):
    queries.read_latin1_product_maps(spark, awkward.folder, output)
    assert sorted(tuple(row.values()) for row in csv_rows(f"{output}/problems")) == [
        ("inbox/product_map/0", "records of another length: 7"),
        ("inbox/product_map/1", "missing columns: new_bda_brand_names"),
        ("inbox/product_map/2", "unreadable: unexpected end of data"),
    ]


def parse_sheet_cells(content):
    """Parse a simple workbook with regexes, yielding each sheet's name and its cells keyed by row and column."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    strings = re.findall(r"<t[^>]*>([^<]*)</t>", parts.get("sharedStrings.xml", ""))
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"])
    )
    for sheet, rel_id in re.findall(
        r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    ):
        rows = {}
        for letter, row_no, attrs, body in re.findall(
            r'<c r="(\D+)(\d+)"([^>]*)>(.*?)</c>', parts[targets[rel_id]]
        ):
            text = re.sub("<[^>]*>", "", body)
            rows.setdefault(int(row_no), {})[letter] = html.unescape(
                strings[int(text)] if '"s"' in attrs else text
            )
        yield sheet, rows


def test_workbooks_match_reference(spark, any_data):
    expected = []
    for path, content in any_data.rows(
        "SELECT file_path, file_bytes FROM uploaded_files WHERE feed = 'workbook'"
    ):
        for sheet, rows in (
            parse_sheet_cells(content)
            if zipfile.is_zipfile(io.BytesIO(content))
            else []
        ):
            column_letters = {header: letter for letter, header in rows.pop(1).items()}
            for row_no, cells in (
                rows.items() if sheet in ("main data", "ssbci", "uf", "vbid") else []
            ):
                index = cells.get(column_letters["Index"])
                label = cells.get(
                    column_letters[
                        "CMS data" if sheet == "main data" else "pos_add_ben"
                    ]
                )
                expected += (
                    [(path, sheet, row_no, index and int(index), label)]
                    if index or label
                    else []
                )
    assert row_multiset(
        queries.read_workbook_sheets(spark, any_data.folder)
    ) == row_multiset(expected)


def test_workbook_edge_cases_and_corrupt_files(frame):
    strings = "<si><t>Index</t></si><si><r><t> ri</t></r><r><t>ch &amp;_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    sheet_xml = """
        <row r="1"><c r="B1" t="str"><v>pos_add_ben</v></c><c r="AA1" t="s"><v>0</v></c></row>
        <row r="4"><c r="A4"><v>9</v></c><c t="s"><v>1</v></c><c r="AA4"><f>1+2</f><v>3.0</v></c></row>
        <row><c r="B5" t="b"><v>1</v></c><c r="AA5"><v>2.5</v></c></row>
        <row><c r="B6"><v>0.10000000000000001</v></c><c r="AA6" t="b"><v>1</v></c></row>
        <row><c r="A7"><v>1</v></c><c r="B7"/></row>"""
    valid = build_workbook(
        {"UF": build_sheet_xml(["Index"], [1]), "uf": sheet_xml, "vbid": ""}, strings
    )
    # The corrupt workbooks are synthetic.
    files = {
        "good": valid,
        "cut": valid[:-40],
        "bad xml": build_workbook({"uf": "<row>"}),
        "no text": build_workbook({"uf": sheet_xml}),
    }
    result = read_workbooks(
        frame("file_path string, file_bytes binary", *files.items())
    )

    expected = [(4, 3, " rich &\r"), (5, None, "TRUE"), (6, None, "0.1")]
    assert row_multiset(result.rows) == row_multiset(
        ("good", "uf", *row) for row in expected
    )
    problems = dict(result.reports["problems"].collect())
    assert (
        problems.pop("good")
        == "missing sheets: main data, ssbci; missing columns on: vbid"
    )
    assert len(problems) == 3 and all(
        problem.startswith("unreadable") for problem in problems.values()
    )


@pytest.mark.parametrize("feed", ["workbook", "hierarchy"])
def test_corrupt_files_do_not_block_valid_files(typical, frame, feed):
    # Simulate corruption by overwriting a few random bytes of a valid file.
    ((valid_bytes,),) = typical.rows(
        f"SELECT max(file_bytes) FROM uploaded_files WHERE feed = '{feed}'"
    )
    rng = random.Random(6)
    files = [("sound", valid_bytes)]
    for i in range(2000):
        corrupt_bytes = bytearray(valid_bytes)
        for offset in rng.sample(range(len(valid_bytes)), 3):
            corrupt_bytes[offset] = rng.randrange(256)
        files.append((str(i), bytes(corrupt_bytes)))
    result = READERS[feed](frame("file_path string, file_bytes binary", *files))
    assert not result.rows.where("file_path = 'sound'").isEmpty()
    assert not result.reports["problems"].isEmpty()


@pytest.mark.parametrize("feed", READERS)
def test_directory_and_table_sources_return_same_rows(spark, typical, tmp_path, feed):
    files_df = spark.read.parquet(f"{typical.folder}/uploaded_files.parquet").where(
        f"feed = '{feed}'"
    )
    for file in files_df.collect():
        (tmp_path / file.file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file.file_path).write_bytes(file.file_bytes)
    actual_df = READERS[feed](
        read_binary_files(spark, str(tmp_path / "inbox")).where(f"feed = '{feed}'")
    ).rows
    assert row_multiset(actual_df.drop("file_path")) == row_multiset(
        READERS[feed](files_df).rows.drop("file_path")
    )


# Synthetic files for the tests below: path -> (content, outcome, stored row count, invalid value count).
INBOX = {
    "product_map/a.csv": (
        b"map_code,new_bda_brand_names\nP1,Caf\xe9\n",
        "loaded",
        1,
        0,
    ),
    "product_map/2024/b.csv": (
        b"map_code,new_bda_brand_names\nP2,Ol\xe9\nP2,x\n",
        "loaded",
        2,
        0,
    ),
    "product_map/_draft.csv": (b"map_code,new_bda_brand_names\n", "loaded", 0, 0),
    "product_map/.old/empty.csv": (b"", "empty", 0, 0),
    "hierarchy/h.csv": (
        ",".join(HIERARCHY).encode() + b"\n1,E,,,,,,\nx,E,,,,,,\nx,E,,,,,,\n",
        "loaded",
        1,
        2,
    ),
    "benefits/cut.csv": (b'bid_id,Year\n"A', "unreadable", 0, 0),
    "benefits/short.csv": (b"bid_id,Year\nA,2024\n", "incomplete", 0, 0),
    "prevalence/p.csv": (b"State,County,a,b,c\nS,X,1.5,*,NA\n", "loaded", 3, 1),
    "workbook/part.xlsx": (
        build_workbook({"uf": build_sheet_xml(["Index", "pos_add_ben"], [1, "pos_1"])}),
        "incomplete",
        1,
        0,
    ),
    "workbook/other.xlsx": (build_workbook({"notes": ""}), "incomplete", 0, 0),
    "workbook/broken.xlsx": (b"PK", "unreadable", 0, 0),
    "Hierarchy/empty.csv": (b"", "unknown_feed", 0, 0),
}


@pytest.fixture
def inbox_table(frame):
    return frame(
        SCHEMAS["uploaded_files"],
        *((path, path.split("/")[0], file[0]) for path, file in INBOX.items()),
    )


def test_large_file_is_streamed_but_yields_no_rows_if_truncated(frame):
    valid_csv = b"map_code,new_bda_brand_names\n" + b"P,Brand\n" * 50_000
    files_df = frame(
        "file_path string, file_bytes binary",
        ("sound", valid_csv),
        ("cut", valid_csv + b'P,"Bra'),
    )
    result = READERS["product_map"](files_df)
    assert dict(result.rows.groupBy("file_path").count().collect()) == {"sound": 50_000}
    assert [row.file_path for row in result.reports["problems"].collect()] == ["cut"]


def test_read_binary_files_includes_empty_hidden_and_nested_files(
    spark, inbox_table, tmp_path
):
    for path, (content, *_) in INBOX.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    rows = read_binary_files(spark, str(tmp_path)).collect()
    assert row_multiset(
        (path.removeprefix(f"{tmp_path}/"), *rest) for path, *rest in rows
    ) == row_multiset(inbox_table)


def test_files_are_ingested_exactly_once_after_interruption(
    spark, inbox_table, data_dir, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    queries.ingest_upload_inbox(
        spark, data_dir(uploaded_files=inbox_table.limit(1)), output
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "create_text", raise_interrupted)
        queries.ingest_upload_inbox(spark, data_dir(uploaded_files=inbox_table), output)
    assert Inbox(spark, output).rows("product_map").count() == 1

    for _ in range(2):
        manifest_df = queries.ingest_upload_inbox(spark, data_dir(), output)
        assert row_multiset(manifest_df) == row_multiset(
            (path, path.split("/")[0], *file[1:]) for path, file in INBOX.items()
        )
    assert row_multiset(
        Inbox(spark, output).rows("product_map").select("new_bda_brand_names")
    ) == row_multiset([["Café"], ["Olé"], "x"])


def test_column_types_are_inferred_per_file(spark, frame, data_dir, output):
    mixed_types_csv = "n, x ,pbp_b19b_states_ehc_uf\n007,1,01\n\n +8 ,.5e1,NA\n,,\n"
    files = {"a": mixed_types_csv, "b": "n\n 1\n*\n", "c": "", "d": "n\n"}
    files_df = frame(
        SCHEMAS["uploaded_files"],
        *((path, "benefits", text.encode()) for path, text in files.items()),
    )
    actual_df = queries.read_files_with_inferred_types(
        spark, data_dir(uploaded_files=files_df), output
    )
    columns = [
        (1, "n", "bigint"),
        (2, "x", "double"),
        (3, "pbp_b19b_states_ehc_uf", "string"),
    ]
    expected = [
        (
            "a",
            row_no,
            *column,
            *(
                value if dtype == column[2] else None
                for dtype in ("bigint", "double", "string")
            ),
        )
        for row_no, record in enumerate(
            [(7, 1.0, "01"), (8, 5.0, None), (None, None, None)], start=1
        )
        for column, value in zip(columns, record, strict=True)
    ]
    expected += [
        ("b", row_no, 1, "n", "string", None, None, cell)
        for row_no, cell in ((1, " 1"), (2, "*"))
    ]
    assert row_multiset(actual_df) == row_multiset(expected)
    assert [row["file_path"] for row in csv_rows(f"{output}/problems")] == ["c"]

    typed_df = read_typed_file(files_df, "a", keep_text=["n"])
    assert typed_df.dtypes == [
        ("n", "string"),
        ("x", "double"),
        ("pbp_b19b_states_ehc_uf", "bigint"),
    ]
    assert row_multiset(typed_df) == row_multiset(
        [("007", 1.0, 1), (" +8 ", 5.0, None), (None, None, None)]
    )
    with pytest.raises(ValueError, match="c: unreadable"):
        read_typed_file(files_df, "c")
