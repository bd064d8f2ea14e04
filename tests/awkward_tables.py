"""Small input tables sampled from pools of edge-case values, so that rare combinations occur often.

All names, IDs and corrupt files here are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MASKS = [
    *(
        None,
        "",
        "NA",
        "0",
        "000",
        "1",
        "101",
        "101.0",
        "101.",
        " 0101　",
        "21",
        "1e3",
        "-1",
        ".1",
        "١٠١",
        "1\n1",
    ),
    *(
        "01000000001",
        "10000000001",
        "00000000000",
        "0111111111",
        "02000000001.0",
        "110000000011",
    ),
    *(
        "11111000000001",
        "100000000000001",
        "10000000000000000001",
        "1100000000000000000011",
    ),
]
PLAN_IDS = [
    None,
    "0",
    "H10000_001_0",
    " H10000_001_0",
    "h10000_001_0",
    "A",
    "B",
    "É",
    "𝒜",
    "ｚ",
    "",
]
STATES = [None, "0", "North", "north", "South"]
COUNTIES = [None, "0", "Oak", "Oak ", "Elm"]
LABELS = [
    "a",
    "a",
    " a ",
    "",
    " ",
    'say "hi", twice',
    "two\r\nlines",
    "back\\slash\\",
    "NA",
    "007",
    "JAS",
    " JAS",
]
MARKETS = [
    "Große/Stadt",
    "GROSSE,STADT",
    " grosse-stadt ",
    "Été",
    "two  words",
    "",
    None,
]
NUMBERS = [
    None,
    "",
    " ",
    "\t7 ",
    "+3",
    "-0",
    "007",
    "2147483648",
    "2024.0",
    ".5",
    "5.",
    "1e3",
    "1e999",
    "NaN",
]
INVALID_NUMBERS = ["*", "1,204", "Infinity", "1d", "0x10", "١", "1 2", "-", "1\n2"]
LONG_TEXT = [None, "", " x", "é" * 50, "𝒜" * 50, "x" * 50 + " ", "x" * 101, "x" * 501]
LOAD_TIMESTAMPS = [
    datetime(2023, 7, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    *(datetime(2024, m, 1) for m in (1, 5)),
]
MEDIA_LABELS = """client_code fiscal_year quarter_month campaign_name media_channel media_subchannel campaign_objective
    campaign_target estimate_description estimate_number product_code_brand_name""".split()


def write_empty_tables(template_dir, output_dir):
    """Write an empty copy of every table in ``template_dir``, preserving its schema."""
    for path in Path(template_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return output_dir


def write_edge_case_tables(template_dir, output_dir, seed=1):
    """Write tables of edge-case rows using the schemas in ``template_dir``."""
    rng = random.Random(seed)
    for name, generate_rows in _TABLE_GENERATORS.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        rows = list(generate_rows(rng, schema.names))
        if "file_path" not in schema.names:
            rows += rng.sample(rows, len(rows) // 10) if name != "product_map" else []
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _random_rows(rng, count, **pools):
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _generate_benefits(rng, _):
    return _random_rows(
        rng,
        500,
        bid_id=[*PLAN_IDS, "only filed"],
        programme=["ssbci", "uf", "vbid", "UF", "NA"],
        plan_year=[None, 2022, 2023, 2024, 2024, 2024, 2**31 - 1],
        pbp_vbid_group_id=[None, 0, 1, 1, 1, 2**31 - 1],
        states_mask=MASKS,
    ) + _random_rows(
        rng,
        12,
        bid_id=[None, "0"],
        programme=["uf"],
        plan_year=[2024],
        pbp_vbid_group_id=[5],
        states_mask=["1"],
    )


def _generate_landscape(rng, _):
    years = [None, None, 2024, 2023, 2019]
    return _random_rows(
        rng,
        400,
        key_segment1=[*PLAN_IDS, "only sold"],
        state_name=STATES,
        county=COUNTIES,
        plan_year=years,
    )


def _generate_mapping_sheets(rng, _):
    indices = [None, *range(1, 9)]
    labels = [
        None,
        "pos_0",
        "pos_01",
        "POS_1",
        "pos_1 ",
        "pos_21",
        *(f"pos_{position}" for position in range(1, 21)),
    ]
    names = [
        None,
        "asthma",
        "asthma",
        "Asthma",
        "copd",
        "stroke",
        "cancer",
        "county",
        "no such column",
    ]
    return _random_rows(
        rng,
        16,
        sheet=["main data"],
        idx=indices[:-1],
        cms_data=names,
        pos_add_ben=labels,
    ) + _random_rows(
        rng,
        120,
        sheet=["ssbci", "uf", "vbid", "notes"],
        idx=indices,
        pos_add_ben=labels,
        cms_data=names,
    )


def _generate_prevalence(rng, names):
    pools = dict.fromkeys(names[2:], [None, math.nan, 0.0, 0.25, 1.5, 12.75, 40.0])
    return _random_rows(rng, 22, state_name=STATES, county=COUNTIES, **pools)


def _generate_ad_delivery(rng, _):
    """Yield ad delivery rows: quarters 1-2 pass validation, 3-7 each have distinct data quality errors, 8 is empty."""
    for _ in range(1500):
        quarter = rng.randrange(7)
        campaign_id = rng.choice([-5, 1, 1, 1, 2, 3, 4, 2**40])
        start = date(2021, 6, 14) + timedelta(
            days=91 * quarter + rng.choice([-7, 0, 0, 7, 84, 84])
        )
        row = {
            **dict.fromkeys(MEDIA_LABELS, "a"),
            **{
                name: rng.choice([*LABELS, None])
                for name in rng.sample(MEDIA_LABELS, 2)
            },
            "campaign_id": campaign_id,
            "dma": rng.choice(MARKETS),
            "buy": rng.choice(
                [f" buy {campaign_id}"] * 9 + [None, "x_DART", "BidManager"]
            ),
            "brand": rng.choice(["x_OMD"] * 9 + [None, "x_OMD ", "x_omd"]),
            "bda_start_week": start,
            "bda_end_week": start
            + timedelta(
                days=13 if (start - date(2021, 6, 14)).days // 91 < quarter else 6
            ),
            "product_code": rng.choice(["P1", " P1", "P2", ""]),
            "impressions": rng.choice([None, 0, -4, 10, 2**33]),
            "loaded_at": datetime.combine(start, datetime.max.time())
            + timedelta(days=rng.choice([6, 13, 14, 100])),
        }
        overrides_by_quarter = {
            0: {"campaign_id": None, "buy": "buy without a campaign"},
            2: {
                "product_code": rng.choice([None, "p1"]),
                "campaign_id": rng.choice([None, campaign_id]),
            },
            3: {
                "buy": rng.choice(
                    [f"buy {campaign_id}", f"buy {campaign_id + 1}", "É", "𝒜", "ｚ"]
                )
            },
            4: {
                "buy": rng.choice(["shared", " padded"]),
                "campaign_id": rng.randrange(10**6, 10**9),
            },
            5: {"bda_end_week": rng.choice([None, start - timedelta(days=100)])},
            6: {
                "product_code": rng.choice(["P3", "P4"]),
                "bda_start_week": rng.choice([None, start]),
            },
        }
        yield (
            row | overrides_by_quarter.get(quarter, {}) if rng.random() < 0.15 else row
        )


def _generate_products(_, names):
    base_rows = [
        (" P1 ", 'Crème, "extra"'),
        ("P2", " "),
        ("", "NA"),
        (None, None),
        (None, None),
    ]
    extra_rows = {
        "FY22Q3": [(None, "no code")],
        "FY23Q2": [
            ("P1", None),
            ("P1", "Other"),
            ("P1", "Other "),
            (None, "x"),
            (None, "y"),
        ],
        "FY23Q3": [("P3", None)],
        "an odd/edition": [("P2", "again")],
    }
    for edition in ["FY22Q1", "FY22Q2", "FY22Q4", "FY23Q1", *extra_rows]:
        for row in base_rows + extra_rows.get(edition, []):
            yield dict(zip(names, (*row, edition), strict=True))


def _generate_hierarchy(rng, names):
    pools = dict.fromkeys(names, ["a", "a ", "\ta"])
    pools |= {
        "campaign_id": [None, 1, 2, 3, 99],
        "event_key": [None, " ", "E1"],
        "buy": LABELS,
    }
    return _random_rows(rng, 12, **pools | {"chapter": ["Pets", " Pets", "", None]})


def _generate_enrollment(rng, names):
    for row in _random_rows(
        rng,
        700,
        **dict.fromkeys(names, ["1"])
        | {
            "key_cp_id": [*PLAN_IDS, "x" * 30, "x" * 31],
            "county": [*COUNTIES, "ｚ", "𝒜"],
            "fips_state_county_code": [None, "01", "01", "1", "x" * 11],
            "plan_year": [None, "2023", "2024", "2024", " 2024", "2024\n", "0000"],
            "report_month": [None, "Jan", "Feb", "Dec", "jan", "../x"],
            "is_terminated": [None, "0", "0", "1", "1", " 1"],
            "enrollments": [None, "9", "10", "10.5"],
            "loaded_at": LOAD_TIMESTAMPS,
        },
    ):
        yield row | {
            name: rng.choice(NUMBERS * 2 + INVALID_NUMBERS + LONG_TEXT)
            for name in rng.sample(names[:-1], 2)
        }


def _generate_clients(rng, _):
    return _random_rows(
        rng,
        30,
        client_id=[None, *range(25), 2**40],
        client_name=LONG_TEXT,
        is_predicted=[None, True, False],
    )


def _generate_users(rng, _):
    names = [None, "a", "b", "ｚ", "𝒜", "é" * 50] * 3 + ["x" * 51]
    user_ids = [
        None,
        "",
        "U1",
        " u1",
        "x" * 100,
        "x" * 101,
        *["u1", "u2"] * 10,
        *(f"u{i}" for i in range(120)),
    ]
    client_ids = [None, None, *range(30)]
    return _random_rows(
        rng,
        200,
        user_id=user_ids,
        user_name=names,
        first_name=names,
        last_name=names,
        client_id=client_ids,
        loaded_at=LOAD_TIMESTAMPS,
    )


def _generate_regions(rng, _):
    return _random_rows(rng, 20, r_regionkey=[1], r_name=["East", *LONG_TEXT])


def _generate_source_files(rng, _):
    names = """a.py a.PY .env a.env.bak Dockerfile DOCKERFILE web.Dockerfile web.dockerfile README.md readme.md a.sql
        add_license.py my_add_license.py a.vb a.bat a.scss a.csproj a.h a.json py a.IPYNB a.py/data""".split()
    texts = [
        None,
        "",
        "#!/bin/sh\r\nx",
        "# Internal use only.\n",
        "# Internal use only.\r\n",
        "﻿x",
        "é𝒜\x00",
    ]
    texts += [
        "/* Internal use only. */\nx",
        "<!-- Internal use only. -->\n",
        "' Internal use only.\n",
    ]
    notebooks = [
        None,
        "",
        "{}",
        "[]",
        "null",
        '"x"',
        "{",
        "{} x",
        '﻿{"metadata": {}}',
        '{"license": 1}',
    ]
    notebooks += [
        f'{{"z": [1.5, {{}}, [], "\\u00e9\\n"], "metadata": {metadata}, "a": 12345678901234567890}}'
        for metadata in (
            "null",
            "[]",
            '"license"',
            "{}",
            '{"license": null}',
            '{"License": 1, "b": {"license": 2}}',
        )
    ]
    files = [(name, text) for name in names for text in texts] + [
        ("a.ipynb", text) for text in notebooks
    ]
    rows = [
        (f"{rng.choice(['repo', 'Repo', ''])}/{index}/{name}", text)
        for index, (name, text) in enumerate(files)
    ]
    return [
        {"file_path": path, "file_text": text}
        for path, text in [*rows, ("top.py", "x"), (".ipynb", "{}")]
    ]


def _generate_uploads(_, names):
    hierarchy_header = " MT_brand ,campaign_id,Event_Key,Event_Name,Hispanic,Campaign,Chapter,Brand_chapter, buy,note\r\n"
    hierarchy_rows = [
        "m,7.0,e,,,,,,old,",
        " m, 7 ,e,,,,,,new,",
        ",,,,,,,,old,",
        ",,,,,,,,,kept",
        "m,-1,,,,,,,,",
    ]
    hierarchy_rows += [
        'm,NA,"a\r\nb\\",,,,,,,',
        "m, ,,,,,,,,",
        f"m,{2**63},,,,,,,,",
        f"m,{2**63 - 1}",
        "m,7.5",
    ]
    files_by_feed = {
        "product_map": [
            b'new_bda_brand_names, map_code\nCr\xe8me\xa0,P1\n\n,\nNA,null\n" ", NA\n"a,""b""",P1\nshort\n',
            b"map_code,other\nP1,x\n",
            b'map_code,new_bda_brand_names\nP1,fine\nP2,"cut off',
            b"map_code,new_bda_brand_names\nP1," + b"x" * 200_000,
            b"map_code,new_bda_brand_names\n" + b"007,+1\n" * 4500,
        ],
        "hierarchy": [
            (hierarchy_header + "\r\n".join(hierarchy_rows)).encode("utf-8-sig"),
            hierarchy_header.encode(),
            b"\xff\xfe",
        ],
        "benefits": [
            b"pbp_b19b_states_ehc_vbd,Year,bid_id,pbp_vbid_group_id\n 001.0 ,2024, H1,01\n,,,\nN/A,x,H1,1e3\n",
            b"bid_id,Year,pbp_vbid_group_id,pbp_b19b_states_ehc_ssbci\nH1,2024,1,10000000000000000001",
            b"bid_id,Year,pbp_vbid_group_id\nH1,2024,1\n",
        ],
        "prevalence": [
            "\nCounty,a.b, é ,State\n Oak,1e2, .5 ,N\n,,,\nElm,*,1e999,N\nElm,inf,-3,N\n".encode(),
            b"",
        ],
        "workbook": [b"", b"PK\x03\x04 cut off"],
    }
    for feed, contents in files_by_feed.items():
        for index, content in enumerate(contents):
            yield dict(
                zip(names, (f"inbox/{feed}/{index}", feed, content), strict=True)
            )


_TABLE_GENERATORS = {
    "plan_benefits": _generate_benefits,
    "plan_landscape": _generate_landscape,
    "mapping_sheets": _generate_mapping_sheets,
    "county_prevalence": _generate_prevalence,
    "ad_delivery": _generate_ad_delivery,
    "product_map": _generate_products,
    "campaign_hierarchy": _generate_hierarchy,
    "enrollment_feed": _generate_enrollment,
    "client_orgs": _generate_clients,
    "user_details": _generate_users,
    "region": _generate_regions,
    "source_files": _generate_source_files,
    "uploaded_files": _generate_uploads,
}
