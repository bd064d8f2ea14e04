"""Tests that pages round-trip through WARC files and that audits report exactly how a replica differs."""

import gzip
import io
import random
import shutil
from datetime import UTC, datetime

import pytest

from tests.support import row_multiset
from tidemill.llm import fixity
from tidemill.llm.fixity import FixityTree, audit_replicas, compare_trees
from tidemill.llm.warc import plan_archive_splits, iter_members, read_warc, write_warc
from tidemill.runtime import create_literal_df

SCHEMA = "page_id bigint, url string, html string, offset string"

# These pages are synthetic, as is all the corruption injected below.
PAGES = [
    *(
        (
            n,
            f"https://example.org/{n}",
            f"<p>{random.Random(n).randbytes(1500).hex()}</p>",
        )
        for n in range(600)
    ),
    (None, None, None),
    (1000, "", ""),
    *[(1001, "https://example.org/größe", "WARC/1.1\r\n\r\n😀\r\n\r\n")] * 2,
    (1002, "https://example.org/long", random.Random(0).randbytes(3_000_000).hex()),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "an archive"
    pages = create_literal_df(
        spark, [(*page, "clash") for page in PAGES], SCHEMA
    ).repartition(4)
    files = write_warc(pages, str(folder), datetime(2024, 5, 1, tzinfo=UTC)).collect()
    assert {row.file: row.bytes for row in files} == {
        path.name: path.stat().st_size for path in folder.iterdir()
    }
    return folder


@pytest.fixture(scope="module")
def tree(spark, archive):
    return FixityTree.build(spark, str(archive), str(archive.parent / "tree"))


def read_file_records(spark, archive, file_index):
    name = f"part-0000{file_index}.warc.gz"
    return (
        read_warc(spark, str(archive))
        .filter(f"file = '{name}'")
        .drop("html")
        .orderBy("offset")
        .collect()
    )


def modify_file(path, transform):
    path.write_bytes(transform(path.read_bytes()))


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_pages_round_trip_and_files_are_valid_gzip(spark, archive):
    assert row_multiset(
        read_warc(spark, str(archive)).select("page_id", "url", "html")
    ) == row_multiset(PAGES)
    content = b"".join(gzip.decompress(path.read_bytes()) for path in archive.iterdir())
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: resource\r\n")
        == content.count(b"2024-05-01T00:00:00Z")
        == len(PAGES)
    )


def test_write_prevents_header_injection_and_overwrite(spark, frame, output):
    pages = frame(SCHEMA, (1, "http://a/\r\nContent-Length: 0", "body", None))
    write_warc(pages, output)
    assert read_warc(spark, output).first()[-2:] == (
        "http://a/%0D%0AContent-Length:%200",
        "body",
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, output)


def test_audit_locates_each_type_of_corruption(spark, archive, tree, tmp_path):
    replica = shutil.copytree(archive, tmp_path / "replica")
    first, second, third, fourth = (
        read_file_records(spark, archive, i) for i in range(4)
    )
    size = (replica / third[0].file).stat().st_size
    modify_file(
        replica / first[0].file,
        lambda data: flip_bit(flip_bit(data, first[70].offset + 60), first[0].offset),
    )
    modify_file(
        replica / first[0].file, lambda data: flip_bit(data, first[9].offset + 4)
    )
    modify_file(replica / second[0].file, lambda data: data[: second[-2].offset + 20])
    modify_file(
        replica / third[0].file, lambda data: data + b"trailing \x1f\x8b\x08 rubbish"
    )
    (replica / fourth[0].file).unlink()

    findings = compare_trees(
        tree, FixityTree.build(spark, str(replica), str(tmp_path / "tree"))
    )
    rows_by_state = {
        "damaged": [first[0], first[70], second[-2]],
        "intact": [first[9]],
        "absent": [second[-1], *fourth],
    }
    expected = [
        (row.file, row.offset, row.url, "intact", state)
        for state, rows in rows_by_state.items()
        for row in rows
    ]
    expected.append((third[0].file, size, None, "absent", "damaged"))
    assert row_multiset(
        findings.select("file", "offset", "url", "first", "second")
    ) == row_multiset(expected)


def test_audit_distinguishes_insertions_and_deletions_from_shifted_records(
    spark, archive, tree, tmp_path
):
    replica = shutil.copytree(archive, tmp_path / "replica")
    with_insertion, with_deletion, with_duplicate = (
        read_file_records(spark, archive, i) for i in range(3)
    )
    insert_offset = with_insertion[5].offset
    start = with_deletion[7].offset
    end = with_deletion[8].offset
    last_offset = with_duplicate[-1].offset
    size = (replica / with_duplicate[0].file).stat().st_size
    modify_file(
        replica / with_insertion[0].file,
        lambda data: data[:insert_offset] + b"rubbish" + data[insert_offset:],
    )
    modify_file(replica / with_deletion[0].file, lambda data: data[:start] + data[end:])
    modify_file(
        replica / with_duplicate[0].file, lambda data: data + data[last_offset:]
    )

    findings = compare_trees(
        tree, FixityTree.build(spark, str(replica), str(tmp_path / "tree"))
    )
    assert findings.dtypes == compare_trees(tree, tree).dtypes
    assert row_multiset(
        findings.select("file", "offset", "url", "first", "second", "records", "shift")
    ) == row_multiset(
        [
            (with_insertion[0].file, insert_offset, None, "absent", "damaged", 1, None),
            (
                with_insertion[0].file,
                insert_offset,
                with_insertion[5].url,
                "intact",
                "moved",
                len(with_insertion) - 5,
                7,
            ),
            (
                with_deletion[0].file,
                start,
                with_deletion[7].url,
                "intact",
                "absent",
                1,
                None,
            ),
            (
                with_deletion[0].file,
                end,
                with_deletion[8].url,
                "intact",
                "moved",
                len(with_deletion) - 8,
                start - end,
            ),
            (
                with_duplicate[0].file,
                size,
                with_duplicate[-1].url,
                "absent",
                "intact",
                1,
                None,
            ),
        ]
    )


def test_splitting_large_files_preserves_records_and_root_hash(
    spark, archive, tree, tmp_path
):
    assert plan_archive_splits(spark, str(archive), 150_000).rdd.getNumPartitions() > 20
    assert row_multiset(
        read_warc(spark, str(archive), 150_000).select("page_id", "url", "html")
    ) == row_multiset(PAGES)
    assert (
        FixityTree.build(spark, str(archive), str(tmp_path / "tree"), 150_000).root()
        == tree.root()
    )


@pytest.mark.parametrize("range_bytes", [999, 20_000, 70_001, 10**7])
@pytest.mark.parametrize("flips", [0, 4, 200])
def test_range_reads_match_full_scan_with_corruption_and_nested_archives(
    range_bytes, flips
):
    rng = random.Random(flips)
    nested = b"".join(gzip.compress(rng.randbytes(2000), mtime=0) for _ in range(80))
    payloads = [nested if i % 100 == 50 else rng.randbytes(3000) for i in range(300)]
    data = b"".join(
        gzip.compress(payload, compresslevel=0, mtime=0) for payload in payloads
    )
    for offset in rng.sample(range(len(data)), flips):
        data = flip_bit(data, offset)

    splits = [
        list(iter_members(io.BytesIO(data), offset, offset + range_bytes))
        for offset in range(0, len(data), range_bytes)
    ]
    all_members = list(iter_members(io.BytesIO(data)))
    assert [member for split in splits for member in split] == all_members
    assert sum(member.length for member in all_members) == len(data)
    assert flips or (
        len(all_members) == len(payloads)
        and max(map(len, splits)) <= range_bytes // 3000 + 23
    )


def test_compares_only_the_subtree_with_a_corrupt_record(
    spark, archive, tree, tmp_path, monkeypatch
):
    replica = shutil.copytree(archive, tmp_path / "replica")
    modify_file(replica / "part-00001.warc.gz", lambda data: flip_bit(data, 100_000))
    compared_counts = []
    original_differing = fixity._differing
    monkeypatch.setattr(
        fixity,
        "_differing",
        lambda df, *args: compared_counts.append(df.count())
        or original_differing(df, *args),
    )
    assert (
        compare_trees(
            tree, FixityTree.build(spark, str(replica), str(tmp_path / "tree"))
        ).count()
        == 1
    )
    assert sum(compared_counts) < len(PAGES) / 10


def test_identical_and_empty_replicas_have_no_findings(spark, frame, tree, output):
    assert compare_trees(tree, tree).isEmpty()
    assert write_warc(frame(SCHEMA), output).isEmpty()
    assert audit_replicas(spark, output, output).isEmpty()
