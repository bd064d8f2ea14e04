"""Read and write WARC 1.1 archives in the standard layout of one gzip member per record.

Tasks stream the files through Arrow file systems, so the folder must be on a shared local mount, HDFS, S3 or GCS.
Files are read in byte-range splits, so a large file is processed by many tasks in parallel.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.runtime import materialize
from tidemill.sources.storage import Storage, open_file_system

RANGE_BYTES = 128 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BUFFER_BYTES, _READ_BYTES = 4 << 20, 8 << 10
_RECORDS_PER_BATCH = 1000

# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535


@dataclass(frozen=True)
class WarcRecord:
    """A record's ``headers``, keyed by lowercase name, and its content ``block``."""

    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class GzipMember:
    """A byte range of a file and the SHA-256 ``digest`` of its raw bytes. ``record`` is ``None`` if it is corrupt."""

    offset: int
    length: int
    digest: bytes
    record: WarcRecord | None


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder: one resource record per row, one file per partition.

    Headers for null values are omitted (``Content-Type`` for ``html``), and whitespace and control characters in URLs
    are percent-encoded. Files are renamed into place once complete, so a retried task overwrites its own output and a
    failed task leaves a hidden temporary file. Returns each ``file`` with its number of ``records`` and ``bytes``.
    """
    storage = Storage(pages.sparkSession)
    if storage.exists(folder):
        raise FileExistsError(folder)
    location = storage.absolute(folder)
    fs, root = open_file_system(location)
    fs.create_dir(root)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        fs, root = open_file_system(location)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for n_records, page in enumerate(chain([first_row], rows), start=1):
                record_id = uuid.uuid5(
                    uuid.NAMESPACE_URL, f"{date}/{file_name}/{n_records}/{page['url']}"
                )
                stream.write(
                    gzip.compress(
                        _build_resource_record(page, record_id, date),
                        compresslevel=3,
                        mtime=0,
                    )
                )
            file_size = stream.tell()
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "records": [n_records], "bytes": [file_size]}
        )

    files = pages.select("page_id", "url", "html").mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    return materialize(files)


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records with their ``file`` and ``offset``. A corrupt byte range yields a row with ``intact`` false."""

    def to_page_row(member: GzipMember) -> dict:
        if member.record is None:
            return {"offset": member.offset, "intact": False}
        headers = member.record.headers
        return {
            "offset": member.offset,
            "intact": True,
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers.get("warc-target-uri"),
            "html": (
                member.record.block.decode(errors="replace")
                if "content-type" in headers
                else None
            ),
        }

    schema = "offset bigint, intact boolean, page_id bigint, url string, html string"
    return scan_archive(spark, folder, to_page_row, schema, range_bytes)


def scan_archive(
    spark: SparkSession,
    folder: str,
    to_row: Callable[[GzipMember], dict],
    schema: str,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per gzip member, with its ``file`` and the ``schema`` columns produced by ``to_row``.

    Each task reads about ``range_bytes``; the split size does not affect the result.
    """
    location = Storage(spark).absolute(folder)
    output_schema = StructType.fromDDL(f"file string, {schema}")

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(location)
        for file_name, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{file_name}"), _BUFFER_BYTES
            ) as stream:
                rows = (
                    {"file": file_name, **to_row(member)}
                    for member in iter_members(stream, start, start + range_bytes)
                )
                for row_batch in batched(rows, _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        list(row_batch), to_arrow_schema(output_schema)
                    )

    return plan_archive_splits(spark, folder, range_bytes).mapInArrow(
        scan_splits, output_schema
    )


def plan_archive_splits(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return range-partitioned ``.warc.gz`` splits: a ``file`` relative to ``folder`` and a ``start`` byte offset."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    relative_path = F.col("path").substr(
        F.lit(len(Storage(spark).absolute(folder)) + 2), F.length("path")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)
    )
    splits = reader.load(folder).select(
        relative_path.alias("file"), F.explode(starts).alias("start"), "length"
    )
    split_size = F.least(F.col("length") - F.col("start"), F.lit(range_bytes))
    n_splits, total_bytes = splits.agg(
        F.count("*"), F.zeroifnull(F.sum(split_size))
    ).first()
    n_partitions = max(
        1,
        min(
            n_splits,
            max(total_bytes // range_bytes, spark.sparkContext.defaultParallelism),
        ),
    )
    return splits.select("file", "start").repartitionByRange(
        n_partitions, "file", "start"
    )


def iter_members(
    stream: BinaryIO, start: int = 0, end: int = sys.maxsize
) -> Iterator[GzipMember]:
    """Yield a file's gzip members and any corrupt byte ranges between them, without gaps.

    Within the file, ``start`` and ``end`` both advance to the next safe split boundary, so adjacent splits yield the
    same members as a single pass over the file.
    """
    file_size = stream.seek(0, io.SEEK_END)
    offset = prev_end = (
        _find_split_boundary(stream, start, min(end, file_size)) if start else 0
    )
    if offset >= end:
        return
    end = _find_split_boundary(stream, end, file_size)
    while offset < end:
        if (decompressed := _decompress_member(stream, offset)) is None:
            offset = _find_gzip_magic(stream, offset + 1, end)
            continue
        content, member_end = decompressed
        if prev_end < offset:
            yield _build_member(stream, prev_end, offset, None)
        yield _build_member(stream, offset, member_end, _parse_record(content))
        offset = prev_end = member_end
    if prev_end < end:
        yield _build_member(stream, prev_end, end, None)


def _build_resource_record(page: dict, record_id: uuid.UUID, date: str) -> bytes:
    block = (page["html"] or "").encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": None if page["html"] is None else "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(content: bytes) -> WarcRecord | None:
    """Parse a record; return ``None`` if its version line, content length or hex SHA-256 digest fails validation."""
    header_bytes, _, body = content.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(b"\r\n\r\n")
    if not version.startswith("WARC/") or headers.get("content-length") != str(
        len(block)
    ):
        return None
    digest_match = re.fullmatch(
        r"sha256:([0-9a-f]{64})", headers.get("warc-block-digest", "")
    )
    return (
        None
        if digest_match and digest_match[1] != hashlib.sha256(block).hexdigest()
        else WarcRecord(headers, block)
    )


def _decompress_member(stream: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """Return the content and end offset of the gzip member at ``offset``, or ``None`` if it is invalid or truncated."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return None
    return (
        (b"".join(parts), stream.tell() - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _find_split_boundary(stream: BinaryIO, offset: int, limit: int) -> int:
    """Return the start of the next run of valid members longer than a stored block, capped at ``limit``.

    A gzip file embedded in a record can appear verbatim in the archive, but never for more than one stored block.
    """
    while (candidate := _find_gzip_magic(stream, offset, limit)) < limit:
        run_end = candidate
        while decompressed := _decompress_member(stream, run_end):
            if (run_end := decompressed[1]) - candidate > _STORED_BLOCK_BYTES:
                return candidate
        offset = run_end + 1
    return limit


def _find_gzip_magic(stream: BinaryIO, offset: int, limit: int) -> int:
    for start in range(offset, limit, _READ_BYTES):
        stream.seek(start)
        if (
            match_idx := stream.read(_READ_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return start + match_idx
    return limit


def _build_member(
    stream: BinaryIO, start: int, end: int, record: WarcRecord | None
) -> GzipMember:
    digest = hashlib.sha256()
    for offset in range(stream.seek(start), end, _BUFFER_BYTES):
        digest.update(stream.read(min(_BUFFER_BYTES, end - offset)))
    return GzipMember(start, end - start, digest.digest(), record)
