"""Tests for the WARC reader and writer. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from earlywarn.llm import jobs
from earlywarn.llm.warc_reader import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    read_warc,
)
from earlywarn.llm.warc_writer import write_warc
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import collect_multiset, make_edge_case_rows, stored


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_expected_records(rows, min_bytes: int) -> Counter:
    first_id_by_payload, records = {}, Counter()
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = (
            page_id is not None and first_id != page_id and len(payload) >= min_bytes
        )
        records[
            page_id,
            len(payload),
            sha1_base32(payload),
            *(("revisit", first_id) if is_revisit else ("response", None)),
        ] += 1
    return records


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = "WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nWARC-Date:\r\n 2024-01-01T00:00:00Z\r\n"
    return gzip.compress(
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n",
        level,
    )


def read_record_offsets(content: bytes, split_bytes: int) -> list[int]:
    splits = (
        ArchiveReader(pa.BufferReader(content), "test").records(
            start, start + split_bytes
        )
        for start in range(0, len(content), split_bytes)
    )
    return [record.offset for records in splits for record in records]


@pytest.fixture(scope="module")
def members():
    """Return gzip members: regular records, plus uncompressed ones containing gzip magic bytes or a short or long nested archive."""
    random_bytes = random.Random(5).randbytes
    nested = [
        make_gzip_member(
            b"".join(make_gzip_member(random_bytes(2_000)) for _ in range(count)),
            level=0,
        )
        for count in (3, 40)
    ]
    return [
        make_gzip_member(b""),
        make_gzip_member(GZIP_MAGIC * 9, level=0),
        nested[0],
        make_gzip_member(random_bytes(70_000)),
        nested[1],
        make_gzip_member(b"end"),
    ]


@pytest.mark.parametrize("split", [997, 8_192, 50_000, 10**7])
def test_each_record_is_read_by_exactly_one_split(members, split):
    assert read_record_offsets(b"".join(members), split) == list(
        accumulate(map(len, members[:-1]), initial=0)
    )


def test_handles_split_boundary_inside_gzip_magic_bytes(members):
    assert read_record_offsets(b"".join(members[:2]), 1) == [0, len(members[0])]


@pytest.mark.parametrize("split", [100, 5_000, 10**7])
def test_corrupt_archive_raises(members, split):
    archive = b"".join(members[:3])
    for corrupt_archive in (
        archive[:-3],
        archive[:-9] + b"\0" * 9 + members[0],
        archive + gzip.compress(b"no record") + members[0],
    ):
        with pytest.raises(CorruptArchiveError):
            read_record_offsets(corrupt_archive, split)


@pytest.mark.parametrize(
    ("rows", "min_bytes"),
    [(make_edge_case_rows(), 0), (make_edge_case_rows(), 2), ([], 0)],
)
def test_round_trip(spark, tmp_path, rows, min_bytes):
    rows = rows and rows + [
        (n, "<p>\r\n\r\nWARC/1.1\r\n\r\n") for n in range(60, 0, -1)
    ]
    pages_df = create_local_table(
        spark, rows, "page_id bigint, html string"
    ).repartition(3)
    url_expr = "if(page_id = 1, 'http://a.example/é x\r\nWARC-Type: y', NULL) AS url"
    pages_df = pages_df.selectExpr("*", url_expr, "0 AS payload")
    output_dir = str(tmp_path / "with space, é and 100%")
    write_warc(pages_df, output_dir, min_bytes)
    records = read_warc(spark, output_dir, split_bytes=20_000).collect()

    actual = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert actual == build_expected_records(rows, min_bytes)
    payloads = {r.headers["warc-record-id"]: r.payload for r in records}
    restored = [
        (
            r.page_id,
            payloads[r.headers.get("warc-refers-to", r.headers["warc-record-id"])],
        )
        for r in records
    ]
    assert Counter(restored) == Counter(
        (page_id, (html or "").encode()) for page_id, html in rows
    )
    assert {r.url for r in records} <= {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y",
    }


def test_web_archive_index_job_matches_reference(spark, data_folder):
    result_df = jobs.web_archive_index(spark, data_folder)
    assert collect_multiset(result_df, *result_df.columns) == build_expected_records(
        stored(data_folder, "pages", "page_id", "html"), 0
    )
