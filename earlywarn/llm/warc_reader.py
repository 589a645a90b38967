"""A splittable reader for WARC archives with one gzip member per record. No index is required.

Archives are split into byte ranges. Each task scans its split for the gzip magic bytes, validates candidates by
decompressing them and parsing their headers, and reads every record that starts in the split, even if it ends
beyond it.

A payload may itself be an archive that gzip stored uncompressed, in which case its nested members look valid.
Stored blocks are at most 65,535 bytes long, so a candidate is accepted only if contiguous valid members extend
beyond that length or reach the end of the file.
"""

import re
import string
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earlywarn.llm.files import open_file
from earlywarn.llm.warc_writer import payload_digest
from earlywarn.llm.workers import BATCH_BYTES, map_batches

SPLIT_BYTES = 32 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10
_HEADER_TERMINATOR = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an expected record boundary."""


class WarcRecord(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    payloads: bool = True,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one row per record, regardless of split size.

    Columns: ``file``, ``offset``, ``record_type``, ``url``, ``page_id``, ``refers_to``, ``payload_bytes``,
    ``payload_digest``, ``headers`` keyed by lower-case name and, if ``payloads`` is true, the ``payload`` without
    HTTP headers. Size and digest are computed from the payload; revisit records have no payload and report the values
    in their headers. Missing fields are null. A corrupt archive fails the job instead of silently dropping records.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    split_starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = listing.where("length > 0").select(
        F.col("_metadata.file_path").alias("file"), split_starts.alias("start")
    )
    repartitioned = splits.repartition(max(splits.count(), 1))
    records = map_batches(
        repartitioned,
        partial(_read_splits, split_bytes, payloads),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )
    return records.selectExpr(
        "file",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
        "try_cast(headers['warc-refers-to-page-id'] AS bigint) AS refers_to",
        "payload_bytes",
        "payload_digest",
        "headers",
        *["payload"] * payloads,
    )


class ArchiveReader:
    """A buffered reader for an open archive, which issues a few large requests to remote storage."""

    def __init__(self, file: pa.NativeFile, name: str):
        self.file = file
        self.name = name
        self.size = file.size()
        self.window, self.window_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, end)``."""
        end = min(end, self.size)
        pos = (
            next(filter(self._is_boundary, self._candidates(start, end)), None)
            if start
            else 0
        )
        if pos is None:
            return
        while pos < end:
            record = self._record_at(pos)
            yield record
            pos = record.end
        # Corruption just past this split would make the next task skip valid records. Only this task can detect it.
        self._check_boundary(pos)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for pos in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                pos, min(_INFLATE_BYTES, end - pos) + len(GZIP_MAGIC) - 1
            )
            yield from (pos + match.start() for match in re.finditer(GZIP_MAGIC, chunk))

    def _is_boundary(self, offset: int) -> bool:
        try:
            self._check_boundary(offset)
        except CorruptArchiveError:
            return False
        return True

    def _check_boundary(self, offset: int) -> None:
        pos = offset
        while pos < self.size and pos - offset <= _MAX_STORED_BLOCK_BYTES:
            pos = self._record_at(pos).end

    def _record_at(self, offset: int) -> WarcRecord:
        content, end = self._inflate(offset)
        raw_headers, _, body = content.partition(_HEADER_TERMINATOR)
        headers = _parse_headers(raw_headers)
        is_well_formed = (
            raw_headers.startswith(b"WARC/")
            and REQUIRED_FIELDS <= headers.keys()
            and body.endswith(_HEADER_TERMINATOR)
        )
        if not is_well_formed or _parse_int(headers["content-length"]) != len(
            body
        ) - len(_HEADER_TERMINATOR):
            raise CorruptArchiveError(
                f"the gzip member at byte {offset} of {self.name} is not one WARC record"
            )
        return WarcRecord(offset, end, headers, body[: -len(_HEADER_TERMINATOR)])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress a gzip member, verifying its checksum, and return its content and end offset."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        pos = offset
        while not decompressor.eof:
            compressed = self._read(pos, _INFLATE_BYTES)
            if not compressed:
                raise CorruptArchiveError(
                    f"the gzip member at byte {offset} of {self.name} is cut off"
                )
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid gzip member at byte {offset} of {self.name}"
                ) from error
            pos += len(compressed)
        return b"".join(chunks), pos - len(decompressor.unused_data)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < self.window_at or min(
            offset + size, self.size
        ) > self.window_at + len(self.window):
            self.window, self.window_at = (
                self.file.read_at(min(_READ_BYTES, self.size - offset), offset),
                offset,
            )
        return self.window[offset - self.window_at : offset - self.window_at + size]


def _read_splits(
    split_bytes: int, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        name, start = split["file"], split["start"]
        with open_file(quote(name, safe=string.punctuation)) as file:
            for record in ArchiveReader(file, name).records(start, start + split_bytes):
                size, digest, payload = _extract_payload(record)
                values = (
                    name,
                    record.offset,
                    record.headers,
                    size,
                    digest,
                    payload if payloads else None,
                )
                rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _extract_payload(record: WarcRecord) -> tuple[int | None, str | None, bytes | None]:
    http_headers, payload = b"", record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = record.block.partition(_HEADER_TERMINATOR)
    if record.headers["warc-type"] != "revisit":
        return len(payload), payload_digest(payload), payload
    declared_digest = record.headers.get("warc-payload-digest", "").removeprefix(
        "sha1:"
    )
    return (
        _parse_int(_parse_headers(http_headers).get("content-length", "")),
        declared_digest or None,
        None,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(value: str) -> int | None:
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None
