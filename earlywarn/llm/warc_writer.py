"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Two extension fields, ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``, store the source table's page ids.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.files import create_file, create_output_folder
from earlywarn.llm.workers import map_batches
from earlywarn.operators.skew import broadcast_or_salted_join, prepare_build_side
from earlywarn.sources.storage import materialize, write_table

MANIFEST_FOLDER = "_archives"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 4


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. Null html is written as an empty payload and a null URL as
    ``about:blank``; characters not allowed in a header are percent-encoded. A page with a null id is always a
    response, and duplicate rows produce duplicate records. ``folder`` must be new or empty, and is complete once it
    contains the ``_archives`` table. All records are timestamped with ``captured_at``, which defaults to now.

    Empty input produces no archives, and other columns are ignored. A very large page is still a single record,
    which one task holds in memory during compression.
    """
    payload_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    # The hash disambiguates rows with the same id in the join key, and is much cheaper than the digest.
    payload_df = payload_df.withColumn("payload_hash", F.xxhash64("payload"))
    revisits = materialize(_find_revisits(payload_df, min_revisit_bytes), "revisits")
    records = payload_df.join(
        prepare_build_side(revisits), ["page_id", "payload_hash"], "left"
    ).drop("payload_hash")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, create_output_folder(pages.sparkSession, folder), date
    )
    return write_table(
        map_batches(
            records, write_partition, "file string, records bigint, bytes bigint"
        ),
        f"{folder}/{MANIFEST_FOLDER}",
    )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _find_revisits(payload_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate another page's payload. Compares by SHA-256, as SHA-1 is not collision-resistant."""
    eligible = payload_df.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(
        eligible.selectExpr("page_id", "payload_hash", "sha2(payload, 256) AS digest"),
        "payloads",
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    originals = materialize(
        id_ranges.filter("refers_to < last").drop("last"), "originals"
    )
    duplicates = broadcast_or_salted_join(digests, originals, "digest").filter(
        "page_id > refers_to"
    )
    return duplicates.select("page_id", "payload_hash", "refers_to").distinct()


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    first_page = next(pages, None)
    if first_page is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    bytes_written = 0
    with create_file(folder, file_name) as stream:
        for page in chain([first_page], pages):
            bytes_written += stream.write(
                gzip.compress(
                    _serialize_record(date, **page), COMPRESSION_LEVEL, mtime=0
                )
            )
            record_count += 1
    yield pa.RecordBatch.from_pylist(
        [{"file": file_name, "records": record_count, "bytes": bytes_written}]
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = payload_digest(payload)
    is_revisit = refers_to is not None
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, refers_to, digest),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": refers_to,
        }
    return _serialize_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _make_record_id(date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()
