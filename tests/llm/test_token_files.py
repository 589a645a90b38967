import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from earlywarn.llm import jobs
from earlywarn.llm.addressable_codes import DirectlyAddressableCodes, encode
from earlywarn.llm.token_files import TokenFileReader, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, stored
from tests.llm.test_token_counts import library


def build_expected_token_stream(rows, eos_id: int) -> list[tuple]:
    """Return (doc id, start offset, token ids) for each document, in stream order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    tokens = [[*library(jobs.BINARY_TOKENIZER)(text or ""), eos_id] for _, text in rows]
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, tokens), initial=0),
            tokens,
        )
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.integers(0, 2_000),
    strategies.integers(0, 32),
    strategies.integers(0, 99),
)
def test_codes_round_trip_for_any_range(length, bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(1 << bits, size=length) >> rng.integers(bits + 1, size=length)
    encoded = b"pad" + encode(values)
    codes = DirectlyAddressableCodes(
        lambda size, offset: encoded[offset : offset + size], 3
    )
    start, end = sorted(rng.integers(length + 1, size=2).tolist())
    assert codes.values(0, length).tolist() == values.tolist()
    assert codes.values(start, end - start).tolist() == values[start:end].tolist()
    with pytest.raises(IndexError):
        codes.values(length, 1)


def test_codes_are_compact_and_point_lookup_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000)
    encoded, read_sizes = encode(values), []
    codes = DirectlyAddressableCodes(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )
    max_value_index = int(np.flatnonzero(values == 50_000)[-1])
    assert codes.values(max_value_index, 1).tolist() == [50_000]
    assert (
        len(codes.levels) == 3
        and sum(read_sizes) < 200
        and len(encoded) < 1.3 * len(values)
    )


def test_edge_case_rows_round_trip_and_tokens_support_random_access(
    spark, tmp_path, many_slices
):
    output_dir = str(tmp_path / "with space")
    tokenizer_path = jobs.get_tokenizer_path(jobs.BINARY_TOKENIZER)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        segments_df = write_token_files(
            documents(spark, make_edge_case_rows()),
            tokenizer_path,
            output_dir,
            50_256,
            segment_tokens=1,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert segments_df.count() > segments_df.select("file").distinct().count() > 1

    reader = TokenFileReader(spark, output_dir)
    expected = build_expected_token_stream(make_edge_case_rows(), 50_256)
    assert (
        reader.documents()
        .select("doc_id", "start", "token_ids")
        .orderBy("start")
        .collect()
        == expected
    )
    stream = [token for *_, tokens in expected for token in tokens]
    positions_df = spark.range(-97, len(stream) + 200, 97).toDF("position")
    assert dict(reader.tokens_at(positions_df).collect()) == dict(
        list(enumerate(stream))[::97]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer_path, output_dir, 2)


@pytest.mark.parametrize(
    "ids",
    [[None, None], [2**63 - 1, 0, -(2**63), 2**63 - 2, None, -1]],
    ids=["none", "extreme"],
)
def test_null_and_extreme_doc_ids_are_written_in_order(spark, tmp_path, ids):
    rows = [(doc_id, f"text {index}") for index, doc_id in enumerate(ids)]
    write_token_files(
        documents(spark, rows),
        jobs.get_tokenizer_path(jobs.BINARY_TOKENIZER),
        str(tmp_path),
        2,
    )
    written_df = (
        TokenFileReader(spark, str(tmp_path))
        .documents()
        .select("doc_id", "start", "token_ids")
    )
    assert written_df.orderBy("start").collect() == build_expected_token_stream(rows, 2)


def test_write_token_files_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        jobs.get_tokenizer_path(jobs.BINARY_TOKENIZER),
        str(tmp_path),
        2,
    )
    assert TokenFileReader(spark, str(tmp_path)).documents().collect() == []


def test_job_returns_expected_offsets_lengths_and_checksums(spark, data_folder):
    expected = [
        (
            doc_id,
            start,
            len(tokens),
            zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
        )
        for doc_id, start, tokens in build_expected_token_stream(
            stored(data_folder, "documents", "doc_id", "text"), 2
        )
    ]
    assert sorted(jobs.token_file_index(spark, data_folder).collect()) == expected
