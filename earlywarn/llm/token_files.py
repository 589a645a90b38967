"""Store a corpus as a single stream of token IDs in binary files, with random access to any token.

Each task writes one range of document IDs to one file, as a sequence of segments. The little-endian segment
layout is: the magic bytes ``TOKDAC01``; the document count and the number of leading documents with a null ID
(u32 each); the document IDs (i64); each document's end offset in tokens (u32); and the tokens as directly
addressable codes. The Parquet table ``_segments``, written last, indexes each segment's position in its file and
in the stream.
"""

import struct
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.functions.sql import derive_columns, literal
from earlywarn.llm import addressable_codes
from earlywarn.llm.addressable_codes import DirectlyAddressableCodes
from earlywarn.llm.documents import doc_id, text
from earlywarn.llm.files import (
    create_file,
    create_output_folder,
    open_file,
    to_qualified_uri,
)
from earlywarn.llm.json_tokenizer import JsonTokenizer
from earlywarn.llm.pretokens import TokenIdCache
from earlywarn.llm.workers import (
    from_list_array,
    coalesce_batches,
    map_batches,
    to_list_array,
)
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.sampling import uniform_sample
from earlywarn.operators.skew import (
    MAX_BOUNDARIES,
    broadcast_or_salted_join,
    with_bucket_index,
    get_shuffle_partitions,
)
from earlywarn.sources.storage import materialize, write_table

MAGIC = b"TOKDAC01"
SEGMENTS_FOLDER = "_segments"

# A segment is flushed after the batch that brings it to this many tokens, which bounds memory use per task.
SEGMENT_TOKENS = 1 << 20

# IDs sampled per file to choose the range boundaries: at most 34 MB with ``MAX_BOUNDARIES`` files.
IDS_PER_FILE = 64

_HEADER = struct.Struct("<8sII")
_SEGMENT_SCHEMA = (
    "shard bigint, file string, offset bigint, documents bigint, tokens bigint"
)


def write_token_files(
    documents_df: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_token_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> DataFrame:
    """Tokenize full texts, append ``eos_token_id`` to each, write them in ID order and return the segment index.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file, and ``folder`` must be new or empty. A null or empty text
    is written as just the EOS token. Rows with a null ID come first; rows with duplicate IDs are all written,
    ordered by text. Empty input produces no token files, and other columns are ignored. A very long text is encoded
    by a single task, using about 30 times its size in memory.
    """
    spark = documents_df.sparkSession
    encoder = spark.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_path).read_text("utf-8"), eos_token_id)
    )
    texts_df = documents_df.select(doc_id(), text().alias("text"))
    sorted_df = _partition_by_id_range(texts_df).sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_shard, encoder, create_output_folder(spark, folder), segment_tokens
    )
    segments_df = materialize(
        map_batches(sorted_df, write_partition, _SEGMENT_SCHEMA), "segments"
    )
    cumulative_df = with_running_totals(
        segments_df, [], ["offset"], {"end": "tokens"}, F.col("shard")
    )
    return write_table(
        cumulative_df.selectExpr(*segments_df.columns, "end - tokens AS start"),
        f"{folder}/{SEGMENTS_FOLDER}",
    )


class TokenFileReader:
    """Reader for the output folder of a completed ``write_token_files`` run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = to_qualified_uri(spark, folder)
        self.segments = spark.read.parquet(f"{folder}/{SEGMENTS_FOLDER}")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position in the stream, ``n_tokens`` and ``token_ids``."""
        return self.summaries(
            lambda token_ids, offsets: to_list_array(token_ids.view(np.int32), offsets),
            "token_ids array<int>",
        )

    def summaries(
        self, summarise: Callable[[np.ndarray, np.ndarray], pa.Array], column_ddl: str
    ) -> DataFrame:
        """Like ``documents``, but ``summarise`` computes the last column from each segment's token IDs and offsets."""
        # Index rows are tiny but expensive to process, so Spark must not coalesce their partitions.
        num_partitions = max(
            self.segments.sparkSession.sparkContext.defaultParallelism,
            self.segments.count() // 32,
        )
        read_partition = partial(_read_segments, self.folder, summarise)
        repartitioned_df = self.segments.repartition(num_partitions, "file", "offset")
        return map_batches(
            repartitioned_df,
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}",
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position`` in the stream. Out-of-range positions are dropped."""
        first_bin = f"start DIV {SEGMENT_TOKENS}"
        last_bin = f"(start + tokens - 1) DIV {SEGMENT_TOKENS}"
        segment_bins_df = self.segments.selectExpr(
            f"explode(sequence({first_bin}, {last_bin})) AS stretch",
            "struct(*) AS segment",
        )
        bins_df = materialize(
            segment_bins_df.groupBy("stretch").agg(
                F.collect_list("segment").alias("near")
            ),
            "stretches",
        )
        requests_df = positions_df.selectExpr("bigint(position) AS position").distinct()
        requests_df = requests_df.withColumn(
            "stretch", F.expr(f"position DIV {SEGMENT_TOKENS}")
        )
        matched_df = broadcast_or_salted_join(
            requests_df, bins_df, "stretch"
        ).selectExpr("position", "inline(near)")
        matched_df = matched_df.filter(
            "position BETWEEN start AND start + tokens - 1"
        ).orderBy("position")
        return map_batches(
            matched_df,
            partial(_read_tokens, self.folder),
            "position bigint, token_id bigint",
        )


class _CachingEncoder:
    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self.tokenizer = JsonTokenizer(tokenizer_json)
        self.end_id = eos_token_id

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = from_list_array(
            self._cache.ids(self.tokenizer.cut(batch["text"]))
        )
        ids_with_eos = to_list_array(
            np.insert(token_ids, offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(self.tokenizer.encode)


def _partition_by_id_range(df: DataFrame) -> DataFrame:
    """Range-partition by ``doc_id``. Spark's built-in range partitioning would rescan all texts to find the boundaries."""
    ids_df = df.select("doc_id").dropna()
    num_files = min(get_shuffle_partitions(df), MAX_BOUNDARIES)
    sampled_ids = np.unique(
        uniform_sample(
            ids_df, ["doc_id"], IDS_PER_FILE * num_files, ids_df.count()
        ).toArrow()["doc_id"]
    )
    boundaries = [
        int(chunk[0])
        for chunk in np.array_split(sampled_ids, num_files)[1:]
        if len(chunk)
    ]
    sharded_df = with_bucket_index(
        derive_columns(df, {"firsts": literal(boundaries)}),
        "shard",
        "firsts",
        "doc_id",
        len(boundaries),
    )
    return (
        sharded_df.drop("firsts")
        .repartitionById(len(boundaries) + 1, "shard")
        .drop("shard")
    )


def _write_shard(
    encoder: Broadcast,
    folder: str,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (encoder.value.encode(batch) for batch in batches)
    segments = coalesce_batches(
        encoded_batches, segment_tokens, lambda batch: len(batch["ids"].values)
    )
    first_segment = next(segments, None)
    if first_segment is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"tokens-{shard:06d}.dac"
    offset = 0
    index_rows = []
    with create_file(folder, file_name) as stream:
        for segment in chain([first_segment], segments):
            doc_ids, (token_ids, token_offsets) = segment["doc_id"], from_list_array(
                segment["ids"]
            )
            index_rows.append(
                dict(
                    shard=shard,
                    file=file_name,
                    offset=offset,
                    documents=len(doc_ids),
                    tokens=len(token_ids),
                )
            )
            offset += stream.write(
                _HEADER.pack(MAGIC, len(doc_ids), doc_ids.null_count)
            )
            offset += stream.write(
                doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
            )
            offset += stream.write(token_offsets[1:].astype("<u4").tobytes())
            offset += stream.write(addressable_codes.encode(token_ids))
    yield pa.RecordBatch.from_pylist(index_rows)


def _open_segment(
    file: pa.NativeFile, offset: int
) -> tuple[int, int, DirectlyAddressableCodes]:
    """Return a segment's document count, its number of null IDs and a reader for its tokens."""
    magic, num_docs, num_null_ids = _HEADER.unpack(file.read_at(_HEADER.size, offset))
    if magic != MAGIC:
        raise ValueError(f"no segment of tokens starts at byte {offset}")
    return (
        num_docs,
        num_null_ids,
        DirectlyAddressableCodes(file.read_at, offset + _HEADER.size + 12 * num_docs),
    )


def _read_segments(
    folder: str, summarise: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{segment['file']}") as file:
            num_docs, num_null_ids, codes = _open_segment(file, segment["offset"])
            index_bytes = file.read_at(12 * num_docs, segment["offset"] + _HEADER.size)
            offsets = np.insert(
                np.frombuffer(index_bytes, "<u4", num_docs, 8 * num_docs).astype(
                    np.int64
                ),
                0,
                0,
            )
            summary = summarise(codes.values(0, int(offsets[-1])), offsets)
        doc_ids = pa.array(
            np.frombuffer(index_bytes, "<i8", num_docs),
            mask=np.arange(num_docs) < num_null_ids,
        )
        columns = [doc_ids, segment["start"] + offsets[:-1], np.diff(offsets), summary]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "summary"])


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = []
        for (file_name, offset), requests in groupby(
            batch.to_pylist(), lambda row: (row["file"], row["offset"])
        ):
            with open_file(f"{folder}/{file_name}") as file:
                *_, codes = _open_segment(file, offset)
                token_ids += [
                    int(codes.values(row["position"] - row["start"], 1)[0])
                    for row in requests
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )
