"""Predefined corpus jobs. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Tokenizer files are loaded from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment
variable. Jobs that write files take an ``output_folder``, which defaults to scratch space.
A ``.sql`` file named after a job defines its expected result in plain DuckDB SQL.
"""

import os
import zlib
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.llm.byte_pairs import decode_ids, encode_texts
from earlywarn.llm.exact_dedup import mark_exact_duplicates
from earlywarn.llm.jaccard_join import cluster_near_duplicates
from earlywarn.llm.line_dedup import drop_common_lines
from earlywarn.llm.manifest import build_manifest, verify_documents
from earlywarn.llm.mixing import assign_cyclic_weights, plan_mix
from earlywarn.llm.neighbours import find_nearest_neighbours
from earlywarn.llm.sentence_pieces import encode_pieces
from earlywarn.llm.spelling import group_variants, extract_words
from earlywarn.llm.token_counts import count_tokens
from earlywarn.llm.token_files import TokenFileReader, write_token_files
from earlywarn.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from earlywarn.llm.warc_reader import read_warc
from earlywarn.llm.warc_writer import write_warc
from earlywarn.llm.workers import make_batch_udf, from_list_array
from earlywarn.plans.outputs import resolve_output_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
BINARY_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 2
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
SOURCE_WEIGHTS = (5, 2, 1)
WARC_SPLIT_BYTES = 8 << 20


def token_counts(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 2,048-token context window."""
    documents = read_table(spark, data_folder, "documents")
    counts = count_tokens(
        documents, get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    documents = read_table(spark, data_folder, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def near_copies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_folder, "documents"))


def embedding_neighbours(spark: SparkSession, data_folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its top 20 neighbours by inner product among all others."""
    embeddings = read_table(spark, data_folder, "embeddings")
    return find_nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def exact_copies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and which member is kept."""
    return mark_exact_duplicates(read_table(spark, data_folder, "documents")).drop(
        "text_hash"
    )


def token_file_index(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's location, length and checksum."""
    folder = f"{resolve_output_folder(spark, output_folder)}/tokens"
    documents = read_table(spark, data_folder, "documents")
    write_token_files(
        documents,
        get_tokenizer_path(BINARY_TOKENIZER, tokenizer_folder),
        folder,
        END_OF_DOCUMENT_ID,
    )
    return TokenFileReader(spark, folder).summaries(
        _compute_checksums, "ids_crc32 bigint"
    )


def sentence_piece_ids(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, with round-trip and sentencepiece library parity checks."""
    return build_sentencepiece_table(
        read_table(spark, data_folder, "documents"), tokenizer_folder
    )


def web_archive_index(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, and read back an index of the records."""
    folder = f"{resolve_output_folder(spark, output_folder)}/archives"
    write_warc(read_table(spark, data_folder, "pages"), folder)
    records = read_warc(spark, folder, WARC_SPLIT_BYTES, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def common_line_removal(spark: SparkSession, data_folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned-text digest."""
    cleaned = drop_common_lines(read_table(spark, data_folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained without the labels of the ``held_out`` third."""
    documents = read_table(spark, data_folder, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def spelling_variants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each word with 5+ letters and 3+ occurrences to a much more frequent spelling at edit distance 1."""
    return group_variants(extract_words(read_table(spark, data_folder, "documents")))


def byte_pair_digests(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, and return its token count and digests of its ids and decoded text."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_folder)
    decoded = decode_ids(
        encode_texts(read_table(spark, data_folder, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_batch_udf(spark, _hash_token_ids, "string")("token_ids").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the root digest of the dataset and an inclusion proof for each document."""
    return build_manifest(read_table(spark, data_folder, "documents"))


def manifest_audit(
    spark: SparkSession, data_folder: str, manifest_folder: str
) -> DataFrame:
    """Verify each document against the manifest that ``dataset_manifest`` wrote to ``manifest_folder``."""
    manifest = spark.read.parquet(f"{manifest_folder}/result")
    return verify_documents(read_table(spark, data_folder, "documents"), manifest)


def train_toxicity_model(documents: DataFrame, data_folder: str) -> ToxicityModel:
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_folder, "labels").filter(
            ~_is_held_out()
        ),
    )


def build_sentencepiece_table(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    encoded = encode_pieces(
        documents, get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_folder)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def read_table(spark: SparkSession, data_folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_folder}/{table_name}.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ids = ids.astype("<u4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _hash_token_ids(token_ids: pa.ListArray) -> pa.Array:
    ids, offsets = from_list_array(token_ids)
    return pa.array(
        [
            sha256(ids[start:end].astype("<u4")).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
