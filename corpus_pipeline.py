"""Convert raw documents to token IDs for training: filter, deduplicate, mix and tokenize.

    python corpus_pipeline.py data/ corpus/

``data/`` must contain ``documents.parquet`` and ``labels.parquet``. Each stage writes a Parquet table that
the next stage reads.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earlywarn.llm import jobs
from earlywarn.llm.exact_dedup import drop_exact_duplicates
from earlywarn.llm.jaccard_join import drop_near_duplicates
from earlywarn.llm.mixing import assign_cyclic_weights, mix_sources
from earlywarn.llm.toxicity import drop_toxic
from earlywarn.plans.outputs import resolve_output_folder
from earlywarn.session import build_session
from earlywarn.sources.storage import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``data_folder``.

    Texts are scored without truncation. Null text is treated as empty, and duplicate rows are kept or dropped
    together. All columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(docs, data_folder))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_folder: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the one with the smallest ID.

    Texts are compared without truncation. Null text is treated as empty, null IDs sort last, and duplicate rows
    are kept once. All columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_folder: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents match at a Jaccard similarity threshold of 0.75 on five-word shingles. Texts are compared without
    truncation. Null and blank texts never match, and null IDs sort last. All columns are preserved regardless of
    name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight. Upsampled copies keep their ID.

    Null counts as its own source, null text has zero words, and long texts are never split. Duplicate rows are
    sampled together. All columns are preserved regardless of name, and empty input produces empty output.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Tokenize each input row into SentencePiece IDs, including upsampled copies.

    Null or empty text yields no tokens, and texts are never truncated. Extra columns are dropped, and empty input
    produces empty output.
    """
    return jobs.build_sentencepiece_table(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_folder``, writing each result under its stage name.

    Null and empty texts are deduplicated to a single document, and duplicate rows are handled like any other
    duplicates. Extra columns are preserved until the last stage, and empty input produces empty output.
    """
    output_root = resolve_output_folder(spark, output_folder)
    docs = jobs.read_table(spark, data_folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_folder), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    encoded = run(build_session("corpus-pipeline"), **vars(parser.parse_args()))
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
