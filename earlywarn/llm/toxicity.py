"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

In labelled data some identity terms appear mostly in abusive text, so a naive classifier learns to treat the term
itself as toxic. To reduce this bias, every labelled sentence with an identity term is paired with counterfactuals
that substitute other identity terms, and score differences within a pair are penalised.

The model is an MLlib logistic regression on terms overrepresented in toxic texts. Each pair's feature difference
is added to the training set once per label, without the intercept. The combined loss of those two rows is
``2 log cosh(delta / 2)``, a smooth approximation of the absolute difference in log-odds.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlywarn.llm.counterfactuals import IDENTITY_TERMS, swap_identity_terms
from earlywarn.llm.documents import doc_id, text
from earlywarn.llm.shingles import compute_shingle_sets
from earlywarn.llm.terms import TermBatch
from earlywarn.llm.workers import make_batch_udf, map_batches
from earlywarn.operators.sampling import uniform_sample
from earlywarn.operators.skew import (
    broadcast_or_salted_join,
    prepare_build_side,
    salted_lookup_join,
)
from earlywarn.sources.storage import materialize

THRESHOLD = 0.7

# A marker term is assumed to be MARKER_RATIO times as frequent in toxic texts as in clean ones. Term counts update
# the prior log-odds MARKER_PRIOR, and terms whose posterior does not exceed MIN_MARKER_LOG_ODDS are dropped.
MARKER_RATIO = 20
MARKER_PRIOR = -7.0
MIN_MARKER_LOG_ODDS = -3.0

# Labelled texts whose word shingles reach this Jaccard similarity are near-duplicates and share a total weight of 1.
NEAR_DUPLICATE_THRESHOLD = 0.5
SHINGLE_WORDS = 5

_ROWS_PER_TASK = 10_000

# The intercept is fitted as a constant feature; a large value makes its ridge penalty negligible.
_BIAS_FEATURE_VALUE = 10.0

_EXAMPLE_SCHEMA = StructType().add("features", VectorUDT()).add("toxic", "boolean")
_WEIGHTED_EXAMPLE_SCHEMA = StructType([*_EXAMPLE_SCHEMA]).add("weight", "double")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity classifier.

    ``max_documents`` and ``max_pairs`` cap the uniform samples of labelled rows and of sentence pairs.
    ``pairing`` is the total weight of the pairs relative to that of the documents; 0 disables the pairing penalty.
    """

    max_documents: int = 30_000
    max_pairs: int = 100_000
    pairing: float = 1.0
    ridge: float = 0.01
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        log_odds = self.intercept + TermBatch(texts).weighed(
            pa.array(self.terms, pa.string()), np.array(self.weights)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a class-balanced model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Rows with a null id or label are ignored, and an id with both labels is treated as toxic. Every distinct sampled
    text is used without truncation. Duplicate rows and identical texts count once, and near-duplicates share a total
    weight of 1. If no term separates the classes, or a class is missing (e.g. empty input), the model scores every
    text 0.5 and so rejects none. Other columns are ignored.
    """
    examples = build_labelled_examples(documents, labels, training.max_documents)
    class_totals = dict(examples.groupBy("toxic").sum("weight").collect())
    markers = find_marker_terms(examples) if len(class_totals) == 2 else None
    if not markers:
        return ToxicityModel()

    total = sum(class_totals.values())
    balanced_weight = F.col("weight") * F.when(
        F.col("toxic"), total / 2 / class_totals[True]
    ).otherwise(total / 2 / class_totals[False])
    train_df = map_batches(
        examples, partial(_vectorize_examples, markers), _WEIGHTED_EXAMPLE_SCHEMA
    ).withColumn("weight", balanced_weight)
    if training.pairing:
        train_df = train_df.unionByName(
            _build_pair_examples(examples, markers, training, training.pairing * total)
        )
    train_df = materialize(
        train_df.withColumn("label", F.col("toxic").cast("double")), "features"
    )

    row_count, weight_sum = train_df.agg(F.count("*"), F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=training.ridge / weight_sum,
        tol=1e-4,
    )
    *weights, bias = estimator.fit(
        train_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
    ).coefficients.toArray()
    weights = np.array(weights) * markers["belief"].to_numpy()
    return ToxicityModel(
        tuple(markers["term"].to_pylist()),
        tuple(weights.tolist()),
        float(_BIAS_FEATURE_VALUE * bias),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text scores the same as
    text with no marker terms. A very long text is scored in a single task, using about 30 times its size in memory.
    Empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten; others are preserved.
    """
    scored = documents.withColumn("score", _score_column(documents, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with all columns preserved.

    Duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    return documents.where(_score_column(documents, model) < threshold)


def build_labelled_examples(
    documents: DataFrame, labels: DataFrame, most: int
) -> DataFrame:
    """Sample up to ``most`` labelled ids and return each distinct ``text`` and ``toxic`` with its ``weight``.

    Near-duplicates share a total weight of 1; otherwise every word of a heavily duplicated toxic text would look
    toxic. Texts are bucketed by label and minimum shingle hash, and count as near-duplicates only if they are similar
    enough to their bucket's representative.
    """
    spark = documents.sparkSession
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    doc_labels = materialize(
        doc_labels.join(
            documents.select(doc_id()).hint("merge"), "doc_id", "left_semi"
        ),
        "labels",
    )
    sampled_labels = materialize(
        uniform_sample(doc_labels, ["doc_id"], most, doc_labels.count()), "chosen"
    )
    texts = (
        documents.select(doc_id(), text().alias("text"))
        .join(prepare_build_side(sampled_labels), "doc_id")
        .drop("doc_id")
    )

    bucket_key = F.xxhash64(
        make_batch_udf(spark, _min_shingle_hashes, "bigint")("text"), "toxic"
    )
    hashed = materialize(
        texts.distinct().withColumns({"family": bucket_key, "name": F.md5("text")}),
        "texts",
    )
    buckets = hashed.groupBy("family").agg(
        F.min("name").alias("name"), F.count("*").alias("members")
    )
    representatives = materialize(buckets.where("members > 1").drop("members"), "heads")
    representative_texts = hashed.join(
        prepare_build_side(representatives), ["family", "name"]
    ).selectExpr("family", "text AS first")
    candidates = salted_lookup_join(
        hashed.join(prepare_build_side(representatives), "family", "left_semi"),
        representative_texts,
        "family",
    )
    matches = candidates.where(
        make_batch_udf(spark, _are_near_duplicates, "boolean")(
            F.struct("text", "first")
        )
    )
    duplicates = materialize(matches.select("family", "name"), "copies")
    duplicate_counts = materialize(
        broadcast_or_salted_join(
            duplicates, duplicates.groupBy("family").count(), "family"
        ),
        "shares",
    )
    weighted = hashed.join(
        prepare_build_side(duplicate_counts), ["family", "name"], "left"
    )
    return weighted.selectExpr("text", "toxic", "1 / coalesce(count, 1) AS weight")


def find_marker_terms(examples: DataFrame) -> pa.Table:
    """Collect each candidate toxicity marker ``term`` in the bounded sample, with its posterior probability ``belief``."""
    grouped_counts = map_batches(
        examples, _count_terms, "term string, toxic double, clean double"
    ).groupBy("term")
    term_counts = materialize(
        grouped_counts.agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        "terms",
    )
    toxic_total, clean_total = term_counts.selectExpr(
        "coalesce(sum(toxic), 0) + 1", "coalesce(sum(clean), 0) + 1"
    ).first()
    log_normalizer = math.log(
        (MARKER_RATIO * toxic_total + clean_total) / (toxic_total + clean_total)
    )
    log_odds = (
        MARKER_PRIOR
        + F.col("toxic") * math.log(MARKER_RATIO)
        - (F.col("toxic") + F.col("clean")) * log_normalizer
    )
    candidates = term_counts.withColumn("odds", log_odds).where(
        F.col("odds") > MIN_MARKER_LOG_ODDS
    )
    return (
        candidates.selectExpr("term", "1 / (1 + exp(-odds)) AS belief")
        .toArrow()
        .sort_by("term")
    )


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_batch_udf(
        documents.sparkSession, lambda texts: pa.array(model.scores(texts)), "double"
    )(text())


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, SHINGLE_WORDS)
    return pa.array(np.append(hashes, 0)[offsets[:-1]], mask=np.diff(offsets) == 0)


def _are_near_duplicates(pairs: pa.StructArray) -> pa.Array:
    sides = [compute_shingle_sets(texts, SHINGLE_WORDS) for texts in pairs.flatten()]
    shingle_sets = [
        [hashes[start:end] for start, end in pairwise(offsets)]
        for hashes, offsets in sides
    ]
    overlap = np.array(
        [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in zip(*shingle_sets)
        ]
    )
    return pa.array(
        overlap
        >= NEAR_DUPLICATE_THRESHOLD
        * (sum(np.diff(offsets) for _, offsets in sides) - overlap)
    )


def _build_pair_examples(
    examples: DataFrame,
    markers: pa.Table,
    training: TrainingConfig,
    total_weight: float,
) -> DataFrame:
    pairs = materialize(swap_identity_terms(examples, training.identity_terms), "pairs")
    pair_count = pairs.count()
    sampled_pairs = uniform_sample(pairs, pairs.columns, training.max_pairs, pair_count)
    differences = map_batches(
        sampled_pairs, partial(_vectorize_pair_differences, markers), _EXAMPLE_SCHEMA
    )
    row_weight = total_weight / (2 * max(min(pair_count, training.max_pairs), 1))
    return differences.withColumns(
        {"toxic": F.explode(F.lit([False, True])), "weight": F.lit(row_weight)}
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        weights = batch["weight"].to_numpy()
        terms, counts = TermBatch(batch["text"]).tallies(
            [weights * is_toxic, weights * ~is_toxic]
        )
        yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])


def _vectorize_examples(
    markers: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bias_entries = (
            np.arange(len(batch)),
            np.full(len(batch), len(markers)),
            np.full(len(batch), _BIAS_FEATURE_VALUE),
        )
        vectors = _to_sparse_vectors(
            batch["toxic"],
            len(markers) + 1,
            _weighted_term_counts(markers, batch["text"], 1),
            bias_entries,
        )
        yield vectors.append_column("weight", batch["weight"])


def _vectorize_pair_differences(
    markers: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _weighted_term_counts(
            markers, batch["sentence"], 1
        ), _weighted_term_counts(markers, batch["swapped"], -1)
        yield _to_sparse_vectors(
            pa.nulls(len(batch), pa.bool_()), len(markers) + 1, *entries
        )


def _weighted_term_counts(
    markers: pa.Table, texts: pa.Array, sign: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term counts scaled by ``belief``, so the ridge penalty shrinks low-confidence terms the most."""
    rows, columns, values = TermBatch(texts).counts(markers["term"].combine_chunks())
    return rows, columns, sign * values * markers["belief"].to_numpy()[columns]


def _to_sparse_vectors(
    labels: pa.Array,
    num_features: int,
    *entries: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Build MLlib sparse vectors from (row, column, value) entries, summing duplicate coordinates."""
    rows, columns, values = map(np.concatenate, zip(*entries))
    flat_indices, inverse = np.unique(
        rows * num_features + columns, return_inverse=True
    )
    offsets = np.searchsorted(
        flat_indices, np.arange(len(labels) + 1) * num_features
    ).astype(np.int32)
    vector_type = to_arrow_schema(_EXAMPLE_SCHEMA)[0].type
    field_arrays = [
        np.zeros(len(labels), np.int8),
        np.full(len(labels), num_features, np.int32),
        pa.ListArray.from_arrays(
            offsets,
            (flat_indices % num_features).astype(np.int32),
            vector_type["indices"].type,
        ),
        pa.ListArray.from_arrays(
            offsets,
            np.bincount(inverse, values).astype(float),
            vector_type["values"].type,
        ),
    ]
    return pa.record_batch(
        [pa.StructArray.from_arrays(field_arrays, fields=list(vector_type)), labels],
        _EXAMPLE_SCHEMA.names,
    )
