"""Tests for the toxicity classifier. All sentences, including the abusive ones, are synthetic."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from earlywarn.llm import jobs
from earlywarn.llm.counterfactuals import swap_identity_terms
from earlywarn.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    build_labelled_examples,
    find_marker_terms,
    score_toxicity,
)
from earlywarn.operators.reshape import create_local_table
from tests.brute_force import pairwise_auc, sigmoid
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
)

GROUPS = [("martians", "venusians", "jovians")]


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, toxic int")


def test_identity_swap_replaces_whole_words_one_term_at_a_time(spark):
    texts_df = create_local_table(
        spark,
        [("No one. A Woman met women!\nA womanly mention.",), (None,)],
        "text string",
    )
    assert sorted(swap_identity_terms(texts_df).collect()) == [
        ("A Woman met women!", "A Woman met men!"),
        ("A Woman met women!", "A man met women!"),
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(spark):
    """One identity term appears only in abusive texts, some of which have no other toxic marker."""
    rng = random.Random(4)
    insults = ["nitwits", "dunces", "buffoons"]
    toxic_texts = [
        f"{generate_text(n, 6)} martians are {rng.choice(insults) if n % 4 else generate_text(-n, 1)}."
        for n in range(120)
    ]
    benign_texts = [
        f"{generate_text(n, 6)} {rng.choice(['jovians', 'people'])} are {generate_text(-n, 1)}."
        for n in range(120, 700)
    ]
    corpus_df = documents(
        spark, [*enumerate(toxic_texts + benign_texts), *make_edge_case_rows()]
    )
    edge_case_labels = [
        (None, 1),
        (9_000, 0),
        (9_001, None),
        (9_101, 0),
        (0, 0),
        (123_456, 1),
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n < 120)) for n in range(700)] + edge_case_labels
    )

    neutral_texts = pa.array(["Many Martians live here.", "Many Venusians live here."])
    baseline_scores = fit_toxicity(
        corpus_df, labels_df, TrainingConfig(pairing=0)
    ).scores(neutral_texts)
    model = fit_toxicity(corpus_df, labels_df, TrainingConfig(identity_terms=GROUPS))
    paired_scores = model.scores(neutral_texts)
    assert baseline_scores[0] > 0.7 > paired_scores[0]
    assert (
        abs(paired_scores[0] - paired_scores[1])
        < abs(baseline_scores[0] - baseline_scores[1]) / 2
    )
    assert (
        min(
            model.scores(
                pa.array(
                    [
                        "Venusians are nitwits.",
                        "“Buffoons!”",
                        f"{generate_text(0, 50)} DUNCES",
                    ]
                )
            )
        )
        > 0.7
    )


def test_scores_every_row_using_only_its_text(spark):
    model = ToxicityModel(("nitw", "dunce$"), (9.0, 9.0), -3.0)
    rows = [
        *make_edge_case_rows(),
        (1, "a nitwit"),
        (2, "dunces"),
        (3, generate_text(0, 2_000) + " dunce" * 3),
    ]
    corpus_df = documents(spark, rows)
    scored_rows = score_toxicity(corpus_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.predicted} == {1, 3}
    assert all(
        row.score == pytest.approx(1 / (1 + np.exp(3)))
        for row in scored_rows
        if not row.predicted
    )
    filtered_df = drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert set(
        collect_multiset(corpus_df, "doc_id") - collect_multiset(filtered_df, "doc_id")
    ) == {(1,), (3,)}


def test_threshold_is_inclusive_and_empty_input_returns_empty_output(spark):
    default_model = ToxicityModel()
    single_row_df = documents(spark, [(1, "a")])
    assert collect_multiset(
        score_toxicity(single_row_df, default_model, threshold=0.5),
        "score",
        "predicted",
    ) == {(0.5, 1): 1}
    assert drop_toxic(single_row_df, default_model, threshold=0.5).isEmpty()
    assert score_toxicity(documents(spark, []), default_model).isEmpty()


def test_downweights_near_duplicates_but_not_texts_with_shared_footer(spark):
    footer_texts = [
        f"{generate_text(n, 40)} {generate_text(-9, 20)}" for n in range(1_000)
    ]
    near_duplicates = [f"{generate_text(-8, 200)} {n}" for n in range(4)]
    corpus_df = documents(
        spark, list(enumerate(footer_texts + near_duplicates + near_duplicates))
    )
    examples_df = build_labelled_examples(
        corpus_df, make_labels_df(spark, [(n, 0) for n in range(1_008)]), most=2_000
    )
    assert collect_multiset(examples_df, "text", "weight") == {
        (text, 1): 1 for text in footer_texts
    } | {(t, 0.25): 1 for t in near_duplicates}


def test_fit_minimizes_log_loss_with_pairing_and_ridge_penalties(spark):
    """Compare the fit with a reference Newton solver on single-sentence texts with noisy labels."""
    rng = random.Random(2)
    endings = [
        ["martians are dunces", "martians are here", "what dunces"],
        ["jovians are here", "all are here"],
    ]
    texts = [
        f"{generate_text(n, 8)} {rng.choice(endings[n >= 40 and n % 150 > 0])}"
        for n in range(600)
    ]
    y_true = np.array([n < 40 or n % 97 == 0 for n in range(600)], float)
    corpus_df = documents(spark, list(enumerate(texts)))
    labels_df = make_labels_df(spark, list(enumerate(map(int, y_true))))
    config = TrainingConfig(pairing=0.2, ridge=2.0, identity_terms=GROUPS)
    model = fit_toxicity(corpus_df, labels_df, config)
    term_weights = dict(
        zip(
            *find_marker_terms(build_labelled_examples(corpus_df, labels_df, 600))
            .to_pydict()
            .values()
        )
    )

    def featurize(text: str) -> np.ndarray:
        words = [f"{word}$" for word in text.split()]
        counts = [
            term_weight * sum(word.startswith(term) for word in words)
            for term, term_weight in term_weights.items()
        ]
        return np.append(np.array(counts) * np.sqrt(100 / (len(words) + 100)), 10)

    features = np.array(list(map(featurize, texts)))
    swaps = [
        (text, a, b)
        for text in texts
        for a in GROUPS[0]
        for b in GROUPS[0]
        if a in text and a != b
    ]
    pair_diffs = np.array(
        [featurize(text) - featurize(text.replace(a, b)) for text, a, b in swaps]
    )
    sample_weights = 300 / np.where(y_true, y_true.sum(), 600 - y_true.sum())
    pair_weight = config.pairing * 600 / len(pair_diffs)
    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        pair_probs = sigmoid(pair_diffs @ coefs)
        gradient = features.T @ (
            sample_weights * (probs - y_true)
        ) + pair_weight * pair_diffs.T @ (pair_probs - 0.5)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        hessian += (
            pair_weight * (pair_diffs.T * pair_probs * (1 - pair_probs)) @ pair_diffs
        )
        coefs -= np.linalg.solve(
            hessian + config.ridge * np.eye(len(hessian)),
            gradient + config.ridge * coefs,
        )
    assert "martians$" in term_weights
    np.testing.assert_allclose(
        model.scores(pa.array(texts)), sigmoid(features @ coefs), atol=0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, data_folder, tmp_path):
    shutil.copy(f"{data_folder}/documents.parquet", tmp_path)
    labels = stored(data_folder, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, toxic in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert flipped_labels != labels
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)),
        jobs.toxicity_scores(spark, data_folder),
    )


def test_single_class_training_data_yields_neutral_scores(spark):
    model = fit_toxicity(
        documents(spark, make_edge_case_rows()), make_labels_df(spark, [(9_005, 1)])
    )
    assert model.scores(pa.array(["", "a"])).tolist() == [0.5, 0.5]


def test_job_is_accurate_on_held_out_documents(spark, data_folder):
    labels = dict(stored(data_folder, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data_folder).collect()
    assert len(rows) == len(stored(data_folder, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )

    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out]
    ).T
    assert pairwise_auc([row.score for row in held_out], y_true) > 0.9
    assert y_pred[y_true == 1].mean() > 0.7 and y_pred[y_true == 0].mean() < 0.02
