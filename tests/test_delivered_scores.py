"""Tests for the streaming job that scores incoming application files."""

import pytest
from pyspark.errors import StreamingQueryException

from earlywarn.cli import main
from earlywarn.features.store import FEATURES
from earlywarn.plans.ingest.jobs import ingest_application_files
from earlywarn.plans.scoring.jobs import score_delivered_applications
from earlywarn.sources.incremental import AppendTable, KeyedTable
from earlywarn.streaming import applications
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    connect_duckdb,
    index_by_key,
    make_decision_stumps,
    table,
    write_input_tables,
)

TREES = make_decision_stumps(
    historian=("ext_source_mean", 0.5, 0.9, 0.1),
    behavioral=("inst_mean_delay", 10, 0.1, 0.9),
)


def test_handles_corrections_late_arriving_files_and_crash_recovery(
    spark, tmp_path, monkeypatch
):
    """The files are synthetic. Applicant 7 pays late and appears only in the payment history until their file arrives."""
    payments = [{"sk_id_curr": 7, "days_instalment": -50, "days_entry_payment": -20}]
    train_rows = [{"sk_id_curr": 1, "target": 0, "code_gender": "F"}]
    data_dir = write_input_tables(
        tmp_path,
        application_train=train_rows,
        installments_payments=payments,
        expert_trees=TREES,
    )
    source_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("source", "output", "checkpoint")
    )

    def append_and_score(lines_by_file: dict[int, list[str]]) -> None:
        header = "SK_ID_CURR,REG_CITY_NOT_LIVE_CITY,EXT_SOURCE_1,CODE_GENDER"
        rows = [
            {"file_id": file_id, "csv_text": "\n".join([header, *lines])}
            for file_id, lines in lines_by_file.items()
        ]
        table(spark, "application_files", rows).write.parquet(source_dir, mode="append")
        main(
            [
                "score-deliveries",
                source_dir,
                data_dir,
                f"{data_dir}/expert_trees.parquet",
                output_dir,
                checkpoint_dir,
                "--tree-table",
            ]
        )

    def simulate_failure(*_):
        raise RuntimeError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(applications, "score_applicants", simulate_failure)
        append_and_score(
            {5: ["7,0,0.2,F", "7,0,0.8,X", "8,0,0.8,F", "9,0,0.8,F", ",0,0.8,F"]}
        )
    append_and_score({3: ["7,0,0.2,F"], 6: ["8,0,,F", "9,0,high,F"]})

    scores = index_by_key(
        KeyedTable.existing(spark, f"{output_dir}/scores", ["sk_id_curr"]).read(),
        "sk_id_curr",
    )
    assert scores.keys() == {7, 8, 9}
    assert_row_contains(
        scores[7],
        file_id=5,
        line_no=3,
        unseen_values=1,
        risk_score=0.82,
        risk_tier="CRITICAL",
    )
    assert_row_contains(
        scores[8], file_id=6, line_no=2, unseen_values=0, risk_hist=0.9, risk_score=0.18
    )
    assert_row_contains(
        scores[9],
        file_id=5,
        line_no=5,
        risk_score=0.1,
        recommended_action="Educational Outreach",
    )
    expected_quarantine = [
        {"file_id": 5, "line_no": 6, "text": ",0,0.8,F", "reason": "missing_required"},
        {"file_id": 6, "line_no": 3, "text": "9,0,high,F", "reason": "bad_number"},
    ]
    assert_same_rows(
        AppendTable(spark, f"{output_dir}/quarantine").read(), expected_quarantine
    )


def test_scoring_raises_without_training_applicants(spark, tmp_path):
    with pytest.raises(ValueError, match="no training applicants"):
        score_delivered_applications(
            spark, write_input_tables(tmp_path, expert_trees=TREES)
        )
