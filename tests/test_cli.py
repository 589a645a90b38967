"""End-to-end CLI tests that run the pipeline stages on a small synthetic dataset."""

import json
import math

import pytest

from earlywarn.cli import main
from earlywarn.features.refresh import InstallmentProfiles
from earlywarn.plans.catalog import JOBS
from earlywarn.streaming.inbox import AlertInbox
from tests.helpers import (
    assert_row_contains,
    collect_column,
    collect_rows,
    write_input_tables,
)


def test_features_train_report_and_score_end_to_end(spark, tmp_path):
    train_rows = [
        {"sk_id_curr": n, "target": n % 2, "ext_source_1": 0.9 - 0.5 * (n % 2)}
        for n in range(300)
    ]
    test_rows = [
        {"sk_id_curr": 900, "ext_source_1": 0.9},
        {"sk_id_curr": 901, "ext_source_1": 0.4},
    ]
    requests = [
        {"request_id": n, "customer_id": customer_id}
        for n, customer_id in enumerate(["900", "901", "1"])
    ]
    data_dir = write_input_tables(
        tmp_path,
        application_train=train_rows,
        application_test=test_rows,
        score_requests=requests,
    )
    store_dir, model_dir, report_dir, scores_dir = (
        str(tmp_path / name) for name in ("store", "models", "report", "served")
    )

    main(["features", data_dir, store_dir, "--frozen"])
    main(
        [
            "train",
            store_dir,
            model_dir,
            "--tree-limit",
            "1",
            "--l1",
            "0",
            "--l2",
            "0",
            "--exclude-sensitive",
        ]
    )
    main(["report", model_dir, report_dir])
    main(
        [
            "score",
            f"{data_dir}/score_requests.parquet",
            store_dir,
            model_dir,
            scores_dir,
        ]
    )

    assert spark.read.parquet(f"{report_dir}/feature_dictionary").count() == 39 + 58
    low_risk_score, high_risk_score, unmatched_score = collect_column(
        spark.read.parquet(f"{scores_dir}/answers"), "historian_score", "request_id"
    )
    # One tree at a learning rate of 0.05 shifts the log-odds by 0.1.
    assert (low_risk_score, high_risk_score, unmatched_score) == (0.475, 0.525, None)

    main(
        [
            "run",
            "segment_performance",
            data_dir,
            report_dir,
            "--store-folder",
            store_dir,
            "--model-folder",
            model_dir,
        ]
    )
    assert (
        collect_column(spark.read.parquet(f"{report_dir}/result"), "auc", "attribute")
        == [1] * 6
    )
    with pytest.raises(SystemExit, match="does not take tree_limit"):
        main(["run", "segment_performance", data_dir, report_dir, "--tree-limit", "5"])


def test_refresh_applies_each_delivery_once(spark, tmp_path):
    payment = {
        "sk_id_curr": 1,
        "sk_id_prev": 1,
        "days_instalment": -9.0,
        "days_entry_payment": -6.0,
    }
    data_dir = write_input_tables(
        tmp_path,
        installments_payments=[payment, payment | {"days_entry_payment": math.nan}],
    )
    for delivery_id in ("1", "2", "2"):
        main(
            [
                "refresh",
                f"{data_dir}/installments_payments.parquet",
                f"{data_dir}/profiles",
                "--delivery",
                delivery_id,
            ]
        )
    (profile,) = collect_rows(InstallmentProfiles(spark, f"{data_dir}/profiles").read())
    assert_row_contains(profile, inst_count=4, inst_mean_delay=3, last_delivery=2)


def test_monitor_alerts_on_failed_debit(spark, tmp_path):
    event = {
        "timestamp": "2024-01-01T00:00:00Z",
        "customer_id": "A",
        "merchant_category": "DINING",
    }
    (tmp_path / "inbox").mkdir()
    line = json.dumps(
        event | {"amount": -5, "type": "DEBIT_FAILED_NSF", "balance_after": 1}
    )
    (tmp_path / "inbox" / "events.jsonl").write_text(line)
    main(
        [
            "monitor",
            *(str(tmp_path / name) for name in ("inbox", "output", "checkpoint")),
        ]
    )
    assert collect_column(
        AlertInbox(spark, str(tmp_path / "output")).stories(),
        "stream_zone",
        "customer_id",
    ) == [9]


def test_lists_and_runs_jobs(spark, data_folder, tmp_path, capsys):
    main(["jobs"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    main(["run", "frozen_category_codes", data_folder, str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {"result", "vocabulary"}
