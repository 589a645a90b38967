import math
import random

import pytest

from earlywarn.features import (
    application,
    bureau,
    cards,
    composites,
    installments,
    pos_loans,
    store,
)
from earlywarn.features.diagnostics import (
    compute_null_rates,
    compute_dataset_shift,
    compute_history_quantiles,
)
from earlywarn.features.refresh import InstallmentProfiles
from earlywarn.features.routing import SENSITIVE_FEATURES, route_features
from earlywarn.functions.sql import derive_columns
from earlywarn.plans.features import jobs
from earlywarn.sources.tables import Tables
from tests.helpers import (
    assert_close,
    assert_row_contains,
    assert_same_rows,
    collect_column,
    run_reference_sql,
    index_by_key,
    collect_rows,
    table,
    write_input_tables,
)


def compute_application_features(spark, formulas, **columns) -> dict[str, list]:
    """Evaluate the formulas on applicants given as lists of column values and return one list per feature."""
    records = [
        dict(zip(columns, values), sk_id_curr=n)
        for n, values in enumerate(zip(*columns.values()))
    ]
    rows = index_by_key(
        derive_columns(table(spark, "application_test", records), formulas),
        "sk_id_curr",
    )
    return {name: [rows[n][name] for n in range(len(records))] for name in formulas}


def payments(customer_id, delays, **overrides):
    """Build one installment payment record per delay, oldest first."""
    return [
        {
            "sk_id_curr": customer_id,
            "sk_id_prev": 1,
            "days_instalment": day,
            "days_entry_payment": None if delay is None else day + delay,
            **overrides,
        }
        for day, delay in zip(range(-30 * len(delays), 0, 30), delays)
    ]


class TestApplicationForm:
    def test_employment_features(self, spark):
        actual = compute_application_features(
            spark,
            application.EMPLOYMENT,
            days_birth=[-9_999] * 3,
            days_employed=[-1_000, 500, None],
        )
        assert actual["employment_gap"] == [1, 0, 0]
        assert actual["employed_to_age_ratio"] == [0.1, 0, None]

    def test_age_band_boundaries_are_exclusive(self, spark):
        actual = compute_application_features(
            spark,
            application.AGE_BANDS,
            days_birth=[-10_949, -10_950, -20_075, -20_076, None],
        )
        assert actual["young_borrower"] == [1, 0, 0, 0, 0]
        assert actual["senior_borrower"] == [0, 0, 0, 1, 0]

    def test_external_score_stats(self, spark):
        scores = {
            "ext_source_1": [0.2, 0.5, None],
            "ext_source_2": [0.4, None, None],
            "ext_source_3": [0.6, None, None],
        }
        expected = {
            "ext_source_mean": [0.4, 0.5, None],
            "ext_source_std": [0.2, None, None],
            "ext_source_min": [0.2, 0.5, None],
            "ext_source_product": [0.048, None, None],
            "missing_ext_sources": [0, 2, 3],
        }
        assert_close(
            compute_application_features(
                spark, application.EXTERNAL_SCORE_STATS, **scores
            ),
            expected,
        )

    def test_night_application_flag(self, spark):
        actual = compute_application_features(
            spark,
            application.APPLICATION_TIMING,
            hour_appr_process_start=[8, 9, 20, 21, None],
        )
        assert actual["night_application"] == [1, 0, 0, 1, 0]

    def test_asset_ownership_requires_exact_flag_match(self, spark):
        actual = compute_application_features(
            spark,
            application.ASSET_OWNERSHIP,
            flag_own_car=["Y", "y", "Y "],
            flag_own_realty=["Y", "Y", None],
        )
        assert actual["asset_ownership_score"] == [2, 1, 0]


class TestHistories:
    def test_aggregates_monthly_balances(self, spark):
        balances = [
            {"sk_id_bureau": 1, "months_balance": -n, "status": s}
            for n, s in enumerate("01C3X05")
        ]
        (row,) = collect_rows(
            bureau.aggregate_monthly_balances(table(spark, "bureau_balance", balances))
        )
        assert_row_contains(
            row,
            overdue_months=3,
            bad_months=2,
            total_months=7,
            overdue_ratio=0.375,
            recent_overdue_months=2,
        )

    def test_credit_with_null_values_has_zero_sums_and_null_mean(self, spark):
        credits_df = table(spark, "bureau", [{"sk_id_curr": 1, "sk_id_bureau": 1}])
        (row,) = collect_rows(
            bureau.bureau_features(credits_df, table(spark, "bureau_balance", []))
        )
        assert_row_contains(
            row, bureau_sum_debt=0.0, bureau_bad_months=0, bureau_overdue_ratio=None
        )

    def test_installment_features(self, spark):
        records = (
            payments(1, [2, -2, None])
            + payments(2, [3])
            + payments(3, [0] * 4 + [4] * 12)
        )
        actual = index_by_key(
            installments.installment_features(
                table(spark, "installments_payments", records)
            ),
            "sk_id_curr",
        )
        assert_row_contains(
            actual[1],
            inst_count=3,
            inst_mean_delay=0,
            inst_late_ratio=1 / 3,
            inst_std_delay=math.sqrt(8),
        )
        assert_row_contains(
            actual[2],
            inst_std_delay=None,
            payment_timing_erraticism=0,
            inst_shortfall_sum=0,
        )
        assert_row_contains(
            actual[3],
            inst_mean_delay=3,
            recent_mean_delay=4,
            bill_drift_velocity=1,
            recent_late_ratio=1,
        )

    def test_recent_card_window_counts_rows_across_all_cards(self, spark):
        balances = [
            {
                "sk_id_curr": 1,
                "sk_id_prev": card_id,
                "months_balance": -months_ago,
                "amt_balance": 99.0 * (months_ago == 4),
            }
            for card_id in (1, 2)
            for months_ago in (1, 2, 3, 4)
        ]
        (row,) = collect_rows(
            cards.card_features(table(spark, "credit_card_balance", balances))
        )
        assert_row_contains(
            row,
            recent_avg_bal=0,
            cc_avg_balance=24.75,
            liquidity_momentum=-0.2475,
            recent_avg_util=None,
        )

    def test_short_loan_histories_have_no_trend(self, spark):
        balances = [
            {"sk_id_curr": 1, "months_balance": -n, "sk_dpd": n} for n in range(6)
        ] + [{"sk_id_curr": 2}]
        features_df = pos_loans.pos_features(table(spark, "pos_cash_balance", balances))
        assert collect_column(features_df, "dpd_velocity", "sk_id_curr") == [0, None]


class TestComposites:
    def test_risk_zone_boundaries(self, spark):
        points = [
            (0.33, 0.0),
            (0.34, 0.05),
            (0.66, 0.06),
            (0.67, 0.0),
            (0.67, 0.01),
            (0.67, 0.06),
        ]
        schema = {"id": "int", "v": "double", "a": "double"}
        df = table(
            spark,
            schema,
            [{"id": n, "v": v, "a": a} for n, (v, a) in enumerate(points)],
        )
        assert collect_column(
            derive_columns(df, {"zone": composites.risk_zone_expr("v", "a")}),
            "zone",
            "id",
        ) == [0, 4, 5, 6, 7, 8]

    def test_missing_signals_are_skipped_and_frozen_bounds_do_not_clip(self, spark):
        schema = {"dataset": "string", "dpd_velocity": "double"}
        rows = [("train", 0.0), ("train", 10.0), ("test", 20.0)]
        signals_df = table(spark, schema, [dict(zip(schema, row)) for row in rows])
        bounds = composites.fit_composite_bounds(signals_df)
        per_dataset_df, frozen_df = (
            composites.add_composite_scores(signals_df, bounds, fit_on)
            for fit_on in (None, "train")
        )
        assert_close(
            collect_column(per_dataset_df, "stress_score", "dpd_velocity"), [0, 0.25, 0]
        )
        assert_close(
            collect_column(frozen_df, "risk_velocity", "dpd_velocity"), [0, 1, 2]
        )


class TestFeatureStore:
    def test_retains_applicant_without_history(self, spark, tmp_path):
        applicant = {"sk_id_curr": 1, "target": 0, "reg_city_not_live_city": 0}
        features_df = store.build_features(
            Tables(spark, write_input_tables(tmp_path, application_train=[applicant]))
        )
        (row,) = collect_rows(features_df)
        assert (
            list(row) == [*store.NON_FEATURE_COLUMNS, *store.FEATURES]
            and len(store.FEATURES) == 101
        )
        assert [row[name] for name in store.BASE_FEATURES[34:]] == [None] * 63
        assert [row[name] for name in composites.FEATURES] == [0, 0, 0, 0]

        null_rates = index_by_key(
            compute_null_rates(features_df), "dataset", "column_name"
        )
        assert len(null_rates) == 103 + 102
        assert_row_contains(
            null_rates["train", "inst_count"], row_count=1, null_count=1, null_rate=1
        )
        assert_row_contains(
            null_rates["test", "inst_count"],
            row_count=0,
            null_count=0,
            null_rate=None,
            mean_null_rate=None,
        )
        assert_row_contains(
            index_by_key(compute_dataset_shift(features_df), "feature")["owns_car"],
            train_mean=0,
            test_null_rate=None,
        )

    def test_frozen_scores_require_training_data(self, spark, tmp_path):
        input_dir = write_input_tables(
            tmp_path, application_test=[{"sk_id_curr": 1, "reg_city_not_live_city": 0}]
        )
        with pytest.raises(ValueError, match="no scaling bounds for 'train'"):
            jobs.frozen_stress_score(spark, input_dir)

    def test_test_only_build_can_use_training_encodings_and_bounds(
        self, spark, tmp_path
    ):
        input_dir = write_input_tables(
            tmp_path,
            application_train=[
                {"sk_id_curr": 1, "code_gender": "F"},
                {"sk_id_curr": 2, "code_gender": "M"},
            ],
            application_test=[{"sk_id_curr": 3, "code_gender": "M"}],
            installments_payments=payments(2, [1, 0]) + payments(3, [1]),
        )
        (row,) = collect_rows(
            store.build_features(Tables(spark, input_dir), ["test"], fit_on="train")
        )
        assert (row["code_gender"], row["stress_score"]) == (
            1,
            pytest.approx(0.2 * 1 / 0.5),
        )

    def test_accepts_any_document_flags_but_requires_other_columns(
        self, spark, tmp_path
    ):
        application_df = table(
            spark, "application_train", [{"sk_id_curr": 1, "flag_document_2": 1}]
        )
        application_df = derive_columns(
            application_df.drop("flag_document_9", "officer_note"),
            {"FLAG_DOCUMENT_21": "1L"},
        )
        application_df.write.parquet(str(tmp_path / "application_train.parquet"))
        application_df.drop("amt_credit").write.parquet(
            str(tmp_path / "application_test.parquet")
        )
        tables = Tables(spark, str(tmp_path))
        assert_row_contains(
            collect_rows(
                application.build_application_features(tables.applicants(["train"]))
            )[0],
            total_docs_provided=2,
        )
        with pytest.raises(
            ValueError, match="application_test lacks the column.* amt_credit"
        ):
            tables.applicants(["test"])

    def test_aligns_test_table_to_train_schema(self, spark, tmp_path):
        spark.sql(
            "SELECT 1 AS sk_id_curr, 0 AS target, 2D AS a, 3D AS b"
        ).write.parquet(str(tmp_path / "train"))
        spark.sql("SELECT 9 AS extra, 4 AS b, 2 AS sk_id_curr").write.parquet(
            str(tmp_path / "test")
        )
        row = index_by_key(
            store.read_feature_store(spark, str(tmp_path)), "sk_id_curr"
        )[2]
        assert_close(row, {"sk_id_curr": 2, "target": None, "a": None, "b": 4.0})

    def test_rejects_unknown_features(self, spark):
        with pytest.raises(ValueError, match="shoe_size"):
            store.build_features(Tables(spark, "unused"), features=["shoe_size"])


class TestRouting:
    def test_expert_feature_lists(self):
        historian, behavioral = route_features(store.FEATURES).values()
        assert (len(historian), len(behavioral)) == (46, 58)
        assert {*historian, *behavioral} == set(store.FEATURES)
        shared = [name for name in historian if name in behavioral]
        assert shared == [
            "bureau_avg_overdue_days",
            "bureau_max_overdue_days",
            "bureau_max_amt_overdue",
        ]
        assert historian[32:35] == [
            "bureau_credit_enddate_mean",
            "days_employed_ratio",
            "employment_gap",
        ]
        assert behavioral == [name for name in store.FEATURES if name in behavioral]
        assert (
            len(route_features(store.FEATURES, SENSITIVE_FEATURES)["historian"]) == 39
        )

    def test_feature_matrix_matches_routing_table(self, spark, data_folder, duck):
        routes = collect_rows(jobs.feature_routing(spark, data_folder))
        matrix = index_by_key(
            jobs.expert_feature_matrix(spark, data_folder), "dataset", "sk_id_curr"
        )
        expected = index_by_key(
            run_reference_sql(duck, "build_feature_store"), "dataset", "sk_id_curr"
        )
        assert len(routes) == 104 and matrix.keys() == expected.keys()
        for key, row in matrix.items():
            actual = [
                row[f"{route['expert']}_values"][route["position"] - 1]
                for route in routes
            ]
            assert_close(actual, [expected[key][route["feature"]] for route in routes])


class TestQuantiles:
    MEASURES = {
        "payment_delay": ("payment_flags", "payment_delay"),
        "payment_shortfall": ("payment_flags", "payment_shortfall"),
        "card_utilization": ("card_ratios", "utilization_rate"),
        "bureau_utilization": ("bureau_credit_history", "credit_utilization"),
        "pos_dpd": ("clean_loan_months", "sk_dpd"),
    }

    def test_approximate_quantile_rank_error_is_within_tolerance(
        self, spark, data_folder, duck
    ):
        quantiles = collect_rows(jobs.approximate_history_quantiles(spark, data_folder))
        assert len(quantiles) == 35
        for measure, (source, column) in self.MEASURES.items():
            values = sorted(
                row[column]
                for row in run_reference_sql(duck, source)
                if row[column] is not None
            )
            for row in (row for row in quantiles if row["measure"] == measure):
                target_rank = len(values) * row["percent"] / 100
                tolerance = len(values) / 1_000 + 1
                allowed_values = values[
                    max(math.ceil(target_rank - tolerance) - 1, 0) : math.floor(
                        target_rank + tolerance
                    )
                ]
                assert (
                    row["value_count"] == len(values)
                    and row["quantile_value"] in allowed_values
                )

    def test_all_null_measure_returns_row_with_null_quantile(self, spark):
        quantiles_df = compute_history_quantiles(
            {"nothing": table(spark, {"x": "double"}, [{}])}, percents=[50]
        )
        assert collect_rows(quantiles_df) == [
            {
                "measure": "nothing",
                "percent": 50,
                "value_count": 0,
                "quantile_value": None,
            }
        ]


def test_incremental_profile_refresh_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(4)
    records = [
        record
        for customer_id in range(30)
        for record in payments(
            customer_id,
            [
                rng.choice([None, 0, 1e6 + rng.random(), rng.randint(-9, 9)])
                for _ in range(customer_id + 1)
            ],
            amt_instalment=10.0,
            amt_payment=rng.choice([None, 4.0]),
        )
    ]
    records += records[::7] + [{"sk_id_curr": 29}]
    rng.shuffle(records)
    batches = {1: records[:300], 2: [], 3: records[300:-9], 4: records[-9:]}
    for batch_id in (1, 2, 3, 3, 4, 1):
        profiles = InstallmentProfiles(spark, str(tmp_path))
        profiles.apply(
            table(spark, "installments_payments", batches[batch_id]), batch_id
        )

    stored_df = profiles.read().drop("last_delivery")
    rebuilt_df = installments.installment_features(
        table(spark, "installments_payments", records)
    )
    assert_same_rows(stored_df, rebuilt_df.select(stored_df.columns))
    updated_ids = {record["sk_id_curr"] for record in batches[4]}
    assert (
        set(index_by_key(profiles.read().filter("last_delivery = 4"), "sk_id_curr"))
        == updated_ids
    )
    assert profiles.table.log.read([4]).count() == len(updated_ids)
