import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from earlywarn.functions.sql import derive_columns
from earlywarn.operators.auc import roc_auc, approx_roc_auc
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.operators.encoding import encode_categories, fit_vocabulary
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.reshape import align_columns
from earlywarn.operators.sampling import assign_stratified_folds, uniform_sample
from earlywarn.operators.scaling import fit_bounds, min_max_scale_expr
from earlywarn.operators.skew import (
    with_bucket_index,
    find_hot_keys,
    salted_lookup_join,
    segment_histories,
)
from tests.brute_force import pairwise_auc
from tests.helpers import (
    assert_close,
    assert_row_contains,
    assert_same_rows,
    collect_column,
    index_by_key,
    collect_rows,
    table,
)


def test_nullify_non_finite_preserves_schema(spark):
    schema = {"id": "int", "x": "double", "text": "string"}
    values = [1.0, math.nan, math.inf, -math.inf, None]
    df = table(
        spark, schema, [{"id": i, "x": x, "text": "NaN"} for i, x in enumerate(values)]
    )
    cleaned_df = nullify_non_finite(df)
    assert cleaned_df.schema == df.schema
    assert collect_column(cleaned_df, "x", "id") == [1.0, None, None, None, None]
    assert set(collect_column(cleaned_df, "text", "id")) == {"NaN"}


def test_align_columns_adds_drops_and_reorders(spark):
    df = table(spark, {"extra": "int", "B": "int"}, [{"extra": 1, "B": 2}])
    assert_close(
        collect_rows(align_columns(df, {"a": "double", "b": "double"})),
        [{"a": None, "b": 2.0}],
    )


def test_get_latest_rows_sorts_nulls_last_and_counts_duplicates(spark):
    sort_keys = [(None, 0), (-1, None), (-1, 2), (-1, 2), (-1, 1), (-9, 0)]
    schema = dict.fromkeys(["key", "time", "tie"], "int")
    df = table(
        spark, schema, [{"key": 1, "time": time, "tie": tie} for time, tie in sort_keys]
    )
    latest_df = get_latest_rows(
        df.repartition(3), ["key"], RecencyWindow(3, "time", ("tie",))
    )
    assert collect_column(latest_df, "tie", "tie") == [1, 2, 2]


def test_salted_lookup_join_matches_left_join_under_skew(spark):
    keys = [7] * 300 + [None] * 200 + list(range(100))
    df = table(spark, {"key": "int"}, [{"key": key} for key in keys]).repartition(11)
    lookup_df = table(
        spark,
        {"key": "int", "value": "int"},
        [{"key": k, "value": -k} for k in range(1, 50, 2)],
    )
    assert set(find_hot_keys(df, "key", parts=8, fewest_rows=10)) == {7, None}
    assert find_hot_keys(df, "key", parts=8) == []
    assert_same_rows(
        salted_lookup_join(df, lookup_df, "key", fewest_hot_rows=10),
        df.join(lookup_df, "key", "left"),
    )
    assert salted_lookup_join(df.limit(0), lookup_df, "key").count() == 0


def test_bucket_index_counts_boundaries_at_or_below_value(spark):
    boundary_lists = [None, [], [5], [1, 3, 3, 3, 8], list(range(7))]
    cases = [
        {"cuts": boundaries, "value": value}
        for boundaries in boundary_lists
        for value in range(-1, 10)
    ]
    df = table(spark, {"cuts": "array<int>", "value": "int"}, cases)
    for row in collect_rows(with_bucket_index(df, "passed", "cuts", "value", most=7)):
        assert row["passed"] == sum(
            boundary <= row["value"] for boundary in row["cuts"] or []
        )


def test_segment_histories_splits_hot_key_into_ordered_segments(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    rows = sorted(
        collect_rows(segment_histories(df, "key", ["id"], 120, 30_000)),
        key=lambda row: row["id"],
    )
    hot_key_rows = [row for row in rows if row["key"] == -1]
    segments = [row["segment"] for row in hot_key_rows]
    assert len(rows) == 30_000
    assert segments == sorted(segments) and set(segments) == set(
        range(segments[-1] + 1)
    )
    assert max(Counter(segments).values()) < len(hot_key_rows) / 5
    last_row_by_key = {row["key"]: row for row in rows}
    assert all(
        row["last_segment"] == last_row_by_key[row["key"]]["segment"] for row in rows
    )


@pytest.mark.usefixtures("many_slices")
def test_running_totals_match_sequential_cumulative_sum(spark):
    rng = random.Random(1)
    records = [
        {
            "id": i,
            "group": rng.choice("aaab"),
            "score": rng.choice([0, 0, i]),
            "amount": rng.choice([1, 5, None]),
        }
        for i in range(2_000)
    ]
    df = table(
        spark,
        {"id": "int", "group": "string", "score": "int", "amount": "int"},
        records,
    )
    result = index_by_key(
        with_running_totals(
            df, ["group"], [F.desc("score"), "id"], {"rank": "1", "sum": "amount"}
        ),
        "id",
    )
    for group in "ab":
        ordered = sorted(
            (r for r in records if r["group"] == group),
            key=lambda r: (-r["score"], r["id"]),
        )
        sums = list(accumulate(record["amount"] or 0 for record in ordered))
        for rank, (record, running_sum) in enumerate(zip(ordered, sums), start=1):
            assert_row_contains(
                result[record["id"]],
                rank=rank,
                sum=running_sum,
                rank_overall=len(sums),
                sum_overall=sums[-1],
            )


class TestSampling:
    @pytest.fixture
    def applicants(self, spark):
        return spark.range(10_003).selectExpr("id", "int(id % 13 = 0) AS label")

    def test_folds_are_balanced_within_each_class(self, applicants):
        fold_sizes = Counter(
            (row["label"], row["fold"])
            for row in collect_rows(assign_stratified_folds(applicants, "id", "label"))
        )
        assert sum(fold_sizes.values()) == 10_003
        for label in (0, 1):
            counts = [fold_sizes[label, fold] for fold in range(1, 6)]
            assert max(counts) - min(counts) <= 1

    def test_folds_depend_on_seed_but_not_on_partitioning(self, applicants):
        def collect_folds(df, seed):
            return collect_column(
                assign_stratified_folds(df, "id", "label", seed=seed), "fold", "id"
            )

        baseline = collect_folds(applicants, 42)
        assert (
            collect_folds(applicants.orderBy(F.desc("id")).repartition(5), 42)
            == baseline
        )
        assert collect_folds(applicants, 43) != baseline
        offset_counts = Counter((b - a) % 5 for a, b in zip(baseline, baseline[1:]))
        assert max(offset_counts.values()) < 0.25 * len(baseline)

    def test_sample_has_exact_size_and_is_uniform_and_deterministic(self, applicants):
        def sample_ids(df, seed=42):
            return collect_column(
                uniform_sample(df, ["id"], 2_000, 10_003, seed), "id", "id"
            )

        sampled_ids = sample_ids(applicants)
        assert len(set(sampled_ids)) == len(sampled_ids) == 2_000
        assert sum(i < 5_000 for i in sampled_ids) / 2_000 == pytest.approx(
            0.5, abs=0.05
        )
        assert sample_ids(applicants.repartition(7)) == sampled_ids
        assert sample_ids(applicants, seed=1) != sampled_ids

    def test_sample_larger_than_table_returns_all_rows(self, applicants):
        assert uniform_sample(applicants, ["id"], 20_000, 10_003).count() == 10_003


@pytest.mark.parametrize(
    "inline_limit", [500, 2], ids=["written into the plan", "joined"]
)
def test_category_codes_follow_code_point_order(spark, inline_limit):
    values = ["M", "F", "", "f", "F ", "Ö", "￿", "😀", "it's"]
    schema = {"id": "int", "first": "string", "second": "string"}
    train_df = table(
        spark, schema, [{"first": value} for value in [*values, "M", None]]
    )
    test_df = table(
        spark,
        schema,
        [
            {"id": i, "first": v, "second": v}
            for i, v in enumerate([*values, "new", None])
        ],
    )
    vocabulary = fit_vocabulary(train_df, ["first", "second"], inline_limit)
    encoded_df = encode_categories(
        test_df, ["first", "second"], vocabulary, inline_limit
    )
    assert encoded_df.columns == [*schema, "unseen_values"]
    assert collect_column(encoded_df, "first", "id") == [
        *map(sorted(values).index, values),
        -1,
        -1,
    ]
    assert set(collect_column(encoded_df, "second", "id")) == {-1}
    assert collect_column(encoded_df, "unseen_values", "id") == [1] * len(values) + [
        2,
        0,
    ]


def test_min_max_scaling_fills_nulls_first_and_maps_constants_to_zero(spark):
    data = [("a", -1.0), ("a", None), ("a", 3.0), ("b", 7.0), ("b", 7.0)]
    schema = {"id": "int", "part": "string", "x": "double"}
    df = table(
        spark,
        schema,
        [{"id": i, "part": group, "x": x} for i, (group, x) in enumerate(data)],
    )
    scaled_df = derive_columns(
        df, {"scaled": min_max_scale_expr("x", fit_bounds(df, ["x"], "part"), "part")}
    )
    assert_close(collect_column(scaled_df, "scaled", "id"), [0, 0.25, 1, 0, 0])


class TestAuc:
    LAYOUT = {"group": "string", "label": "int", "score": "double"}

    def test_ties_count_as_half_and_missing_class_returns_null(self, spark):
        data = [
            ("a", 0, 0.1),
            ("a", 0, 0.5),
            ("a", 1, 0.5),
            ("a", 1, 0.9),
            ("a", 1, None),
        ]
        data += [
            ("one class", 1, 0.3),
            ("no scores", 0, None),
            (None, 0, 0.0),
            (None, 1, -0.0),
        ]
        df = table(spark, self.LAYOUT, [dict(zip(self.LAYOUT, row)) for row in data])
        result = index_by_key(roc_auc(df, "score", "label", ["group"]), "group")
        assert_row_contains(
            result["a"], positives=2, negatives=2, distinct_scores=3, auc=0.875
        )
        assert_row_contains(result["one class"], positives=1, negatives=0, auc=None)
        assert_row_contains(
            result["no scores"], positives=0, negatives=0, distinct_scores=0, auc=None
        )
        assert_row_contains(result[None], distinct_scores=1, auc=0.5)

    @pytest.mark.usefixtures("many_slices")
    def test_matches_pairwise_auc_across_partitions(self, spark):
        rng = random.Random(2)
        labels = [int(rng.random() < 0.2) for _ in range(3_000)]
        scores = [rng.choice([0.5, round(rng.gauss(label, 1), 2)]) for label in labels]
        df = table(
            spark,
            self.LAYOUT,
            [{"label": y, "score": s} for y, s in zip(labels, scores)],
        )
        assert_close(
            collect_rows(roc_auc(df, "score", "label", []))[0]["auc"],
            pairwise_auc(scores, labels),
        )

    def test_approx_auc_is_within_tolerance_on_edge_case_distributions(self, spark):
        rng = random.Random(3)
        samplers = {
            "smooth": lambda y: rng.gauss(y, 1),
            "mostly_zero": lambda y: (
                0.0 if rng.random() < 0.95 - 0.1 * y else rng.random()
            ),
            "outliers": lambda y: rng.choice(
                [1e300] + [1 + 1e-6 * rng.gauss(-y, 1)] * 50
            ),
            "sparse": lambda y: rng.choice([None, float(y + rng.randrange(3))]),
            "only_negatives": lambda y: None if y else rng.random(),
            "empty": lambda y: None,
        }
        labels = [int(rng.random() < 0.3) for _ in range(4_000)]
        records = [
            {"label": y, **{name: sampler(y) for name, sampler in samplers.items()}}
            for y in labels
        ]
        df = table(
            spark, {"label": "int", **dict.fromkeys(samplers, "double")}, records
        )
        result = index_by_key(approx_roc_auc(df, list(samplers), "label"), "feature")
        for name in samplers:
            exact_auc = pairwise_auc([record[name] for record in records], labels)
            assert result[name]["auc"] == (
                None if exact_auc is None else pytest.approx(exact_auc, abs=0.005)
            )
