import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from earlywarn.llm import jobs
from earlywarn.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["big"] * 300 + ["Z"] * 3 + ["é"] * 60 + [None] * 40 + [""] * 25 + ["~"] * 90
ROWS = [
    (n, generate_text(n, 1 + n * 7 % 90), source) for n, source in enumerate(SOURCES)
] + [(999, None, "wordless")]


def compute_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_plan_meets_targets(plan, rows):
    by_id = {row.doc_id: row for row in plan}
    by_source = defaultdict(list)
    assert len(plan) == len(rows)
    for doc_id, text, source in rows:
        assert by_id[doc_id].size == len(split_words(text))
        by_source[source].append(by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in compute_target_sizes(
        sizes, {s: (5, 2, 1)[index % 3] for index, s in enumerate(sorted_sources)}
    ).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(target, rel=1e-12)
            for row in source_rows
        )
        assert all(
            row.copies in (math.floor(rate), math.ceil(rate)) for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def assert_systematic_sample(corpus_df, plan):
    """Recompute the sample with exact fractions, using Spark only for the seeded offset and size tiebreaker hashes."""
    offset_expr = (
        "pmod(xxhash64('mix:42', coalesce(concat('+', source), '~')), 1000000000000)"
    )
    by_id = {row.doc_id: row for row in plan}
    by_source = defaultdict(list)
    for doc_id, offset, tiebreaker in corpus_df.selectExpr(
        "doc_id", offset_expr, "xxhash64(42, doc_id, xxhash64(text))"
    ).collect():
        by_source[offset].append((by_id[doc_id].size, tiebreaker, by_id[doc_id]))
    for offset, source_rows in by_source.items():
        running_total = Fraction(offset, 10**12)
        for *_, row in sorted(source_rows):
            rate = round(Fraction(row.target) / max(row.source_size, 1), 12)
            assert row.copies == math.floor(running_total + rate) - math.floor(
                running_total
            )
            running_total += rate


def test_plan_meets_targets_regardless_of_partitioning(spark, many_slices):
    corpus_df = documents(spark, ROWS, SCHEMA)
    weights = assign_cyclic_weights(corpus_df, (5, 2, 1))
    plan = plan_mix(corpus_df, weights).collect()
    assert_plan_meets_targets(plan, ROWS)
    assert_systematic_sample(corpus_df, plan)
    assert sorted(plan_mix(corpus_df.repartition(7), weights).collect()) == sorted(plan)


def test_mix_sources_replicates_rows_according_to_plan(spark):
    corpus_df = documents(
        spark, [*ROWS, *((*row, "odd") for row in make_edge_case_rows())], SCHEMA
    )
    weights = {"big": 1, "odd": 5, None: 2, "é": 0, "absent": 9}
    plan = plan_mix(corpus_df, weights, share=0.5).collect()
    mixed_df = mix_sources(corpus_df, weights, share=0.5)
    assert len(plan) == corpus_df.count() and mixed_df.dtypes == corpus_df.dtypes
    assert collect_multiset(mixed_df, "doc_id", "copies") == Counter(
        (row.doc_id, "copies") for row in plan for _ in range(row.copies)
    )
    assert set(collect_multiset(mixed_df, "source")) == {("big",), ("odd",), (None,)}


def test_plan_mix_handles_empty_input(spark):
    assert plan_mix(documents(spark, [], SCHEMA), {"web": 1}).collect() == []


def test_job_meets_source_targets(spark, data_folder):
    rows = stored(data_folder, "documents", "doc_id", "text", "source")
    assert_plan_meets_targets(jobs.source_mix(spark, data_folder).collect(), rows)
