import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from earlywarn.llm import jobs
from earlywarn.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    merge_runs,
)
from earlywarn.operators import skew
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    run_job_reference_sql,
)

ROWS = [
    *make_edge_case_rows(),
    *((n, "same\t text\n" if n % 2 else "same text ") for n in range(300, 0, -1)),
    *((n, f"text {n % 150}") for n in range(400, 800)),
    (900, "same text"),
    (901, "Same text"),
]


def groups() -> dict[str, list[tuple]]:
    by_digest = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "").encode()
            ).hexdigest()
        ].append(row)
    return by_digest


@pytest.mark.parametrize("fan_in", [2, 4])
def test_mark_exact_duplicates_matches_brute_force(spark, fan_in):
    expected = Counter(
        (doc_id, rows[0][0], len(rows), index == 0, digest)
        for digest, rows in groups().items()
        for index, (doc_id, _) in enumerate(rows)
    )
    marked_df = mark_exact_duplicates(documents(spark, ROWS).repartition(11), fan_in)
    assert (
        collect_multiset(
            marked_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, -1])
def test_drop_exact_duplicates_keeps_one_full_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    corpus_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text", "kept") == Counter(
        (*rows[0], "kept") for rows in groups().values()
    )


def make_entries_df(spark, witness_expr: str):
    entry_exprs = [
        "unhex(md5(string(id % 100))) AS digest",
        f"{witness_expr} AS witness",
        "struct(id) AS candidate",
    ]
    return spark.range(500).selectExpr("id AS holder", *entry_exprs, "1 AS group_size")


def test_merge_runs_shuffles_once_per_round_and_returns_sorted_output(spark):
    merged_df = merge_runs(make_entries_df(spark, "0"), partitions=16, fan_in=4)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and not re.search("Python|Arrow|Pandas", plan)
    digests = [row.digest for row in merged_df.collect()]
    assert len(digests) == 100 and digests == sorted(digests)


def test_merge_runs_raises_on_hash_collision(spark):
    with pytest.raises(PySparkException, match="different texts share the digest"):
        merge_runs(make_entries_df(spark, "id = 499"), partitions=16).collect()


def test_job_matches_reference_sql(spark, data_folder):
    assert_same_rows(
        jobs.exact_copies(spark, data_folder),
        run_job_reference_sql(data_folder, "exact_copies"),
    )


def test_mark_exact_duplicates_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
