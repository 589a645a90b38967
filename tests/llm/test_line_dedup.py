from collections import Counter

import pytest

from earlywarn.llm import jobs, line_dedup
from earlywarn.llm.line_dedup import drop_common_lines, compute_line_fingerprints
from earlywarn.llm.line_index import LineIndex, Run
from earlywarn.operators import skew
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    run_job_reference_sql,
)


def key(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("broadcast_lines", [line_dedup.BROADCAST_LINES, -1])
def test_lookup_and_join_strategies_match_brute_force(
    spark, monkeypatch, broadcast_lines
):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    rows = [
        *make_edge_case_rows(),
        *(
            (
                n,
                (
                    f"own {n}\n \tHOME é\r\n\nx\nhome É\n"
                    if n % 2
                    else f"Home é\n\nown {n}"
                ),
            )
            for n in range(4)
        ),
        (10, "twice\ntwice\ntwice"),
        (11, "twice"),
        *[(12, "a repeated row")] * 3,
        (13, "\n".join(f"home é\nline {n}" for n in range(20_000))),
    ]
    doc_frequency = Counter(
        line for _, text in rows for line in set(map(key, (text or "").split("\n")))
    )
    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if not key(line) or doc_frequency[key(line)] < 3
        ]
        expected[
            doc_id,
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
            "lines",
        ] += 1
    cleaned_df = drop_common_lines(documents(spark, rows), min_documents=3, batches=2)
    assert (
        collect_multiset(cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "lines")
        == expected
    )


def test_index_compacts_skips_known_lines_and_resumes(spark, tmp_path):
    def make_fingerprints_df(*texts: str):
        return compute_line_fingerprints(documents(spark, list(enumerate(texts))))

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_documents=3, buckets=8, fan_out=2)

    batches = [
        ["menu\nslow", "menu", "menu\nrare"],
        ["menu\nslow"],
        ["other"],
        ["rare"],
        ["slow\nmenu"],
    ]
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        open_index().add(make_fingerprints_df(*batches[batch_id]), batch_id)

    assert open_index().runs() == [Run(2, 0, 3), Run(0, 4, 4)]
    assert spark.read.parquet(str(tmp_path / Run(0, 4, 4).name)).count() == 1
    common_lines_df = open_index().common_lines()
    assert {row.line_hash for row in common_lines_df.collect()} == set(
        make_fingerprints_df("menu\nslow").first().line_hashes
    )
    new_entries_df = open_index().new_entries(
        spark.range(2, numPartitions=2).selectExpr("array('a') AS line_hashes")
    )
    plan = new_entries_df._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node) for node in ("SortMergeJoin", "Bucketed: true", "Exchange")
    ] == [2, 2, 1]
    assert plan.index("partial_count") > plan.rindex("Exchange")
    with pytest.raises(ValueError, match="belongs to"):
        LineIndex(spark, str(tmp_path), min_documents=4, buckets=8)


def test_drop_common_lines_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, []), batches=1).collect() == []


def test_job_matches_reference_sql_without_shuffling_text(spark, data_folder):
    cleaned_df = jobs.common_line_removal(spark, data_folder)
    assert_same_rows(
        cleaned_df, run_job_reference_sql(data_folder, "common_line_removal")
    )
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and plan.count("INSET") == 1
