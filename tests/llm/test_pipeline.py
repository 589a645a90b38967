"""End-to-end tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

from collections import Counter

import corpus_pipeline
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def run(spark, base_dir, rows, labels):
    corpus_df = documents(spark, rows).selectExpr(
        "*", "if(doc_id % 3 = 0, 'rare', NULL) AS source"
    )
    corpus_df.write.parquet(f"{base_dir}/documents.parquet")
    create_local_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == corpus_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(n + 10, 60) + " nitwit dunce" * (n % 10 == 1))
        for n in range(300)
    ]
    exact_duplicates = [(400, rows[0][1].replace(" ", "\t")), (401, rows[1][1])]
    near_duplicates = [(402, rows[2][1] + " more"), (403, rows[2][1][7:])]
    rows += exact_duplicates + near_duplicates + make_edge_case_rows()
    stage_dfs = run(spark, tmp_path, rows, [(n, int(n % 10 == 1)) for n in range(250)])
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )

    assert Counter(doc_id for doc_id, _ in rows) - non_toxic == Counter(
        [*range(1, 300, 10), 401]
    )
    assert non_toxic - exact_deduped == Counter(
        [400, 9_001, 9_003, 9_004, 9_005, 9_101, None]
    )
    assert exact_deduped - near_deduped == Counter([402, 403])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) >= 3
    assert encoded == mixed
    ids_with_space_marker = {doc_id for doc_id, text in rows if "▁" in (text or "")}
    assert all(
        row.parity and row.round_trip == (row.doc_id not in ids_with_space_marker)
        for row in stage_dfs[-1].collect()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert [df.count() for df in run(spark, tmp_path, [], [])] == [0] * 5
