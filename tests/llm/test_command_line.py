from earlywarn.llm.__main__ import main
from tests.llm.corpus import collect_multiset, documents


def test_job_writes_token_files_and_result_to_output_folder(spark, tmp_path):
    documents(spark, [(7, "a"), (3, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_file_index", str(tmp_path), f"{tmp_path}/out"])
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"tokens", "result"}
    result = spark.read.parquet(f"{tmp_path}/out/result")
    assert sorted(collect_multiset(result, "doc_id", "start", "n_tokens")) == [
        (3, 0, 1),
        (7, 1, 2),
    ]
