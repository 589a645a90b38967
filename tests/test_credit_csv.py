import csv
import math

import pytest

from earlywarn.cli import main
from earlywarn.plans.ingest import jobs
from earlywarn.sources.credit_csv import read_csv_table
from earlywarn.sources.quality import audit_columns
from earlywarn.sources.schemas import CREDIT_TABLE_SCHEMAS
from earlywarn.sources.tables import Tables
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    collect_column,
    index_by_key,
    collect_rows,
    table,
)


def write_csv(path, columns, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(name.upper() for name in columns)
        writer.writerows([record.get(name) for name in columns] for record in records)


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    for name, schema in CREDIT_TABLE_SCHEMAS.items():
        records = (
            [{"sk_id_curr": applicant_id} for applicant_id in range(500)]
            if name == "application_train"
            else []
        )
        write_csv(tmp_path / f"{name}.csv", schema, records)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        main(["load-csv", str(tmp_path), str(tmp_path / "out"), "--single-line"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    loaded_df = Tables(spark, str(tmp_path / "out")).raw("application_train")
    assert len(loaded_df.inputFiles()) > 1 and collect_column(
        loaded_df, "sk_id_curr", "sk_id_curr"
    ) == list(range(500))


def test_all_input_tables_round_trip_through_csv(spark, data_folder, tmp_path):
    source_tables = Tables(spark, data_folder)
    for name, schema in CREDIT_TABLE_SCHEMAS.items():
        write_csv(
            tmp_path / f"{name.title()}.csv",
            ["extra", *reversed(schema)],
            collect_rows(source_tables.raw(name)),
        )
    audit = index_by_key(
        jobs.load_csv_inputs(spark, str(tmp_path), str(tmp_path / "out")),
        "table_name",
        "column_name",
    )

    assert set(audit) == {
        (name, column)
        for name, schema in CREDIT_TABLE_SCHEMAS.items()
        for column in schema
    }
    for name in CREDIT_TABLE_SCHEMAS:
        assert_same_rows(
            Tables(spark, str(tmp_path / "out")).raw(name), source_tables.clean(name)
        )


def test_preserves_special_characters_and_extra_document_flags(spark, tmp_path):
    notes = [
        " outer ",
        'a "quote", a comma',
        "back\\slash\\",
        "two\nlines",
        "NA",
        "#hash",
        "Öñ😀",
        "x" * 30_000,
    ]
    credit_amounts = [math.nan, math.inf, -math.inf, None, 0.1, -1e-300, 1e300, 5.0]
    records = [
        {
            "sk_id_curr": 2**62 + n,
            "officer_note": note,
            "amt_credit": amount,
            "flag_document_21": 1,
        }
        for n, (note, amount) in enumerate(zip(notes, credit_amounts))
    ]
    write_csv(
        tmp_path / "test.csv",
        [*CREDIT_TABLE_SCHEMAS["application_test"], "flag_document_21"],
        records,
    )
    loaded_df = read_csv_table(
        spark, str(tmp_path / "test.csv"), "application_test", multiline=True
    )
    assert collect_column(loaded_df, "officer_note", "sk_id_curr") == notes
    assert (
        collect_column(loaded_df, "amt_credit", "sk_id_curr")
        == [None] * 4 + credit_amounts[4:]
    )
    assert set(collect_column(loaded_df, "flag_document_21", "sk_id_curr")) == {1}


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    # The synthetic notes include text that looks like extra CSV records, a value longer than one block, and blank lines.
    notes = [
        'say "a,\nb"',
        "plain",
        "1,2,3\n" * 3,
        "line\n" * 4_000,
        "\n\n",
        '"\n"',
        None,
    ]
    records = [
        {"sk_id_curr": n, "officer_note": notes[n % 7] if n % 7 != 3 or n < 20 else "-"}
        for n in range(700)
    ]
    write_csv(tmp_path / "test.csv", CREDIT_TABLE_SCHEMAS["application_test"], records)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loaded_df = read_csv_table(
        session, str(tmp_path / "test.csv"), "application_test", multiline=True
    )
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert_same_rows(loaded_df, table(spark, "application_test", records))


def test_unescaped_quote_does_not_merge_records(spark, tmp_path):
    (tmp_path / "months.csv").write_text(
        'SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,5" late\n2,0,"a\nb"\n3,0,C\n'
    )
    loaded_df = read_csv_table(
        spark, str(tmp_path / "months.csv"), "bureau_balance", multiline=True
    )
    assert collect_column(loaded_df, "status", "sk_id_bureau") == [
        '5" late',
        "a\nb",
        "C",
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_csv(
        tmp_path / "months.csv", ["sk_id_bureau", "status"], [{"sk_id_bureau": 1}]
    )
    with pytest.raises(
        ValueError, match="bureau_balance lacks the column.* months_balance"
    ):
        read_csv_table(spark, str(tmp_path / "months.csv"), "bureau_balance")


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_number_fails_load(spark, tmp_path, multiline):
    write_csv(
        tmp_path / "months.csv",
        CREDIT_TABLE_SCHEMAS["bureau_balance"],
        [{"sk_id_bureau": "seven"}],
    )
    with pytest.raises(Exception, match='For input string: "seven"'):
        read_csv_table(
            spark, str(tmp_path / "months.csv"), "bureau_balance", multiline
        ).collect()


def test_column_audit(spark):
    schema = {"id": "bigint", "amount": "double", "text": "string"}
    rows = [(2**60, 1.5, "😀a"), (2**60 + 1, 1.5, "😀a"), (None, -2.0, None)]
    tables = {
        "some": table(spark, schema, [dict(zip(schema, row)) for row in rows]),
        "none": table(spark, schema, []),
    }
    audit = index_by_key(audit_columns(tables), "table_name", "column_name")
    assert_row_contains(
        audit["some", "id"],
        row_count=3,
        null_count=1,
        distinct_count=2,
        total_chars=None,
    )
    assert_row_contains(
        audit["some", "amount"], distinct_count=2, min_value=-2.0, max_value=1.5
    )
    assert_row_contains(
        audit["some", "text"], distinct_count=1, min_value=None, total_chars=4
    )
    assert_row_contains(
        audit["none", "text"],
        row_count=0,
        null_count=0,
        distinct_count=0,
        total_chars=0,
    )


def test_sanitize_preserves_schema_and_removes_all_non_finite_values(
    spark, data_folder, tmp_path
):
    jobs.sanitize_non_finite(spark, data_folder, str(tmp_path))
    sanitized_tables = Tables(spark, str(tmp_path / "cleaned"))
    for name in CREDIT_TABLE_SCHEMAS:
        assert spark.read.parquet(sanitized_tables.path(name)).dtypes == list(
            CREDIT_TABLE_SCHEMAS[name].items()
        )
    rerun_report = collect_rows(
        jobs.sanitize_non_finite(spark, sanitized_tables.folder)
    )
    assert all(row["nan_count"] == row["infinite_count"] == 0 for row in rerun_report)
