import csv
import math
import re
from collections import Counter

import pytest

from earlywarn.plans.ingest import jobs
from earlywarn.sources.application_files import (
    filter_accepted,
    open_applicant_table,
    audit_files,
    ingest_files,
    merge_applications,
    parse_records,
)
from earlywarn.sources.schemas import APPLICATION_SCHEMA
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    run_reference_sql,
    index_by_key,
    table,
)

HEADER = "SK_ID_CURR,REG_CITY_NOT_LIVE_CITY,AMT_CREDIT,OFFICER_NOTE"

# Synthetic files with deliberately malformed records.
EDGE_CASE_FILES = [
    None,
    "",
    HEADER,
    "\n1,0",
    f'{HEADER}\r\n\r\n1,0,1.5," a, ""b"" "\r\n1,0,1.5,\n \n2,1,,"NA"\n3,0,NaN,na\n4,0,-inf,""\n5,0,1,""""',
    f'{HEADER}\n1,0,1\n1,0,1,a,b\n1,0,1,"open\n1,0,1,"open""\n1,0,1,a,"\n1,0,1,in"side\n1,0,1,"a"b\n"7","1","2",c',
    f"{HEADER}\n1.0,0,1,\n1,0,1e3,\n1,0,.5,\n1,0,5.,\n+1,-0,-1E-2,\n 1,0,1,\n1,0,1d,\n1,0,0x1p3,\n１,0,1,",
    f"{HEADER}\n1,2147483648,1,\n9223372036854775808,0,1,\n1,0,1e999,\n1,0,Infinity,\n1,0,nan,\n,0,x,\n,0,1,\n1,N/A,1,",
    'Branch,"sk_id_curr",SK_ID_CURR,reg_city_not_live_city,branch,,Ärea\nx,1,bad,0,y,z,w',
    f'{HEADER}\n1,0,1,"' + 'long, ""quoted"" ' * 5_000 + '"',
    "AMT_CREDIT\n1",
]


def split(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if it has an unterminated quote."""
    fields, *remaining_rows = csv.reader([line, "next"])
    return fields if remaining_rows else None


def parse_value(text: str | None, dtype: str):
    if text in (None, "", "NA", "N/A", "NULL", "NaN", "inf", "-inf"):
        return None
    if dtype == "string":
        return text
    if not re.fullmatch(r"[-+0-9.eE]+", text):
        raise ValueError(text)
    number, limit = (
        (float(text), math.inf)
        if dtype == "double"
        else (int(text), 2 ** (31 if dtype == "int" else 63))
    )
    if not -limit <= number < limit:
        raise ValueError(text)
    return number


def read_file(file: dict) -> tuple[list[str], list[dict]]:
    header_line, *lines = re.split(r"\r?\n", file["csv_text"] or "")
    header = [name.lower() for name in split(header_line)]
    records = []
    for line_no, line in enumerate(lines, start=2):
        if not line:
            continue
        record = {"file_id": file["file_id"], "line_no": line_no}
        fields = split(line)
        records.append(record)
        if fields is None or len(fields) != len(header):
            record["reason"] = "field_count"
            continue
        first_value_by_column = dict(reversed(list(zip(header, fields))))
        try:
            record |= {
                name: parse_value(first_value_by_column.get(name), dtype)
                for name, dtype in APPLICATION_SCHEMA.items()
            }
        except ValueError:
            record["reason"] = "bad_number"
            continue
        if record["sk_id_curr"] is None or record["reg_city_not_live_city"] is None:
            record["reason"] = "missing_required"
    return header, records


@pytest.fixture(params=["delivered", "odd"])
def files(request, duck):
    if request.param == "odd":
        return [
            {"file_id": file_id, "csv_text": text}
            for file_id, text in enumerate(EDGE_CASE_FILES)
        ]
    return duck.table("application_files").to_arrow_table().to_pylist()


def test_ingest_matches_reference_parser(spark, files, tmp_path):
    records = [record for file in files for record in read_file(file)[1]]
    result_df = ingest_files(table(spark, "application_files", files), str(tmp_path))
    assert_same_rows(
        result_df, [record for record in records if "reason" not in record]
    )

    quarantine = index_by_key(
        spark.read.parquet(str(tmp_path / "quarantine")), "file_id", "line_no"
    )
    expected_reasons = {
        (r["file_id"], r["line_no"]): r["reason"] for r in records if "reason" in r
    }
    assert {key: row["reason"] for key, row in quarantine.items()} == expected_reasons
    lines_by_file = {
        file["file_id"]: re.split(r"\r?\n", file["csv_text"] or "") for file in files
    }
    assert all(
        row["text"] == lines_by_file[file_id][line_no - 1]
        for (file_id, line_no), row in quarantine.items()
    )


def test_audit_accounts_for_every_record(spark, files):
    audit = index_by_key(
        audit_files(table(spark, "application_files", files)), "file_id"
    )
    assert len(audit) == len(files)
    for file in files:
        header, records = read_file(file)
        reason_counts = Counter(record.get("reason") for record in records)
        assert_row_contains(
            audit[file["file_id"]],
            records=len(records),
            accepted=reason_counts[None],
            rejected_field_count=reason_counts["field_count"],
            rejected_bad_number=reason_counts["bad_number"],
            rejected_missing_required=reason_counts["missing_required"],
            absent_columns=sorted(set(APPLICATION_SCHEMA) - set(header)),
            unknown_columns=sorted(set(header) - set(APPLICATION_SCHEMA)),
        )


def test_upsert_job_keeps_latest_record_per_applicant(spark, data_folder, duck):
    existing_rows = [
        row
        for row in run_reference_sql(duck, "clean_applicants")
        if row["dataset"] == "test"
    ]
    expected = {
        row["sk_id_curr"]: row | {"merge_action": "kept"} for row in existing_rows
    }
    existing_ids = set(expected)
    for file in (
        duck.sql("FROM application_files ORDER BY file_id").to_arrow_table().to_pylist()
    ):
        for record in read_file(file)[1]:
            if "reason" not in record:
                action = (
                    "updated" if record["sk_id_curr"] in existing_ids else "inserted"
                )
                expected[record["sk_id_curr"]] = record | {"merge_action": action}
    columns = [*APPLICATION_SCHEMA, "merge_action", "file_id", "line_no"]
    expected_rows = [
        {name: row.get(name) for name in columns} for row in expected.values()
    ]
    assert_same_rows(jobs.upsert_applications(spark, data_folder), expected_rows)


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    existing_rows = [
        {"sk_id_curr": n, "amt_credit": math.nan, "cnt_children": 2} for n in (1, 2)
    ]
    initial_df = table(spark, "application_test", existing_rows)
    csv_by_file_id = {
        10: f"{HEADER}\n2,0,1,\n3,0,1,\n4,0,1,",
        20: f"{HEADER}\n3,0,2,\n3,0,3,\n2,0,4,\n1,0,bad,",
    }
    results = []
    for scenario, batches in {
        "at once": [[10, 20]],
        "in turn": [[10], [20]],
        "reversed": [[20], [10], [20]],
    }.items():
        for batch in batches:
            target_table = open_applicant_table(
                spark, str(tmp_path / scenario), initial_df
            )
            batch_df = table(
                spark,
                "application_files",
                [{"file_id": n, "csv_text": csv_by_file_id[n]} for n in batch],
            )
            merge_applications(target_table, filter_accepted(parse_records(batch_df)))
        results.append(index_by_key(target_table.read(), "sk_id_curr"))
    assert results[0] == results[1] == results[2]
    assert_row_contains(
        results[0][1],
        merge_action="kept",
        amt_credit=None,
        cnt_children=2,
        file_id=None,
    )
    assert_row_contains(
        results[0][2], merge_action="updated", amt_credit=4.0, cnt_children=None
    )
    assert_row_contains(
        results[0][3], merge_action="inserted", amt_credit=3.0, file_id=20, line_no=3
    )
