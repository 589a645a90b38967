"""Schemas of the lender's tables, declared as ``{column: Spark type}``.

``days_*`` and ``months_*`` columns are offsets from the customer's application date, so they are mostly
negative and larger values are more recent. DPD stands for days past due.
"""

from collections.abc import Collection, Iterable, Mapping

CUSTOMER_KEY = "sk_id_curr"
LABEL = "target"
DATASET = "dataset"

# Train holds labeled applicants; test holds unlabeled applicants to be scored.
TRAIN = "train"
TEST = "test"
DATASETS = (TRAIN, TEST)
APPLICATION_TABLES = {TRAIN: "application_train", TEST: "application_test"}

DOCUMENT_PREFIX = "flag_document"

CATEGORY_COLUMNS = (
    "code_gender",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "name_contract_type",
)

APPLICATION_SCHEMA = {
    CUSTOMER_KEY: "bigint",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "cnt_children": "int",
    "hour_appr_process_start": "int",
    "region_rating_client": "int",
    "reg_city_not_live_city": "int",
    **{f"{DOCUMENT_PREFIX}_{number}": "int" for number in range(2, 10)},
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "cnt_fam_members": "double",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "def_30_cnt_social_circle": "double",
    "def_60_cnt_social_circle": "double",
    "obs_30_cnt_social_circle": "double",
    "obs_60_cnt_social_circle": "double",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    **dict.fromkeys(CATEGORY_COLUMNS, "string"),
    "officer_note": "string",
}

# The number of document flags varies by lender, and no feature uses the officer note.
OPTIONAL_COLUMNS = (
    *(name for name in APPLICATION_SCHEMA if name.startswith(DOCUMENT_PREFIX)),
    "officer_note",
)

CREDIT_TABLE_SCHEMAS = {
    "application_train": {CUSTOMER_KEY: "bigint", LABEL: "int", **APPLICATION_SCHEMA},
    "application_test": APPLICATION_SCHEMA,
    "bureau": {
        CUSTOMER_KEY: "bigint",
        "sk_id_bureau": "bigint",
        "credit_active": "string",
        "credit_day_overdue": "bigint",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_max_overdue": "double",
        "cnt_credit_prolong": "bigint",
        "days_credit": "bigint",
        "days_credit_enddate": "double",
    },
    "bureau_balance": {
        "sk_id_bureau": "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "installments_payments": {
        CUSTOMER_KEY: "bigint",
        "sk_id_prev": "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "credit_card_balance": {
        CUSTOMER_KEY: "bigint",
        "sk_id_prev": "bigint",
        "months_balance": "bigint",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "amt_drawings_current": "double",
        "amt_drawings_atm_current": "double",
        "amt_inst_min_regularity": "double",
        "sk_dpd": "bigint",
    },
    "pos_cash_balance": {
        CUSTOMER_KEY: "bigint",
        "sk_id_prev": "bigint",
        "months_balance": "bigint",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
        "name_contract_status": "string",
        "cnt_instalment_future": "double",
    },
}

TRANSACTION_SCHEMA = {
    "event_id": "bigint",
    "customer_id": "string",
    "event_time": "timestamp",
    "merchant_category": "string",
    "amount": "double",
    "txn_type": "string",
    "balance_after": "double",
}

FEED_LINE_SCHEMA = {"line_id": "bigint", "payload": "string"}

SCORE_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "customer_id": "string",
}

TREE_SCHEMA = {
    "tree_id": "bigint",
    "expert": "string",
    "fold": "int",
    "nodes": (
        "array<struct<node:int,feature:string,threshold:double,if_less:int,if_not_less:int,"
        "if_null:int,leaf_value:double,cover:double>>"
    ),
}

TABLE_SCHEMAS = {
    **CREDIT_TABLE_SCHEMAS,
    "application_files": {"file_id": "bigint", "csv_text": "string"},
    "bank_transactions": TRANSACTION_SCHEMA,
    "transaction_feed": FEED_LINE_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "expert_trees": TREE_SCHEMA,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def resolve_schema(
    table: str, input_columns: Iterable[str], optional_columns: Collection[str] = ()
) -> dict[str, str]:
    """Return the schema for reading ``table`` from a source that has ``input_columns``.

    The result contains the declared columns that are present, plus any additional document flags.
    Raises ``ValueError`` if a declared column is missing and is not in ``optional_columns``.
    """
    names = [name.lower() for name in input_columns]
    if missing_columns := [
        name
        for name in TABLE_SCHEMAS[table]
        if name not in names and name not in optional_columns
    ]:
        raise ValueError(f"{table} lacks the column(s) {', '.join(missing_columns)}")
    declared_schema = {
        name: dtype for name, dtype in TABLE_SCHEMAS[table].items() if name in names
    }
    return declared_schema | {
        name: "int" for name in names if name.startswith(DOCUMENT_PREFIX)
    }
