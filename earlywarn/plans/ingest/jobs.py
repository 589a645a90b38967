"""Ingestion jobs that load, audit and merge the lender's input data."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.plans.outputs import resolve_output_folder
from earlywarn.sources import application_files, quality
from earlywarn.sources.credit_csv import FREE_TEXT_TABLES, load_csv_tables
from earlywarn.sources.schemas import CREDIT_TABLE_SCHEMAS
from earlywarn.sources.storage import materialize, write_tables
from earlywarn.sources.tables import Tables


def load_csv_inputs(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str | None = None,
    multiline: tuple[str, ...] = FREE_TEXT_TABLES,
) -> DataFrame:
    """Load the seven CSV inputs as Parquet tables and audit every column of the result."""
    loaded_tables = load_csv_tables(
        spark, csv_folder, resolve_output_folder(spark, output_folder), multiline
    )
    return quality.audit_columns(loaded_tables)


def ingest_application_files(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Parse the branches' CSV files into one typed table, quarantining invalid records."""
    files_df = Tables(spark, data_folder).raw("application_files")
    return application_files.ingest_files(
        files_df, resolve_output_folder(spark, output_folder)
    )


def application_file_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Audit the records and headers of every file delivered by a branch."""
    return application_files.audit_files(
        Tables(spark, data_folder).raw("application_files")
    )


def upsert_applications(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert new and corrected applications into the table of applicants awaiting scoring."""
    tables = Tables(spark, data_folder)
    table_folder = f"{resolve_output_folder(spark, output_folder)}/applicants"
    applicant_table = application_files.open_applicant_table(
        spark, table_folder, tables.raw("application_test")
    )
    records_df = materialize(
        application_files.parse_records(tables.raw("application_files")), "records"
    )
    application_files.merge_applications(
        applicant_table, application_files.filter_accepted(records_df)
    )
    return applicant_table.read()


def validate_credit_histories(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report duplicates, orphan records, missing dates and key skew in the five history tables."""
    return quality.audit_histories(Tables(spark, data_folder))


def sanitize_non_finite(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Copy the credit input tables, replacing NaN and infinite values with null, and report what changed."""
    raw_dfs = {
        name: Tables(spark, data_folder).raw(name) for name in CREDIT_TABLE_SCHEMAS
    }
    cleaned_dfs = {
        f"{name}.parquet": nullify_non_finite(df) for name, df in raw_dfs.items()
    }
    write_tables(cleaned_dfs, f"{resolve_output_folder(spark, output_folder)}/cleaned")
    return quality.audit_non_finite(raw_dfs)
