"""Incremental scoring of new and corrected applications from incoming branch files."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features.frozen import FeatureSnapshot
from earlywarn.features.store import FEATURES
from earlywarn.models.bundle import ModelBundle, require_features
from earlywarn.models.scoring import score_applicants
from earlywarn.models.serving import with_interventions
from earlywarn.sources.application_files import (
    filter_accepted,
    filter_newer_records,
    parse_records,
    filter_rejected,
)
from earlywarn.sources.incremental import AppendTable, KeyedTable
from earlywarn.sources.schemas import CUSTOMER_KEY, TABLE_SCHEMAS, to_ddl
from earlywarn.sources.tables import Tables

CURRENT_SCORE_SCHEMA = {
    CUSTOMER_KEY: "bigint",
    "file_id": "bigint",
    "line_no": "int",
    "unseen_values": "int",
    "risk_zone": "int",
    "stress_score": "double",
    "risk_hist": "double",
    "risk_beh": "double",
    "risk_score": "double",
    "risk_tier": "string",
    "recommended_action": "string",
}


def read_delivery_stream(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream rows of ``file_id`` and ``csv_text`` from an append-only Parquet folder."""
    return spark.readStream.schema(to_ddl(TABLE_SCHEMAS["application_files"])).parquet(
        source_folder
    )


class ApplicationScorer:
    """Micro-batch handler that upserts the latest score for each applicant into ``scores``.

    Valid records are appended to ``applications`` and invalid ones to ``quarantine``. Regardless of arrival order,
    an applicant's valid record with the highest ``file_id`` and ``line_no`` fully replaces earlier ones. Writes are
    idempotent per batch, so a restart neither loses nor duplicates records. Histories, category encodings and bounds
    come from a snapshot taken on the checkpoint's first run.
    """

    def __init__(
        self,
        tables: Tables,
        bundle: ModelBundle,
        output_folder: str,
        checkpoint_folder: str,
    ):
        require_features(bundle.inputs, FEATURES, "a delivered application")
        self.bundle = bundle
        self.features = FeatureSnapshot(tables, f"{checkpoint_folder}/frozen")
        self.applications = AppendTable(tables.spark, f"{output_folder}/applications")
        self.quarantine = AppendTable(tables.spark, f"{output_folder}/quarantine")
        self.scores = KeyedTable(
            tables.spark,
            f"{output_folder}/scores",
            CURRENT_SCORE_SCHEMA,
            [CUSTOMER_KEY],
        )

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        if self.scores.has(batch_id + 1):
            return
        records = parse_records(files).persist()
        try:
            self.applications.append(filter_accepted(records), batch_id)
            self.quarantine.append(filter_rejected(records), batch_id)
        finally:
            records.unpersist()

        valid_df = self.applications.read([batch_id])
        changed_df = filter_newer_records(
            valid_df, self.scores.read(batch_id, among=valid_df)
        )
        scored_df = score_applicants(
            self.features.of(changed_df, keep=["file_id", "line_no"], among=valid_df),
            self.bundle,
        )
        self.scores.upsert(with_interventions(scored_df), batch_id + 1)
