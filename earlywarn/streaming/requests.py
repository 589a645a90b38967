"""Serve scoring requests from a stream."""

from pyspark.sql import DataFrame

from earlywarn.functions.sql import to_select_exprs
from earlywarn.models.bundle import ModelBundle
from earlywarn.models.scoring import score_applicants
from earlywarn.models.serving import ANSWER, look_up, requested, with_interventions
from earlywarn.sources.incremental import AppendTable
from earlywarn.sources.schemas import CUSTOMER_KEY
from earlywarn.sources.storage import materialize

RESPONSE_SUMMARY_SCHEMA = {
    name: ANSWER[name] for name in ("risk_score", "risk_tier", "recommended_action")
}


class ScoringRequestHandler:
    """A micro-batch handler that appends each request and its response to the ``answers`` table.

    Features and models do not change while it runs, so all applicants are scored once at startup and
    each batch only needs a lookup.
    """

    def __init__(self, features: DataFrame, bundle: ModelBundle, output_folder: str):
        scored_df = with_interventions(score_applicants(features, bundle))
        self.scores = materialize(
            scored_df.selectExpr(
                CUSTOMER_KEY, *to_select_exprs(RESPONSE_SUMMARY_SCHEMA)
            ),
            "scores",
        )
        self.answers = AppendTable(features.sparkSession, f"{output_folder}/answers")

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        self.answers.append(
            look_up(requests, requested(self.scores, requests)), batch_id
        )
