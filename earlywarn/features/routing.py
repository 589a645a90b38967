"""Routing of features to expert models."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from earlywarn.operators.reshape import create_local_table

HISTORIAN = "historian"
BEHAVIORAL = "behavioral"
EXPERTS = (HISTORIAN, BEHAVIORAL)

# A feature is routed to an expert if its name contains any of these substrings.
EXPERT_KEYWORDS = {
    HISTORIAN: (
        "ext_source income credit_to annuity age days_birth bureau_credit bureau_sum bureau_max "
        "bureau_avg region education asset docs code_gender name_income name_family children "
        "social_circle"
    ).split(),
    BEHAVIORAL: (
        "inst_ cc_ pos_ velocity acceleration drift delay momentum exhaust zone stress dpd overdue "
        "late recent erratic juggling bureau_overdue bureau_recent bureau_bad"
    ).split(),
}

# Features that reveal gender, family status or age.
SENSITIVE_FEATURES = (
    "code_gender",
    "name_family_status",
    "age_years",
    "young_borrower",
    "senior_borrower",
    "days_employed_ratio",
    "employed_to_age_ratio",
)

# {expert: feature names in model input order}
Routing = dict[str, list[str]]


def route_features(features: Sequence[str], exclude: Collection[str] = ()) -> Routing:
    """Assign features to experts by keyword. A feature may match both; unmatched ones go to the historian."""
    eligible = [name for name in features if name not in exclude]
    routing = {
        expert: [
            name for name in eligible if any(keyword in name for keyword in keywords)
        ]
        for expert, keywords in EXPERT_KEYWORDS.items()
    }
    matched = {name for names in routing.values() for name in names}
    routing[HISTORIAN] += [name for name in eligible if name not in matched]
    return routing


def build_routing_table(spark: SparkSession, routing: Routing) -> DataFrame:
    """Return one row per expert and feature, with the feature's 1-based position."""
    rows = [
        (expert, name, position)
        for expert, names in routing.items()
        for position, name in enumerate(names, start=1)
    ]
    return create_local_table(
        spark, rows, "expert string, feature string, position int"
    )


def feature_array(features: Sequence[str]) -> str:
    """Return a SQL expression that assembles the feature columns into an array of doubles, preserving nulls."""
    elements = ", ".join(f"double(`{name}`)" for name in features)
    return f"CAST(array({elements}) AS array<double>)"
