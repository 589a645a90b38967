"""The 34 features derived from the application form.

Except for the encoded categoricals, each feature depends only on the applicant's own row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import (
    finite_or_null,
    flag,
    smoothed_ratio,
    row_count,
    row_mean,
    row_std,
    row_sum,
)
from earlywarn.functions.sql import ColumnExprs, to_select_exprs
from earlywarn.operators.encoding import encode_categories, fit_vocabulary
from earlywarn.sources.schemas import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    DATASET,
    DOCUMENT_PREFIX,
    LABEL,
)

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Credit amount, annuity and household size relative to income.
AFFORDABILITY = {
    "income_total": "amt_income_total",
    "credit_to_income_ratio": smoothed_ratio("amt_credit", "amt_income_total"),
    "annuity_to_income_ratio": smoothed_ratio("amt_annuity", "amt_income_total"),
    "credit_to_goods_ratio": smoothed_ratio("amt_credit", "amt_goods_price"),
    "income_per_person": smoothed_ratio("amt_income_total", "cnt_fam_members"),
}

# days_employed is negative when employment began before the application. Despite its name,
# employment_gap flags exactly those applicants; production models depend on this definition.
EMPLOYMENT = {
    "days_employed_ratio": smoothed_ratio("days_employed", "days_birth"),
    "employment_gap": flag("days_employed < 0"),
    "employed_to_age_ratio": smoothed_ratio(
        "if(days_employed >= 0, 0, -days_employed)", "abs(days_birth)"
    ),
}

AGE_BANDS = {
    "age_years": "abs(days_birth) / 365",
    "young_borrower": flag("age_years < 30"),
    "senior_borrower": flag("age_years > 55"),
}

# Statistics over the non-null external scores; the product is null unless all three are present.
EXTERNAL_SCORE_STATS = {
    "ext_source_mean": finite_or_null(row_mean(EXTERNAL_SCORES)),
    "ext_source_std": finite_or_null(row_std(EXTERNAL_SCORES)),
    "ext_source_min": f"least({', '.join(EXTERNAL_SCORES)})",
    "ext_source_product": finite_or_null(" * ".join(EXTERNAL_SCORES)),
    "missing_ext_sources": f"{len(EXTERNAL_SCORES)} - {row_count(EXTERNAL_SCORES)}",
}

# Default and observation counts in the applicant's social circle, averaged over 30 and 60 days past due (DPD).
SOCIAL_CIRCLE = {
    "social_circle_default_mean": row_mean(
        ["def_30_cnt_social_circle", "def_60_cnt_social_circle"]
    ),
    "obs_social_circle_mean": row_mean(
        ["obs_30_cnt_social_circle", "obs_60_cnt_social_circle"]
    ),
}

ASSET_OWNERSHIP = {
    "owns_car": flag("flag_own_car = 'Y'"),
    "owns_realty": flag("flag_own_realty = 'Y'"),
    "asset_ownership_score": "owns_car + owns_realty",
}

APPLICATION_TIMING = {
    "hour_appr_process": "hour_appr_process_start",
    "night_application": flag("hour_appr_process_start NOT BETWEEN 9 AND 20"),
}

REGION_RISK = {
    "region_rating": "region_rating_client",
    "region_city_diff": "reg_city_not_live_city",
}

CHILDREN_BURDEN = {
    "cnt_children": "cnt_children",
    "children_income_burden": smoothed_ratio("cnt_children", "amt_income_total"),
}


def document_count_exprs(columns: Sequence[str]) -> ColumnExprs:
    """Return the expression that counts submitted documents across all document flags in ``columns``."""
    flag_cols = [
        f"`{name}`" for name in columns if name.lower().startswith(DOCUMENT_PREFIX)
    ]
    return {"total_docs_provided": f"int({row_sum(flag_cols)})"}


def application_feature_exprs(columns: Sequence[str]) -> ColumnExprs:
    """Return all application feature expressions for the given input columns, in feature store order."""
    return {
        **AFFORDABILITY,
        **EMPLOYMENT,
        **AGE_BANDS,
        **EXTERNAL_SCORE_STATS,
        **document_count_exprs(columns),
        **SOCIAL_CIRCLE,
        **ASSET_OWNERSHIP,
        **APPLICATION_TIMING,
        **REGION_RISK,
        **CHILDREN_BURDEN,
        **{name: name for name in CATEGORY_COLUMNS},
    }


FEATURES = tuple(application_feature_exprs(columns=()))


def encode_categoricals(
    applicants_df: DataFrame, vocabulary_df: DataFrame | None = None
) -> DataFrame:
    """Encode the six categorical columns, fitting a vocabulary on ``applicants_df`` if none is given."""
    if vocabulary_df is None:
        vocabulary_df = fit_vocabulary(applicants_df, CATEGORY_COLUMNS)
    return encode_categories(applicants_df, CATEGORY_COLUMNS, vocabulary_df)


def build_application_features(
    encoded_df: DataFrame, keep_cols: Sequence[str] = (DATASET, CUSTOMER_KEY, LABEL)
) -> DataFrame:
    """Select ``keep_cols`` and all application features. Categorical columns must already be encoded."""
    return encoded_df.selectExpr(
        *keep_cols, *to_select_exprs(application_feature_exprs(encoded_df.columns))
    )
