"""Jobs that build the feature store, its individual feature groups and its diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features import (
    application,
    bureau,
    cards,
    composites,
    diagnostics,
    installments,
    pos_loans,
    store,
)
from earlywarn.features.routing import (
    feature_array,
    route_features,
    build_routing_table,
)
from earlywarn.functions.sql import ColumnExprs, to_select_exprs, derive_columns
from earlywarn.operators.encoding import fit_vocabulary
from earlywarn.plans.outputs import resolve_output_folder, publish
from earlywarn.sources.schemas import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    DATASET,
    DATASETS,
    TEST,
    TRAIN,
)
from earlywarn.sources.tables import EmptyTables, Tables, filter_dataset


def affordability_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each applicant's credit, annuity and household features relative to income."""
    applicants = Tables(spark, data_folder).applicants()
    return _select_applicant_features(
        applicants, application.AFFORDABILITY | application.CHILDREN_BURDEN
    )


def employment_age_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each applicant's employment tenure, age and age band."""
    applicants = Tables(spark, data_folder).applicants()
    return _select_applicant_features(
        applicants, application.EMPLOYMENT | application.AGE_BANDS
    )


def external_score_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute summary statistics over each applicant's three external credit scores, ignoring nulls."""
    return _select_applicant_features(
        Tables(spark, data_folder).applicants(), application.EXTERNAL_SCORE_STATS
    )


def circumstance_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each applicant's document, social circle, asset, application hour and region features."""
    applicants = Tables(spark, data_folder).applicants()
    feature_exprs = {
        **application.document_count_exprs(applicants.columns),
        **application.SOCIAL_CIRCLE,
        **application.ASSET_OWNERSHIP,
        **application.APPLICATION_TIMING,
        **application.REGION_RISK,
    }
    return _select_applicant_features(applicants, feature_exprs)


def category_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label-encode the categorical columns, fitting a separate vocabulary for each dataset."""
    encoded_df = store.encode_applicants(Tables(spark, data_folder))
    return encoded_df.select(DATASET, CUSTOMER_KEY, *CATEGORY_COLUMNS)


def frozen_category_codes(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit and save the training vocabulary, then use it to encode the test applicants."""
    tables = Tables(spark, data_folder)
    vocabulary = fit_vocabulary(tables.applicants([TRAIN]), CATEGORY_COLUMNS)
    saved_vocabulary = publish(vocabulary, output_folder, "vocabulary")
    encoded_df = application.encode_categoricals(
        tables.applicants([TEST]), saved_vocabulary
    )
    return encoded_df.select(CUSTOMER_KEY, *CATEGORY_COLUMNS, "unseen_values")


def bureau_status_flags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Add overdue and severely overdue flags to each monthly bureau balance record."""
    return derive_columns(
        Tables(spark, data_folder).clean("bureau_balance"), bureau.STATUS_FLAGS
    )


def bureau_monthly_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each bureau credit's lifetime and recent months in arrears."""
    return bureau.aggregate_monthly_balances(
        Tables(spark, data_folder).clean("bureau_balance")
    )


def bureau_credit_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """List every bureau credit with its utilization, status and monthly arrears aggregates."""
    tables = Tables(spark, data_folder)
    credits = bureau.build_credit_history(
        tables.clean("bureau"), tables.clean("bureau_balance")
    )
    return credits.select(
        CUSTOMER_KEY,
        bureau.CREDIT,
        *bureau.CREDIT_FLAGS,
        *bureau.MONTHLY_LIFETIME_AGGS,
        *bureau.MONTHLY_RECENT_AGGS,
    )


def bureau_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate bureau credits into 17 features per customer."""
    tables = Tables(spark, data_folder)
    return bureau.bureau_features(
        tables.clean("bureau"), tables.clean("bureau_balance")
    )


def payment_flags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute late, early and underpaid flags for each installment payment."""
    payments = Tables(spark, data_folder).clean("installments_payments")
    flag_exprs = to_select_exprs(installments.PAYMENT_FLAGS)
    return payments.selectExpr(
        CUSTOMER_KEY, "sk_id_prev", "days_instalment", *flag_exprs
    )


def installment_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate each customer's lifetime payment timing and shortfalls."""
    payments = Tables(spark, data_folder).clean("installments_payments")
    return installments.installment_features(payments).select(
        CUSTOMER_KEY, *installments.LIFETIME
    )


def installment_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each customer's 12 most recent payments with their lifetime payment history."""
    payments = Tables(spark, data_folder).clean("installments_payments")
    return installments.installment_features(payments).select(
        CUSTOMER_KEY,
        "inst_mean_delay",
        "inst_late_ratio",
        *installments.RECENT,
        *installments.TREND_EXPRS,
    )


def card_ratios(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute utilization, cash share of drawings and an arrears flag for each monthly card balance."""
    card_balances = Tables(spark, data_folder).clean("credit_card_balance")
    return card_balances.selectExpr(
        CUSTOMER_KEY,
        "sk_id_prev",
        "months_balance",
        *to_select_exprs(cards.CARD_RATIOS),
    )


def card_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate each customer's card balances, utilization, cash drawings and arrears."""
    card_balances = Tables(spark, data_folder).clean("credit_card_balance")
    return cards.card_features(card_balances).select(
        CUSTOMER_KEY, *cards.LIFETIME_AGGS, "liquidity_momentum"
    )


def card_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each customer's recent card utilization with their lifetime average."""
    card_balances = Tables(spark, data_folder).clean("credit_card_balance")
    return cards.card_features(card_balances).select(
        CUSTOMER_KEY,
        "cc_avg_utilization",
        *cards.RECENT_AGGS,
        "credit_exhaust_velocity",
    )


def pos_flags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute arrears and completion flags for each monthly point-of-sale or cash loan balance."""
    pos_balances = Tables(spark, data_folder).clean("pos_cash_balance")
    return pos_balances.selectExpr(
        CUSTOMER_KEY,
        "sk_id_prev",
        "months_balance",
        *to_select_exprs(pos_loans.POS_FLAGS),
    )


def pos_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate each customer's point-of-sale and cash loans."""
    pos_balances = Tables(spark, data_folder).clean("pos_cash_balance")
    return pos_loans.pos_features(pos_balances).select(
        CUSTOMER_KEY, *pos_loans.LIFETIME
    )


def pos_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each customer's recent days past due on point-of-sale and cash loans with their lifetime average."""
    pos_balances = Tables(spark, data_folder).clean("pos_cash_balance")
    return pos_loans.pos_features(pos_balances).select(
        CUSTOMER_KEY, "pos_dpd_mean", *pos_loans.RECENT, *pos_loans.TRENDS
    )


def history_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the applicant count and default rate for each combination of available credit histories."""
    tables = Tables(spark, data_folder)
    histories = {
        "has_bureau": tables.raw("bureau"),
        "has_installments": tables.raw("installments_payments"),
        "has_cards": tables.raw("credit_card_balance"),
        "has_pos": tables.raw("pos_cash_balance"),
    }
    return diagnostics.history_coverage(tables.applicants(), histories)


def approximate_history_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate percentiles of delay, shortfall, utilization and arrears over the full histories."""
    tables = Tables(spark, data_folder)
    payments = derive_columns(
        tables.clean("installments_payments"), installments.PAYMENT_FLAGS
    )
    card_balances = derive_columns(
        tables.clean("credit_card_balance"), cards.CARD_RATIOS
    )
    credits = derive_columns(tables.clean("bureau"), bureau.CREDIT_FLAGS)
    metric_dfs = {
        "payment_delay": payments.select("payment_delay"),
        "payment_shortfall": payments.select("payment_shortfall"),
        "card_utilization": card_balances.select("utilization_rate"),
        "bureau_utilization": credits.select("credit_utilization"),
        "pos_dpd": tables.raw("pos_cash_balance").select("sk_dpd"),
    }
    return diagnostics.compute_history_quantiles(metric_dfs)


def scaling_bounds(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit and save the min-max scaling bounds for the inputs to the composite scores."""
    signals_df = _build_composite_inputs(spark, data_folder)
    bounds_df = composites.build_bounds_table(
        signals_df, composites.fit_composite_bounds(signals_df)
    )
    return publish(bounds_df, output_folder, "bounds")


def risk_velocity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Combine four scaled trends into risk velocity, the rate at which an applicant's behaviour is deteriorating."""
    signals_df = _build_composite_inputs(spark, data_folder)
    bounds = composites.fit_composite_bounds(signals_df)
    velocity_exprs = {
        **composites.scaled_trend_exprs(bounds),
        "risk_velocity": composites.risk_velocity(bounds),
    }
    return _select_applicant_features(signals_df, velocity_exprs)


def risk_zone(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each applicant to one of nine risk zones based on risk velocity and risk acceleration."""
    zone_columns = ("risk_velocity", "risk_acceleration", "risk_zone")
    features_df = store.build_features(
        Tables(spark, data_folder), features=zone_columns
    )
    return features_df.select(DATASET, CUSTOMER_KEY, *zone_columns)


def stress_score(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each applicant's weighted stress score from seven scaled signals."""
    features_df = store.build_features(
        Tables(spark, data_folder), features=["stress_score"]
    )
    return features_df.select(DATASET, CUSTOMER_KEY, "stress_score")


def frozen_stress_score(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit and save the training scaling bounds, then use them to compute composite scores for the test applicants."""
    signals_df = _build_composite_inputs(spark, data_folder)
    train_df = filter_dataset(signals_df, TRAIN)
    test_df = filter_dataset(signals_df, TEST)
    bounds_df = composites.build_bounds_table(
        train_df, composites.fit_composite_bounds(train_df)
    )
    saved_bounds = composites.read_bounds(publish(bounds_df, output_folder, "bounds"))
    scored_df = composites.add_composite_scores(test_df, saved_bounds, scale_as=TRAIN)
    return scored_df.select(CUSTOMER_KEY, *composites.FEATURES)


def build_feature_store(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build and save all 101 features for every train and test applicant."""
    store_folder = resolve_output_folder(spark, output_folder)
    store.write_feature_store(
        store.build_features(Tables(spark, data_folder)), store_folder
    )
    return store.read_feature_store(spark, store_folder)


def frozen_feature_store(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build a feature store whose test rows use the category codes and scaling bounds fitted on the training set."""
    store_folder = resolve_output_folder(spark, output_folder)
    store.write_feature_store(
        store.build_features(Tables(spark, data_folder), fit_on=TRAIN), store_folder
    )
    return store.read_feature_store(spark, store_folder)


def feature_completeness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the null rate of every column in the feature store."""
    return diagnostics.compute_null_rates(
        store.build_features(Tables(spark, data_folder))
    )


def train_test_shift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare every feature between training applicants and new ones."""
    return diagnostics.compute_dataset_shift(
        store.build_features(Tables(spark, data_folder))
    )


def feature_routing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Route the feature store's columns to the two expert models."""
    empty_features_df = store.build_features(EmptyTables(spark, data_folder))
    return build_routing_table(
        spark, route_features(store.get_feature_names(empty_features_df))
    )


def expert_feature_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assemble the stored features into one array per expert, with the same feature order in both datasets."""
    features_df = build_feature_store(spark, data_folder)
    routing = route_features(store.get_feature_names(features_df))
    array_exprs = {
        f"{expert}_values": feature_array(names) for expert, names in routing.items()
    }
    return features_df.selectExpr(
        *store.NON_FEATURE_COLUMNS, *to_select_exprs(array_exprs)
    )


def _select_applicant_features(
    applicants: DataFrame, feature_exprs: ColumnExprs
) -> DataFrame:
    return applicants.selectExpr(DATASET, CUSTOMER_KEY, *to_select_exprs(feature_exprs))


def _build_composite_inputs(spark: SparkSession, data_folder: str) -> DataFrame:
    return store.build_base_features(
        Tables(spark, data_folder), DATASETS, composites.INPUT_COLUMNS
    )
