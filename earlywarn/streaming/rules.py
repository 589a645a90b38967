"""The four alert rules and the two risk zones of the transaction monitor."""

from dataclasses import dataclass

from earlywarn.functions.times import whole_days_between

# SQL predicate selecting the events each rule applies to. String comparisons are exact.
RULE_FILTERS = {
    "salary_drift": "merchant_category = 'SALARY'",
    "utility_drift": "merchant_category = 'UTILITIES'",
    "cash_hoarding": "merchant_category = 'ATM_WITHDRAWAL'",
    "failed_debit": "txn_type = 'DEBIT_FAILED_NSF'",
}

# Payments that are expected every month.
RECURRING_PAYMENT_FILTERS = {
    "salary": RULE_FILTERS["salary_drift"],
    "utility": RULE_FILTERS["utility_drift"],
}

# Other events only affect a customer's balance and event count, so alerting can filter them out.
ANY_RULE_FILTER = " OR ".join(RULE_FILTERS.values())

# Alert severity for each rule.
SEVERITIES = {
    "salary_drift": "EXCEPTION",
    "utility_drift": "WARNING",
    "cash_hoarding": "METRIC",
    "failed_debit": "CRITICAL",
}

# Message template for each rule, shown after the severity; %d is the drift in days.
ALERT_MESSAGES = {
    "salary_drift": "late salary, received %d days later than usual.",
    "utility_drift": "late bill, utilities paid %d days later than usual.",
    "cash_hoarding": "cash hoarding, the customer keeps withdrawing cash.",
    "failed_debit": "bounced debit, the account lacked the funds.",
}

HIGH_DRIFT_ZONE = 7
CRITICAL_ZONE = 9


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the alert rules. Running totals do not decay, so a customer's zone never decreases."""

    usual_gap_days: int = 30
    tolerated_gap_days: int = 31
    hoarding_withdrawals: int = 3
    high_drift_days: int = 5
    critical_drift_days: int = 15

    def drift(self, previous_time: str, current_time: str) -> str:
        """Return a SQL expression for how many days late a recurring payment is, or null if within tolerance."""
        gap_days = whole_days_between(previous_time, current_time)
        return f"if({gap_days} > {self.tolerated_gap_days}, {gap_days} - {self.usual_gap_days}, NULL)"

    def zone(self, drift_days: str, failed_debits: str) -> str:
        """Return a SQL expression for the risk zone given total drift and failed debits, or null if none applies."""
        return f"""
            CASE
                WHEN {failed_debits} > 0 OR {drift_days} > {self.critical_drift_days} THEN {CRITICAL_ZONE}
                WHEN {drift_days} > {self.high_drift_days} THEN {HIGH_DRIFT_ZONE}
            END"""
