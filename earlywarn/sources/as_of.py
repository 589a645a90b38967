"""Point-in-time views of the credit histories, as of a cutoff before each customer's application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from earlywarn.functions.sql import derive_columns
from earlywarn.sources.tables import Tables

DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class PointInTimeTables(Tables):
    """Input tables that exclude history from the last ``months`` months before the application.

    Undated history rows are always excluded. Applications are unchanged, as are the values of bureau credits
    already open at the cutoff, because the bureau reports only their latest values.
    """

    months: int

    def __post_init__(self) -> None:
        if self.months < 0:
            raise ValueError(f"cannot look back {self.months} months")

    def clean(self, name: str) -> DataFrame:
        df = super().clean(name)
        cutoff_day = -DAYS_PER_MONTH * self.months
        if name == "installments_payments":
            return get_payments_as_of(df, str(cutoff_day))
        if name == "bureau":
            return df.filter(f"days_credit <= {cutoff_day}")
        if "months_balance" in df.columns:
            return df.filter(f"months_balance <= {-self.months}")
        return df


def get_payments_as_of(payments_df: DataFrame, cutoff_expr: str) -> DataFrame:
    """Return installments due by the day given by ``cutoff_expr``, nulling out payments made after that day."""
    masked_exprs = {
        name: f"if(days_entry_payment > {cutoff_expr}, NULL, {name})"
        for name in ("days_entry_payment", "amt_payment")
    }
    return derive_columns(
        payments_df.filter(f"days_instalment <= {cutoff_expr}"), masked_exprs
    )
