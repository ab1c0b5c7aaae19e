"""Row-level measures derived from history tables before aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import difference, excess, ratio, null_if_sentinel
from riskframe.functions.sql import aliased_columns
from riskframe.schema import MISSING_DATE_SENTINEL

# Day columns of previous applications that can contain the missing-date sentinel.
OPTIONAL_DATES = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

PAYMENT_MEASURES = {
    "payment_perc": ratio("amt_payment", "amt_instalment"),
    "payment_diff": difference("amt_instalment", "amt_payment"),
    "dpd": excess("days_entry_payment", "days_instalment"),
    "dbd": excess("days_instalment", "days_entry_payment"),
}


def clean_previous(previous_df: DataFrame) -> DataFrame:
    """Replace date sentinels with null and add ``app_credit_perc`` (requested / granted amount)."""
    date_columns = {
        name: F.expr(null_if_sentinel(name, MISSING_DATE_SENTINEL))
        for name in OPTIONAL_DATES
    }
    app_credit_ratio = F.expr(ratio("amt_application", "amt_credit"))
    return previous_df.withColumns(
        {**date_columns, "app_credit_perc": app_credit_ratio}
    )


def with_payment_measures(payments_df: DataFrame) -> DataFrame:
    """Add the payment ratio, shortfall, days past due (dpd) and days before due (dbd)."""
    return payments_df.select("*", *aliased_columns(**PAYMENT_MEASURES))
