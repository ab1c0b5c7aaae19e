"""Table names, key columns, schemas and conventions for the lender's data."""

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
LABEL = "target"
ID_COLUMNS = (APPLICANT_ID, BUREAU_LOAN_ID, PREVIOUS_LOAN_ID)

APPLICATIONS = "applications"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_applications"
POS_CASH = "pos_cash_balance"
INSTALLMENTS = "installments_payments"
CREDIT_CARD = "credit_card_balance"
REQUESTS = "risk_requests"

HISTORY_TABLES = (BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, INSTALLMENTS, CREDIT_CARD)
SOURCE_TABLES = (APPLICATIONS, *HISTORY_TABLES)
# Monthly bureau balances join to applicants only through the bureau loan.
APPLICANT_HISTORY_TABLES = tuple(
    name for name in HISTORY_TABLES if name != BUREAU_BALANCE
)

# Sentinel value for a missing date in day-offset columns.
MISSING_DATE_SENTINEL = 365243

# Applicants with gender XNA are excluded from modelling; a null gender is still eligible.
IS_ELIGIBLE = "NOT (code_gender <=> 'XNA')"
IS_LABELLED = f"{LABEL} IN (0, 1)"

REQUEST_SCHEMA = "request_id bigint, sk_id_curr bigint, sent_at timestamp_ntz, channel string, body string"
ARRIVAL_SCHEMA = f"arrival_id bigint, arrived_at timestamp_ntz, {REQUEST_SCHEMA}"
PAYMENT_SCHEMA = (
    "sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, "
    "num_instalment_number int, days_instalment double, days_entry_payment double, "
    "amt_instalment double, amt_payment double"
)


def get_join_key(table_name: str) -> str:
    """Return the key column that joins a table to its parent table."""
    return BUREAU_LOAN_ID if table_name == BUREAU_BALANCE else APPLICANT_ID


def get_parent_table(table_name: str) -> str:
    """Return the name of a history table's parent, which has one row per join key."""
    return BUREAU if table_name == BUREAU_BALANCE else APPLICATIONS
