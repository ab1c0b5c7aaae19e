"""Filter history tables to a cohort of applicants."""

from riskframe.operators.joins import Cohort
from riskframe.schema import BUREAU, BUREAU_BALANCE, BUREAU_LOAN_ID
from riskframe.sources.tables import Tables


def filter_tables_to_cohort(tables: Tables, cohort: Cohort) -> Tables:
    """Filter every table to a cohort, matching monthly bureau balances through their loan id."""
    filtered_tables = {
        name: cohort.restrict(df)
        for name, df in tables.items()
        if name != BUREAU_BALANCE
    }
    if BUREAU in tables and BUREAU_BALANCE in tables:
        loan_cohort = cohort.through(tables[BUREAU], BUREAU_LOAN_ID)
        filtered_tables[BUREAU_BALANCE] = loan_cohort.restrict(tables[BUREAU_BALANCE])
    return filtered_tables
